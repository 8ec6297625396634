"""Convert conversations to token sequences with a loss mask that selects the assistant's tokens.

Each conversation is rendered and tokenized as a whole, exactly as the model will receive it. The tokens
of each trained turn are located by binary search over the tokenizer's character offsets.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import AddedToken, Tokenizer

from formbook import settings
from formbook.llm.text import (
    BLOCK_ROWS,
    batch_by_size,
    iter_rows,
    broadcast_by_value,
    slices_by_size,
)
from formbook.llm.token_offsets import OffsetEncoder
from formbook.llm.tokenization import load_tokenizer
from formbook.operators.keys import lookup_join
from formbook.workspace import as_struct_type, materialize

# A conversation as (role, text) pairs.
Turns = Sequence[tuple[str, str]]

# Approximate batch size, in characters when encoding and in tokens when decoding.
_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    To prevent control token injection, these delimiters and the ``reserved`` ones from other templates are
    escaped by inserting a backslash after their first character. Strings that already look escaped get an
    extra backslash, so escaping is reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        ambiguous = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or ambiguous & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs an opening character and a rest without any such, or backslashes"
            )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.marks, *self.reserved

    @cached_property
    def _lookalike(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(control[0])}\\*{re.escape(control[1:])}"
                for control in self.controls
            )
        )

    def escape(self, text: str) -> str:
        return self._lookalike.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self._lookalike.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the rendered conversation and the start and end offsets of each turn's text, in code points."""
        segments = []
        for role, text in turns:
            segments += (
                self.turn_start + self.escape(role) + self.text_start,
                self.escape(text),
                self.turn_end,
            )
        return (
            "".join(segments),
            np.cumsum([len(segment) for segment in segments]).reshape(-1, 3)[:, :2],
        )

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation back into (role, text) pairs."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.marks)), rendered, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def build_chat_tokenizer(
    definition: str, template: ChatTemplate = ChatTemplate()
) -> Tokenizer:
    """Load a tokenizer and add the template's delimiters as special tokens, so no token spans a turn boundary."""
    tokenizer = load_tokenizer(definition)
    special_tokens = {
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if token.special
    }
    if unreserved_tokens := special_tokens - set(template.controls):
        raise ValueError(
            f"the template must reserve the tokenizer's special tokens {sorted(unreserved_tokens)}"
        )
    tokenizer.add_special_tokens(
        [AddedToken(delimiter, normalized=False) for delimiter in template.marks]
    )
    return tokenizer


class ChatCodec:
    """Conversation encoder and decoder. The tokenizer in ``definition`` must be lossless for text to round-trip.

    ``train_turn_end`` includes each trained turn's end delimiter in the loss, so the model learns to stop.
    """

    def __init__(
        self,
        definition: str,
        template: ChatTemplate = ChatTemplate(),
        trained_roles: Collection[str] = ("assistant",),
        train_turn_end: bool = False,
    ):
        self.template = template
        self._trained_roles = trained_roles
        self._closing_chars = train_turn_end * len(template.turn_end)
        self._encoder = OffsetEncoder(build_chat_tokenizer(definition, template))

    def encode(self, conversations: Sequence[Turns]) -> dict[str, Sequence]:
        """Encode a batch of conversations into the columns ``n_turns``, ``text``, ``input_ids`` and ``loss_mask``."""
        texts, spans = zip(*map(self.template.render, conversations))
        input_ids, starts, ends = zip(*map(self._encoder.encode, texts))
        return {
            "n_turns": [len(turns) for turns in conversations],
            "text": texts,
            "input_ids": input_ids,
            "loss_mask": list(map(self._mask, conversations, spans, starts, ends)),
        }

    def _mask(
        self, turns: Turns, spans: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        span_starts, span_ends = spans[
            [role in self._trained_roles for role, _ in turns]
        ].T
        start_idxs = starts.searchsorted(span_starts)
        stop_idxs = ends.searchsorted(span_ends + self._closing_chars, "right")
        mask = np.zeros(len(starts), bool)
        for start, stop in zip(start_idxs.tolist(), stop_idxs.tolist()):
            mask[start:stop] = True
        return mask

    def decode(
        self, input_ids: Sequence[np.ndarray], loss_masks: Sequence[np.ndarray]
    ) -> dict[str, Sequence]:
        """Decode a batch of examples into the columns ``turns``, ``loss_text`` and ``formatted_chars``."""
        rendered, loss_texts = zip(*map(self._spell, input_ids, loss_masks))
        return {
            "turns": [self.template.parse(text) for text in rendered],
            "loss_text": loss_texts,
            "formatted_chars": [len(text) for text in rendered],
        }

    def _spell(self, input_ids: np.ndarray, mask: np.ndarray) -> tuple[str, str]:
        """Decode one example into the rendered conversation and the unescaped text selected by its loss mask."""
        loss_spans = (match.span() for match in re.finditer(b"\x01+", mask.tobytes()))
        rendered, *loss_texts = self._encoder.decode_spans(
            input_ids, [(0, len(input_ids)), *loss_spans]
        )
        return rendered, "".join(map(self.template.unescape, loss_texts))


def format_conversations(
    conversations: DataFrame, codec: ChatCodec, part_chars: int | None = None
) -> DataFrame:
    """Encode conversations as ``conv_id``, ``part``, ``n_turns``, rendered ``text``, ``input_ids`` and ``loss_mask``.

    Each input row (``conv_id``, ``turn``, ``role``, ``text``) is one turn. Duplicates are kept and other columns
    are ignored. Turns are ordered by number (nulls last), then role and text. A null role or text becomes an
    empty string, rows with a null ID form one conversation, and empty input produces empty output.

    By default, each conversation produces one row regardless of length. If one may be too large for a task,
    set ``part_chars`` to split longer conversations at turn boundaries into rows distributed evenly across
    tasks. Concatenating their texts, IDs and masks in ``part`` order exactly reproduces the unsplit result.
    """
    turns_df = conversations.selectExpr(
        "conv_id",
        "turn",
        "coalesce(string(role), '') as role",
        "coalesce(string(text), '') as text",
    )
    overhead = len("".join(codec.template.marks))
    if part_chars is None:
        partitioned_df = turns_df.repartition("conv_id").withColumn("section", lit(0))
    else:
        partitioned_df = _range_partition_turns(turns_df, overhead, part_chars)
    schema = as_struct_type(
        f"{turns_df.select('conv_id').schema.toDDL()}, part struct<section long, piece long>, "
        "n_turns long, text string, input_ids array<int>, loss_mask array<boolean>"
    )
    arrow_schema = to_arrow_schema(schema)
    codec_bc = broadcast_by_value(conversations.sparkSession, codec)

    def count_chars(turn: tuple[str, str]) -> int:
        return overhead + len(turn[0]) + len(turn[1])

    def iter_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[object, tuple[int, int], Turns]]:
        for (conv_id, section), rows in groupby(
            iter_rows(batches), itemgetter("conv_id", "section")
        ):
            turns = map(itemgetter("role", "text"), rows)
            for index, chunk in enumerate(
                batch_by_size(turns, count_chars, part_chars or np.inf)
            ):
                yield conv_id, (section, index), chunk

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in batch_by_size(
            iter_parts(batches),
            lambda part: sum(map(count_chars, part[2])),
            _BATCH_SIZE,
        ):
            conv_ids, part_ids, chunks = zip(*parts)
            yield pa.record_batch(
                {"conv_id": conv_ids, "part": part_ids} | codec_bc.value.encode(chunks),
                schema=arrow_schema,
            )

    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("turn"), "role", "text"
    )
    return sorted_df.drop("turn").mapInArrow(encode_partition, schema)


def _range_partition_turns(
    turns_df: DataFrame, overhead: int, part_chars: int
) -> DataFrame:
    """Range-partition turns so that only conversations longer than ``part_chars`` can span partitions.

    Spark samples the data to choose range boundaries, so partitions are balanced regardless of turn numbering.
    The last sort key is a unique tiebreaker, which lets even duplicates of one turn span partitions.
    """
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_df = turns_df.withColumn("id", struct("conv_id"))
    sizes_df = keyed_df.groupBy("id").agg(
        expr(f"sum({overhead} + length(role) + length(text)) > {part_chars:d} as long")
    )
    range_key = "if(long, struct(turn is null, turn, role, text, monotonically_increasing_id()), null) as place"
    joined_df = lookup_join(keyed_df, sizes_df.where("long"), ["id"]).selectExpr(
        *turns_df.columns, "long", range_key
    )
    partitioned_df = materialize(joined_df).repartitionByRange(
        settings.get_shuffle_partitions(turns_df.sparkSession), "conv_id", "place"
    )
    return partitioned_df.selectExpr(
        *turns_df.columns, "if(long, spark_partition_id(), 0) as section"
    )


def decode_conversations(formatted_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode each row's ``turns``, ``loss_text`` and ``formatted_chars`` using only its token IDs and loss mask."""
    schema = as_struct_type(
        f"{formatted_df.select('conv_id', 'part').schema.toDDL()}, "
        "turns array<struct<role string, text string>>, loss_text string, formatted_chars long"
    )
    arrow_schema = to_arrow_schema(schema)
    codec_bc = broadcast_by_value(formatted_df.sparkSession, codec)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                batch["input_ids"].value_lengths().to_numpy(), _BATCH_SIZE, BLOCK_ROWS
            ):
                conv_ids, part_ids, input_ids, loss_masks = batch[row_slice].columns
                id_arrays = [ids.values.to_numpy() for ids in input_ids]
                decoded = codec_bc.value.decode(
                    id_arrays, [mask.values.to_numpy(False) for mask in loss_masks]
                )
                yield pa.record_batch(
                    {"conv_id": conv_ids, "part": part_ids} | decoded,
                    schema=arrow_schema,
                )

    return formatted_df.select("conv_id", "part", "input_ids", "loss_mask").mapInArrow(
        decode_partition, schema
    )


def audit_conversations(decoded_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each decoded conversation or part, to reconcile with the source.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline. ``loss_sha256`` hashes
    the text selected by the loss mask.
    """
    transcript_expr = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    return decoded_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) as n_turns",
        f"sha2({transcript_expr}, 256) as turns_sha256",
        "bigint(length(loss_text)) as loss_chars",
        "sha2(loss_text, 256) as loss_sha256",
        "formatted_chars",
    )
