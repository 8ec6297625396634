"""A self-join on hashed keys, for workloads with roughly one key per word and few matches.

Shuffling one row per key would move several times the size of the corpus. Instead, each task packs its keys
by bucket into compressed blocks of about five bytes per key, and each bucket is joined with a single sort.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from formbook import settings
from formbook.llm.text import batch_by_size, run_starts, text_blocks

# Approximate number of keys that a task packs at a time, and the target bucket size.
KEYS_PER_CHUNK = 1 << 20

_PACKET_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "short_keys": pa.binary(), "owner_steps": pa.binary()}
)

KeysAndOwners = tuple[np.ndarray, np.ndarray]


def short_keys(keys: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each 64-bit key. Only these are shuffled; the high bits determine the bucket."""
    return keys.astype(np.uint32).view(np.int32)


def find_shared_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[KeysAndOwners]],
    estimated_keys: int,
    within_owners: bool = False,
) -> DataFrame:
    """Return the ``owner`` and ``short_key`` of every key that is shared by more than one owner.

    With ``within_owners``, keys repeated within a single owner are also returned.

    ``extract_keys`` yields batches of uniformly hashed keys (uint64) and their owners (int64) for a block of
    ``df``, about ``estimated_keys`` keys overall. There are no false negatives, but a key may be returned twice,
    and about one in several thousand unshared keys is a false positive. ``df`` must have a deterministic row
    order, as a stored table does, so that a retried task packs the same blocks.
    """
    num_buckets = max(
        settings.get_shuffle_partitions(df.sparkSession),
        estimated_keys // KEYS_PER_CHUNK,
    )

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_batches = (
            batch for block in text_blocks(batches) for batch in extract_keys(block)
        )
        for chunk in batch_by_size(
            key_batches, lambda batch: len(batch[0]), KEYS_PER_CHUNK
        ):
            keys, owners = map(np.concatenate, zip(*chunk))
            if len(keys):
                yield _build_packets(keys, owners, num_buckets)

    packets = df.mapInArrow(
        pack_keys, "bucket int, short_keys binary, owner_steps binary"
    )
    by_bucket = packets.groupBy("bucket")
    return by_bucket.applyInArrow(
        lambda bucket: _join_bucket(bucket, within_owners), "owner long, short_key int"
    )


def _build_packets(
    keys: np.ndarray, owners: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack a chunk into one row per bucket, sending only one occurrence of each key to its hash bucket.

    Duplicates within the chunk are guaranteed to match each other, so they all go to a bucket that is
    salted per chunk. This spreads hot keys evenly across buckets and avoids skew.
    """
    order = np.argsort(keys)
    key_starts = run_starts(keys[order])
    counts = np.diff(key_starts, append=len(keys))
    high_bits = (keys >> np.uint64(32)).astype(np.int64)
    distinct_idx = order[key_starts]
    duplicate_idx = order[np.repeat(counts > 1, counts)]
    bucket_ids = (
        np.concatenate(
            [high_bits[distinct_idx], high_bits[duplicate_idx] + high_bits.sum()]
        )
        % num_buckets
    )

    # Preserve input order within each bucket: the owner deltas are then small and compress very well.
    bucket_ids, indices = np.divmod(
        np.sort(bucket_ids << 32 | np.concatenate([distinct_idx, duplicate_idx])),
        1 << 32,
    )
    bucket_starts = run_starts(bucket_ids)
    indices_by_bucket = np.split(indices, bucket_starts[1:])
    compress = zstandard.ZstdCompressor(level=1).compress
    packed_keys = [short_keys(keys[idx]).tobytes() for idx in indices_by_bucket]
    packed_owners = [
        compress(np.diff(owners[idx], prepend=0).tobytes()) for idx in indices_by_bucket
    ]
    return pa.record_batch(
        [bucket_ids[bucket_starts], packed_keys, packed_owners], schema=_PACKET_SCHEMA
    )


def _join_bucket(packets: pa.Table, within_owners: bool = False) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    keys = np.frombuffer(b"".join(packets["short_keys"].to_pylist()), np.int32)
    owner_deltas = (
        np.frombuffer(decompress(packed), np.int64)
        for packed in packets["owner_steps"].to_pylist()
    )
    owners = np.concatenate([np.cumsum(deltas) for deltas in owner_deltas])

    sorted_pairs = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    keys = (sorted_pairs >> 32).astype(np.int32)
    owners = owners[sorted_pairs & 0xFFFFFFFF]
    run_ids = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    is_shared = np.zeros(len(keys), bool)
    is_shared[
        run_ids[1:][
            (run_ids[1:] == run_ids[:-1])
            & (within_owners | (owners[1:] != owners[:-1]))
        ]
    ] = True
    return pa.table(
        {"owner": owners[is_shared[run_ids]], "short_key": keys[is_shared[run_ids]]}
    )
