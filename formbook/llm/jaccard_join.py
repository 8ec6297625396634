"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Each shingle flips one bit of a sketch. Shingles shared by two sets cancel out, so the Hamming distance
between their sketches is at most the size of their symmetric difference, which is small for similar sets.
When split into more segments than that bound, the sketches of similar sets must match in several segments.

Segments are joined at full width, where a shingle's hash is its bit index and a segment's signature is
the XOR of its set bits' indices. To compute Hamming distances, each segment is folded to 64 bits, which
can only reduce the distance. No step introduces false negatives:

1. Deduplicate identical sets, and prune those that share too few segments with other sets.
2. Apply prefix filtering: keep each set's rarest segments, just enough to share one with every similar set.
3. Bucket each set by the lowest set ID (the pivot) that has each retained segment, so similar sets
   co-occur in a few buckets.
4. Compare each bucket's sketches tile by tile, and verify candidate pairs against their shingles.
5. Templated texts can fill a bucket without reaching the threshold. If many sets in a bucket remain
   disconnected, split their sketches into single bits and repeat steps 2 to 4 with those as keys.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    desc,
    expr,
    floor,
    inline,
    length,
    lit,
    log2,
    row_number,
    sequence,
    struct,
)

from formbook.llm.shared_keys import KeysAndOwners, find_shared_keys
from formbook.llm.text import (
    HASH_BASE,
    Words,
    annotate,
    columns_except,
    run_starts,
    mix64,
    text_blocks,
)
from formbook.operators.components import component_roots
from formbook.operators.keys import lookup_join
from formbook.workspace import ScratchTable, materialize

_ROW_HASH = "xxhash64(doc_id, text)"
_BUCKET_KEYS = ["band", "pivot"]

# Maximum sets per tile. Tiles compared along a tree can be small, which balances the tasks.
# In an all-pairs grid, larger tiles reduce replication.
_SETS_PER_TREE_TILE = 96
_SETS_PER_GRID_TILE = 1024
_TREE_FANOUT = 64

# Two bucket members need not be compared if they share one of these bit flags. _CONNECTED: the set is in the bucket's
# largest component. _GUEST: none of its keys in the bucket is rare enough to match a set of equal or greater size.
_CONNECTED, _GUEST = 1, 2
_KINDS = range(4)

# Returns a set's join keys in a band, the minimum key overlap with any similar set, and the minimum
# with a similar set of equal or greater size.
_SegmentFn = Callable[[np.ndarray, int], tuple[np.ndarray, int, int]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms one shingle; null text or text without words has no shingles and matches nothing. Each
    task holds two tiles of about ``tile_shingles`` shingles; the tile size does not affect the results.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"shingles need a word and the similarity must be 1 to 100 percent, unlike {self}"
            )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
        words = Words(texts, lower=True)
        ngram_starts, hashes = words.ngrams(self.shingle_words)
        sets = []
        for index, shingle_hashes in enumerate(
            np.split(hashes, np.searchsorted(ngram_starts, words.firsts[1:-1]))
        ):
            if 0 < words.counts[index] < self.shingle_words:
                word_hashes = words.hashes[
                    words.firsts[index] : words.firsts[index + 1]
                ]
                shingle_hashes = np.array(
                    [xxhash.xxh3_64_intdigest(word_hashes)], np.uint64
                )
            shingle_hashes.sort()
            sets.append(shingle_hashes[run_starts(shingle_hashes)])
        return sets

    @cached_property
    def band_tops(self) -> list[int]:
        """The maximum set size in each band. Two sets are compared in the band of the smaller one."""
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(upper_bounds[-1] * 3 // 2 + 1)
        return upper_bounds

    def bands(self, size: int) -> range:
        """Return the size bands from that of a set's smallest possible match through its own."""
        min_match_size = -(-size * self.percent // 100)
        return range(
            bisect_left(self.band_tops, min_match_size),
            bisect_left(self.band_tops, size) + (size > 0),
        )

    def max_difference(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def segment_count(self, band: int) -> int:
        """Use over 1.5 times as many segments as can differ, so a shared passage alone does not trigger a comparison."""
        return self.max_difference(self.band_tops[band]) * 3 // 2 + 16

    def equal_segments(self, size: int, band: int) -> int:
        """Return the minimum number of segments a set shares with any similar set compared in this band."""
        return self.segment_count(band) - self.max_difference(
            min(size, self.band_tops[band])
        )

    def parities(
        self, shingles: np.ndarray, band: int, folded: bool = False
    ) -> np.ndarray:
        """Return a sketch's segments as XOR signatures, or as 64-bit bitmaps if ``folded``. Empty segments are 0."""
        segments = np.zeros(self.segment_count(band), np.uint64)
        segment_indices = (
            (shingles >> np.uint64(32)) * np.uint64(len(segments)) >> np.uint64(32)
        ).view(np.int64)
        np.bitwise_xor.at(
            segments,
            segment_indices,
            np.uint64(1) << (shingles & np.uint64(63)) if folded else shingles,
        )
        return segments

    def by_segment(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, int, int]:
        min_overlap = self.equal_segments(len(shingles), band)
        return (
            _segment_keys(self.parities(shingles, band), band),
            min_overlap,
            min_overlap,
        )

    def by_bit(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int, int]:
        scaled_size = len(shingles) * self.percent
        return (
            shingles + np.uint64(band),
            -(-scaled_size // 100),
            -(-2 * scaled_size // (100 + self.percent)),
        )


def jaccard_components(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest ID in its connected component.

    Duplicate rows and rows that share an ID are matched on their text like any others. Null IDs sort last,
    so ``component_id`` is null only if all IDs in the component are null. Other columns are ignored, texts
    are compared in full regardless of length, and empty input gives empty output.
    """
    component_id_sql = "coalesce(first.doc_id, doc_id) as component_id"
    return _with_representatives(documents, config).selectExpr(
        "doc_id", "n_shingles", component_id_sql
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each component, with all its columns, breaking ties by row hash.

    Rows without words are kept, but like all other rows are deduplicated on ID and text.
    Empty input gives empty output.
    """
    representatives = _with_representatives(documents, config).filter(
        "first is null or first.row_hash = row_hash"
    )
    dedup_key = expr(f"struct({_ROW_HASH} as row_hash, doc_id) as identity")
    rows = documents.select(
        dedup_key, struct(*columns_except(documents)).alias("row")
    ).dropDuplicates(["identity"])
    retained_keys = representatives.selectExpr(
        "struct(row_hash, doc_id) as identity"
    ).distinct()
    return rows.join(retained_keys, "identity").select("row.*")


def similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every similar pair of distinct sets: ``doc_id``, ``other_id``, ``n_common`` and ``n_union``.

    Each set is identified by the lowest ID among its rows. Near-duplicates all match each other, so unlike
    ``jaccard_components``, this can be quadratic in their number.
    """
    with (
        _compute_set_stats(documents, config) as rows,
        ScratchTable(_distinct_sets(rows)) as distinct_sets,
    ):
        candidates = _find_candidate_sets(documents, distinct_sets, config)
    with (
        candidates as sets,
        _build_buckets(_with_bands(sets, config), config.by_segment) as buckets,
    ):
        assignments = _assign_tiles(
            buckets, _tile_capacity(config, _SETS_PER_GRID_TILE)
        )
        edges = _meetings(assignments, "sequence(0, tiles - 1)", sets).applyInArrow(
            _make_comparison_task(_Meeting.all_links, config),
            "node long, other long, n_common long, n_union long",
        )
        doc_ids = sets.selectExpr("set_id", "first.doc_id")
        doc_edges = lookup_join(
            lookup_join(edges, doc_ids.toDF("node", "one"), ["node"]),
            doc_ids.toDF("other", "two"),
            ["other"],
        )
        pairs = doc_edges.selectExpr(
            "least(one, two) as doc_id",
            "greatest(one, two) as other_id",
            "n_common",
            "n_union",
        )
        return materialize(pairs.filter("n_common < n_union").distinct())


def _with_representatives(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's set statistics with its component's representative row (``first``), null for empty sets."""
    rows = _compute_set_stats(documents, config).rows
    with (
        ScratchTable(_distinct_sets(rows)) as distinct_sets,
        _find_candidate_sets(documents, distinct_sets, config) as sets,
        _find_set_components(sets, config) as roots,
    ):
        connected_sets = sets.selectExpr("set_id as node", "fingerprint", "first").join(
            roots, "node"
        )
        representatives = connected_sets.groupBy("root").agg(
            expr("min(first) as first")
        )
        set_representatives = lookup_join(
            connected_sets.drop("first"), representatives, ["root"], "inner"
        ).select("fingerprint", "first")
        by_fingerprint = set_representatives.union(
            distinct_sets.select("fingerprint", "first")
        ).groupBy("fingerprint")
        return rows.join(
            materialize(by_fingerprint.agg(expr("min(first) as first"))),
            "fingerprint",
            "left",
        )


def _sketch_id(shingles: np.ndarray, band: int) -> int:
    return xxhash.xxh3_64_intdigest(shingles, seed=band) - (1 << 63)


def _segment_keys(segments: np.ndarray, band: int) -> np.ndarray:
    return mix64(
        segments
        + np.arange(band << 32, (band << 32) + len(segments), dtype=np.uint64)
        * HASH_BASE
    )


def _compute_set_stats(documents: DataFrame, config: SimilarityConfig) -> ScratchTable:
    """Compute each row's set size and fingerprint and, per band, how many non-empty segments it has and must share."""

    def compute_sketch_stats(shingles: np.ndarray, band: int) -> tuple[int, int, int]:
        segments = config.parities(shingles, band)
        num_nonempty = np.count_nonzero(segments)
        min_overlap = config.equal_segments(len(shingles), band) - (
            len(segments) - num_nonempty
        )
        return _sketch_id(shingles, band), num_nonempty, min_overlap

    def compute_batch_stats(texts: pa.Array) -> dict:
        sets = config.shingles(texts)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "sketches": [
                [
                    compute_sketch_stats(shingles, band)
                    for band in config.bands(len(shingles))
                ]
                for shingles in sets
            ],
        }

    stats_schema = "n_shingles long, fingerprint binary, sketches array<struct<owner long, filled long, needed long>>"
    texts = documents.selectExpr("doc_id", f"{_ROW_HASH} as row_hash", "text")
    return ScratchTable(annotate(texts, compute_batch_stats, stats_schema).drop("text"))


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets by fingerprint, keeping the row with the lowest ID as ``first``."""
    representative = expr(
        "min(struct(doc_id is null as unnumbered, doc_id, row_hash)) as first"
    )
    return (
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(representative, expr("first(sketches) as sketches"))
    )


def _find_candidate_sets(
    documents: DataFrame, distinct_sets: DataFrame, config: SimilarityConfig
) -> ScratchTable:
    """Return the sets that share enough segments with others to possibly match, with a ``set_id`` and their shingles."""

    def extract_nonempty_segment_keys(block: pa.RecordBatch) -> Iterator[KeysAndOwners]:
        keys, sketch_ids = [np.zeros(0, np.uint64)], [0]
        for shingles in config.shingles(block["text"]):
            for band in config.bands(len(shingles)):
                segments = config.parities(shingles, band)
                keys.append(_segment_keys(segments, band)[segments != 0])
                sketch_ids.append(_sketch_id(shingles, band))
        yield np.concatenate(keys), np.repeat(
            sketch_ids, [len(sketch_keys) for sketch_keys in keys]
        )

    def pack_shingles(texts: pa.Array) -> dict:
        sets = config.shingles(texts)
        return {
            "shingles": [shingles.tobytes() for shingles in sets],
            "found": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        }

    sketches = distinct_sets.select("fingerprint", "first", inline("sketches"))
    expected_key_count = sketches.agg(F.sum("filled")).first()[0] or 0
    shared_keys = find_shared_keys(
        documents.selectExpr("string(text) as text"),
        extract_nonempty_segment_keys,
        expected_key_count,
    )
    candidate_sketches = sketches.join(
        shared_keys.groupBy("owner").count(), "owner", "left"
    ).filter("coalesce(count, 0) >= needed")
    with ScratchTable(
        candidate_sketches.select("fingerprint", "first", "first.row_hash").distinct()
    ) as candidates:
        texts = documents.selectExpr(f"{_ROW_HASH} as row_hash", "text").join(
            candidates.hint("merge"), "row_hash"
        )
        sets = annotate(texts, pack_shingles, "shingles binary, found binary").filter(
            "found = fingerprint"
        )
        return ScratchTable(
            sets.selectExpr(
                "monotonically_increasing_id() as set_id",
                "fingerprint",
                "first",
                "shingles",
            )
        )


def _with_bands(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add a ``bands`` column equivalent to ``SimilarityConfig.bands``."""

    def get_band(size: Column) -> Column:
        return F.size(
            F.filter(lit(config.band_tops), lambda upper_bound: upper_bound < size)
        )

    min_match_size = expr(f"(length(shingles) div 8 * {config.percent} + 99) div 100")
    return sets.withColumn(
        "bands", sequence(get_band(min_match_size), get_band(length("shingles") / 8))
    )


def _build_buckets(sets: DataFrame, segment_fn: _SegmentFn) -> ScratchTable:
    """Bucket the sets within their ``bands`` and return the members of buckets whose size (``count``) is at least two."""
    key_cols = ["set_id", "band", "equal", "equal_to_larger", "key"]

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sketches, keys = [], []
            for row, shingles in zip(
                block.drop_columns("text").to_pylist(), _unpack_shingles(block["text"])
            ):
                for band in row["bands"]:
                    sketch_keys, *min_overlaps = segment_fn(shingles, band)
                    sketches.append((row["set_id"], band, *min_overlaps))
                    keys.append(sketch_keys.view(np.int64))
            columns = np.repeat(
                np.transpose(sketches),
                [len(sketch_keys) for sketch_keys in keys],
                axis=1,
            )
            yield pa.record_batch([*columns, np.concatenate(keys)], key_cols)

    keys = sets.selectExpr("set_id", "bands", "shingles as text").mapInArrow(
        generate_keys, f"{' long, '.join(key_cols)} long"
    )
    key_stats = keys.groupBy("key").agg(
        expr("count(1) as holders"), expr("min(set_id) as pivot")
    )
    # Prefix filter: the rarest key shared by two similar sets is not among the ``equal - 1`` most frequent of either.
    # This holds for any global key order, so among keys of similar frequency, prefer those that map to few pivots.
    sort_order = floor(log2("holders")).desc(), desc("pivot"), "key"
    frequency_rank = row_number().over(
        Window.partitionBy("set_id", "band").orderBy(*sort_order)
    )
    memberships = (
        lookup_join(
            keys, key_stats.filter("holders > 1").hint("merge"), ["key"], "inner"
        )
        .withColumn("commonness", frequency_rank)
        .filter("commonness >= equal")
        .groupBy(*_BUCKET_KEYS, "set_id")
        .agg(expr("bool_and(commonness < equal_to_larger) as guest"))
    )
    with ScratchTable(memberships) as members:
        return ScratchTable(
            lookup_join(
                members,
                members.groupBy(*_BUCKET_KEYS).count().filter("count > 1"),
                _BUCKET_KEYS,
                "inner",
            )
        )


def _tile_capacity(config: SimilarityConfig, max_sets: int) -> Column:
    """Return the number of sets per tile for each row's ``band``."""
    return lit(
        [
            min(max_sets, config.tile_shingles // upper_bound or 1)
            for upper_bound in config.band_tops
        ]
    )[col("band")]


def _assign_tiles(buckets: DataFrame, capacity: Column) -> DataFrame:
    """Hash each member to a ``tile`` out of its bucket's ``tiles``, and initialize its ``label`` to its set ID."""
    with_tile_counts = buckets.withColumn("tiles", ceil(col("count") / capacity))
    return with_tile_counts.selectExpr(
        "*", "pmod(xxhash64(set_id, pivot), tiles) as tile", "set_id as label"
    )


def _find_set_components(sets: DataFrame, config: SimilarityConfig) -> ScratchTable:
    """Find the component root of each matched set, skipping comparisons between sets known to be connected.

    The first pass compares each tile only with its neighbors in a tree, which connects any large cluster of
    near-duplicates. The second compares all tile pairs, except those sharing the ``_CONNECTED`` or ``_GUEST`` flag.
    """

    def find_edges(
        seats: DataFrame, partners: str, compare_fn: Callable[["_Meeting"], pa.Table]
    ) -> ScratchTable:
        edges = _meetings(seats, partners, sets).applyInArrow(
            _make_comparison_task(compare_fn, config), "node long, other long"
        )
        return ScratchTable(edges.distinct())

    children_sql = f"sequence({_TREE_FANOUT} * tile + 1, {_TREE_FANOUT} * (tile + 1))"
    neighbors_sql = f"array((tile - 1) div {_TREE_FANOUT}) || filter({children_sql}, child -> child < tiles)"
    tree_partners_sql = (
        f"if(tiles = 1, array(tile), array_remove({neighbors_sql}, tile))"
    )
    kind_tiles_sql = f"sequence(other, {len(_KINDS)} * number - 1, {len(_KINDS)})"
    grid_partners_sql = f"flatten(transform(tiles, (number, other) -> if(number > 0 and kind & other = 0, {kind_tiles_sql}, array())))"
    with _build_buckets(_with_bands(sets, config), config.by_segment) as buckets:
        assignments = _assign_tiles(
            buckets, _tile_capacity(config, _SETS_PER_TREE_TILE)
        )
        with find_edges(
            assignments, tree_partners_sql, _Meeting.links_among_all
        ) as tree_edges:
            roots = component_roots(tree_edges)
        if (unresolved_members := assignments.filter("tiles > 2")).isEmpty():
            return roots
        with (
            _build_balanced_grid(
                unresolved_members, sets, roots.rows, config
            ) as assignments,
            find_edges(
                assignments, grid_partners_sql, _Meeting.links_across
            ) as grid_edges,
        ):
            if grid_edges.isEmpty():
                return roots
            with roots as known_edges:
                return component_roots(grid_edges.union(known_edges))


def _build_balanced_grid(
    members: DataFrame, sets: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> ScratchTable:
    """Assign grid tiles, rebucketing by single bits any bucket with multiple non-guest tiles outside its largest component."""
    capacity = _tile_capacity(config, _SETS_PER_GRID_TILE)
    grid = ScratchTable(_assign_grid_tiles(members, roots, capacity))
    if (oversized_buckets := grid.rows.filter("tiles[0] > 1")).isEmpty():
        return grid
    sets_to_rebucket = sets.join(
        oversized_buckets.groupBy("set_id").agg(collect_set("band").alias("bands")),
        "set_id",
    )
    with (
        grid as assignments,
        _build_buckets(sets_to_rebucket, config.by_bit) as buckets,
    ):
        # Use negative pivots so the new bucket keys cannot collide with the remaining ones.
        refined_assignments = _assign_grid_tiles(
            buckets.withColumn("pivot", -1 - col("pivot")), roots, capacity
        )
        return ScratchTable(
            assignments.filter("tiles[0] <= 1").unionByName(refined_assignments)
        )


def _assign_grid_tiles(
    members: DataFrame, roots: DataFrame, capacity: Column
) -> DataFrame:
    """Hash each member to a ``tile`` of its ``kind`` (its flag bitmask); ``tiles`` holds the tile count per kind."""
    labeled_members = members.join(
        roots.toDF("set_id", "root"), "set_id", "left"
    ).selectExpr(*_BUCKET_KEYS, "set_id", "guest", "coalesce(root, set_id) as label")
    component_sizes = labeled_members.groupBy(*_BUCKET_KEYS, "label").agg(
        expr("count(1) as size"), expr("count_if(guest) as guests")
    )
    agg_exprs = (
        "max(struct(size, label, guests)) as largest",
        "sum(size) as size",
        "sum(guests) as guests",
    )
    size_exprs = {
        0: "size - guests - (largest.size - largest.guests)",
        _CONNECTED: "largest.size - largest.guests",
        _GUEST: "guests - largest.guests",
        _CONNECTED + _GUEST: "largest.guests",
    }
    bucket_stats = (
        component_sizes.groupBy(*_BUCKET_KEYS)
        .agg(*map(expr, agg_exprs))
        .filter("size > largest.size and size > guests")
        .withColumn(
            "tiles",
            array(*(ceil(expr(size_exprs[kind]) / capacity) for kind in _KINDS)),
        )
    )
    kind = expr(f"if(label = largest.label, {_CONNECTED}, 0) + if(guest, {_GUEST}, 0)")
    tile_sql = f"kind + {len(_KINDS)} * pmod(xxhash64(set_id), tiles[kind]) as tile"
    classified_members = lookup_join(
        labeled_members, bucket_stats, _BUCKET_KEYS, "inner"
    ).withColumn("kind", kind)
    return classified_members.selectExpr(
        *_BUCKET_KEYS, "set_id", "label", "kind", "tiles", tile_sql
    )


def _meetings(seats: DataFrame, partners: str, sets: DataFrame) -> GroupedData:
    """Group the sets by tile pair, given the tile assignments in ``seats``.

    ``partners`` is a SQL expression listing the tiles to compare each tile with. The relation must be symmetric.
    """
    return (
        seats.join(sets.select("set_id", "shingles").hint("merge"), "set_id")
        .selectExpr(
            *_BUCKET_KEYS,
            "tile",
            "label",
            "shingles",
            f"explode({partners}) as partner",
        )
        .selectExpr(
            "* except (partner)",
            "least(tile, partner) as low",
            "greatest(tile, partner) as high",
        )
        .groupBy(*_BUCKET_KEYS, "low", "high")
    )


def _unpack_shingles(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(shingles, np.uint64) for shingles in packed.to_pylist()]


def _make_comparison_task(
    compare_fn: Callable[["_Meeting"], pa.Table], config: SimilarityConfig
) -> Callable[[pa.Table], pa.Table]:
    return lambda seats: compare_fn(_Meeting(seats, config))


class _Meeting:
    """Compares the sets of two tiles, or of one tile with itself. Sets with the same label are already connected."""

    def __init__(self, seats: pa.Table, config: SimilarityConfig):
        seats, band = seats.sort_by("label"), seats["band"][0].as_py()
        self._percent = config.percent
        self._labels = seats["label"].to_numpy()
        self._in_low, self._in_high = (
            seats["tile"].to_numpy() == seats[side].to_numpy()
            for side in ("low", "high")
        )
        self._sets = _unpack_shingles(seats["shingles"])
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._sketches = np.stack(
            [config.parities(shingles, band, folded=True) for shingles in self._sets]
        )

    def _close_to(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the size and Hamming distance filters for the set at ``index``."""
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[index]
        ).sum(axis=1, dtype=np.int64)
        min_differences = np.maximum(
            distances, np.abs(self._sizes[candidates] - self._sizes[index])
        )
        size_sums = self._sizes[candidates] + self._sizes[index]
        return candidates[
            min_differences * (100 + self._percent) <= size_sums * (100 - self._percent)
        ]

    def _overlap(self, index: int, other: int) -> tuple[int, int] | None:
        """Return the intersection and union sizes if the sets meet the similarity threshold, otherwise None."""
        n_common = len(
            np.intersect1d(self._sets[index], self._sets[other], assume_unique=True)
        )
        n_union = self._sizes[index] + self._sizes[other] - n_common
        return (
            (n_common, n_union) if 100 * n_common >= self._percent * n_union else None
        )

    def _opposite(self, index: int) -> np.ndarray:
        """Return the indices after ``index`` that belong to the other tile of the pair."""
        return (
            index
            + 1
            + np.flatnonzero(
                (self._in_high if self._in_low[index] else self._in_low)[index + 1 :]
            )
        )

    def links_among_all(self) -> pa.Table:
        return self._spanning_links(lambda index: np.arange(index + 1, len(self._sets)))

    def links_across(self) -> pa.Table:
        return self._spanning_links(self._opposite)

    def _spanning_links(self, partners: Callable[[int], np.ndarray]) -> pa.Table:
        """Return edges from each non-root label to the lowest label of its component within this tile pair."""
        roots = self._labels.copy()
        for index in range(len(roots)):
            if np.all(roots[index:] == roots[index]):
                break
            candidates = partners(index)
            for other in self._close_to(
                index, candidates[roots[candidates] != roots[index]]
            ):
                if roots[index] != roots[other] and self._overlap(index, other):
                    roots[roots == max(roots[index], roots[other])] = min(
                        roots[index], roots[other]
                    )
        is_relabeled = roots != self._labels
        return pa.table(
            {"node": self._labels[is_relabeled], "other": roots[is_relabeled]}
        )

    def all_links(self) -> pa.Table:
        edges = [
            (self._labels[index], self._labels[other], *overlap)
            for index in range(len(self._sets))
            for other in self._close_to(index, self._opposite(index))
            if (overlap := self._overlap(index, other))
        ]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 4).T),
            ["node", "other", "n_common", "n_union"],
        )
