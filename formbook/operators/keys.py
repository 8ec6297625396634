"""Skew-tolerant deduplication, joins and upserts by key.

The aggregations use partial aggregation before the shuffle, and Spark can split the join's skewed partitions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, lit

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**20


def drop_exact_duplicates(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys``, assuming that rows with the same key are identical.

    String columns are added to the grouping key. This does not change the result, but leaves only
    fixed-width values to aggregate, so Spark uses hash aggregation instead of sort aggregation.
    """
    string_cols = [
        name for name, dtype in rows.dtypes if dtype == "string" and name not in keys
    ]
    return rows.dropDuplicates([*keys, *string_cols])


def latest(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``. Also supports streaming DataFrames."""
    fields = [
        *order_cols,
        *(name for name in rows.columns if name not in (*keys, *order_cols)),
    ]
    latest_rows = rows.groupBy(*keys).agg(
        expr(f"max(struct({', '.join(fields)})) as _row")
    )
    return latest_rows.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def reconcile(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with ``agreed`` flagging whether all its rows match under null-safe equality.

    Input that has already been reconciled is returned unchanged.
    """
    if "agreed" in rows.columns:
        return rows
    values_sql = (
        f"struct({', '.join(name for name in rows.columns if name not in keys)})"
    )
    bounds = rows.groupBy(*keys).agg(
        expr(f"min({values_sql}) as _low"), expr(f"max({values_sql}) as _high")
    )
    return bounds.selectExpr(*keys, "_low.*", "_low = _high as agreed")


def drop_conflicting_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each key whose rows are identical. Keys with conflicting rows are dropped."""
    return reconcile(rows, keys).filter("agreed").drop("agreed")


def conflicting_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that ``drop_conflicting_rows`` drops."""
    return reconcile(rows, keys).filter("not agreed").select(*keys)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys``, tolerating any amount of key skew in ``fact_df``.

    Adaptive query execution broadcasts ``lookup_df`` if it is small. Otherwise it splits skewed
    partitions, but only if both join sides read directly from a shuffle, and a lookup table that
    was just aggregated by the same keys is not shuffled again. Adding a hash of the keys to the join
    keys forces that shuffle on both sides, and provides a numeric sort key ahead of the strings.
    """
    if mismatched_keys := [
        key
        for key in keys
        if fact_df.schema[key].dataType != lookup_df.schema[key].dataType
    ]:
        raise TypeError(
            f"the keys {mismatched_keys} differ in type between the sides, so equal values would hash differently"
        )
    key_hash = expr(f"xxhash64({', '.join(keys)})")
    joined = fact_df.withColumn("_digest", key_hash).join(
        lookup_df.withColumn("_digest", key_hash), ["_digest", *keys], how
    )
    return joined.drop("_digest")


def with_bloom_flag(
    rows: DataFrame, keys: Sequence[str], lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true where ``keys`` may match the columns of a row in ``lookup_df``.

    Uses a broadcast Bloom filter of bounded size, so ``rows`` is not shuffled. False positives are
    rare, though they increase with tens of millions of keys. There are no false negatives.
    """
    if [rows.schema[key].dataType for key in keys] != [
        field.dataType for field in lookup_df.schema
    ]:
        raise TypeError(
            f"the keys {keys} differ in type between the sides, so equal values would hash differently"
        )

    def build_bloom_exprs(columns: Sequence[str]) -> tuple[str, str]:
        key_hash = f"xxhash64({', '.join(columns)})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
        return f"{key_hash} & {SIEVE_WORDS - 1} as _word", f"{bitmask} as _bits"

    bloom_df = (
        lookup_df.selectExpr(*build_bloom_exprs(lookup_df.columns))
        .groupBy("_word")
        .agg(expr("bit_or(_bits) as _set"))
    )
    probed = rows.selectExpr("*", *build_bloom_exprs(keys)).join(
        broadcast(bloom_df), "_word", "left"
    )
    return probed.withColumn(flag_col, expr("(_set & _bits) <=> _bits")).drop(
        "_word", "_bits", "_set"
    )


def apply_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys occur in ``lookup_df``, plus some false positives. Use before a selective join."""
    return (
        with_bloom_flag(rows, keys, lookup_df.select(*keys), "_passes")
        .filter("_passes")
        .drop("_passes")
    )


def key_range_predicate(rows: DataFrame, *keys: str) -> Column:
    """Build a predicate that each key lies between its min and max in ``rows``, which are computed eagerly.

    Unlike a join with those rows, the predicate is pushed down to the table scan, enabling file skipping.
    """
    key_ranges = rows.agg(*(array(F.min(key), F.max(key)) for key in keys)).first()
    return reduce(
        and_,
        (
            col(key).between(*map(lit, bounds))
            for key, bounds in zip(keys, key_ranges, strict=True)
        ),
    )


def add_new_columns(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the columns of ``source`` that ``target`` lacks; on a name collision the target's column is kept."""
    new_cols = [name for name in source.columns if name not in target.columns]
    return target.join(source.select(*keys, *new_cols), list(keys), how)


def upserted(rows: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``rows``, replacing rows with matching keys and inserting the rest.

    Only rows that pass the Bloom filter are shuffled; the others pass through in a second scan.
    """
    flagged = with_bloom_flag(rows, keys, changes.select(*keys), "_suspect")
    false_positives = flagged.filter("_suspect").join(
        changes.select(*keys), list(keys), "left_anti"
    )
    unchanged = (
        flagged.filter("not _suspect").unionByName(false_positives).drop("_suspect")
    )
    return unchanged.unionByName(changes).selectExpr(*rows.columns)
