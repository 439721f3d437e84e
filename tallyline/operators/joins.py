"""Size- and skew-aware joins between a large table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tallyline.functions.rows import named, row_hash
from tallyline.operators.skew import SALT_COLUMN, HotKeys

SMALL_LOOKUP_ROWS = 500
MAX_EXPANSION = 8
TINY_SHARE = 0.01
MIN_SLICE_ROWS = 100_000
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# The Bloom filter in ``prefilter`` has at most 2 ** 21 64-bit words, about 100 MB when broadcast.
FILTER_ADDRESS_BITS = 21
# With this many keys, the filter's false positive rate is about 2%.
FILTER_CAPACITY = 10_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a limit proves that ``df`` is short, or its size is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark estimates a Parquet table by its compressed size. So unless that is tiny, the rows are also measured,
    and may take ``MAX_EXPANSION`` times the threshold at most.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.maxRows().isDefined() and plan.maxRows().get() <= SMALL_LOOKUP_ROWS:
        return True
    estimate = _estimate_size_bytes(df)
    threshold = _broadcast_threshold(df)
    if estimate > threshold:
        return False
    return (
        estimate <= threshold * TINY_SHARE
        or _measure_size_bytes(df) <= threshold * MAX_EXPANSION
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup``, which has few rows per key.

    A small ``lookup`` is broadcast. Otherwise the keys of ``df`` are counted first, hot keys are salted,
    and their lookup rows are replicated for each salt value. AQE skew join handling cannot be
    relied on here: it does not apply next to an aggregation on the join key.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    hot_keys = HotKeys(df, on, min_slice_rows)
    salted_lookup = hot_keys.copy_per_slice(lookup)
    if _estimate_size_bytes(lookup) <= _broadcast_threshold(lookup):
        # Force a sort-merge join, or Spark would still broadcast the lookup based on its compressed size.
        salted_lookup = salted_lookup.hint("merge")
    return (
        hot_keys.sliced_rows()
        .join(salted_lookup, [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` ahead of an exact join without shuffling it, keeping every row that matches ``keys_df``.

    ``df`` must have the columns of ``keys_df``, with the same types; matching is null-safe. This uses a fixed-size
    blocked Bloom filter, so false positives remain, at a rate that grows with the number of keys.
    """
    return split_by_prefilter(df, keys_df)[0]


def split_by_prefilter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass ``prefilter`` and the rest, which have no match in ``keys_df``."""
    key_hash = row_hash(keys_df.columns)
    address = F.shiftrightunsigned("_hash", 64 - FILTER_ADDRESS_BITS)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    bloom = (
        keys_df.select(key_hash.alias("_hash"))
        .groupBy(address.alias("_address"))
        .agg(F.bit_or(mask).alias("_word"))
    )
    may_match = (address == F.col("_address")) & (
        F.col("_word").bitwiseAND(mask) == mask
    )
    hashed = df.withColumn("_hash", key_hash)
    return tuple(
        hashed.join(F.broadcast(bloom), may_match, how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure_size_bytes(df: DataFrame) -> int:
    """Approximate the in-memory size: 8 bytes per row and per field, plus the length of variable-width values."""
    fixed_width = (BooleanType, DateType, NumericType, TimestampType)
    variable_cols = [
        named(field.name)
        for field in df.schema
        if not isinstance(field.dataType, fixed_width)
    ]
    row_count, *sizes = df.agg(
        F.count("*"),
        *[F.sum(F.octet_length(col.cast("string"))) for col in variable_cols],
    ).first()
    return row_count * 8 * (len(df.columns) + 1) + sum(filter(None, sizes))
