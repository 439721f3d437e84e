"""Grouped aggregations used by the report: top-N groups, per-group flags and per-group counts.

All use partial aggregation, so a hot key is reduced to one row per task before the shuffle.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.ranking import top_rows

# Each key set in a pass is shuffled with the columns of all the others, so wide tables are split across passes.
MAX_SHARED_COLUMNS = 8
# When there are few passes, a key set only shares one if its column count grows by at most this factor.
MAX_WIDENING = 2
# Every pass opens every file, so columns start sharing passes above this column count.
MAX_COLUMN_PASSES = 10


def group_counts(
    df: DataFrame,
    keys: Sequence[Column | str],
    count_column: str,
    min_count: int = 1,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count rows grouped by ``keys``, keeping groups with at least ``min_count`` rows. Null keys are included.

    Additional aggregates in ``also`` are computed in the same pass.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias(count_column), *also)
    return counts if min_count <= 1 else counts.filter(F.col(count_column) >= min_count)


def group_flag(
    df: DataFrame, keys: Sequence[Column | str], condition: Column, flag_column: str
) -> DataFrame:
    """Flag whether any row in each group satisfies ``condition``. The flag is never null."""
    return df.groupBy(*keys).agg(any_true(condition).alias(flag_column))


def any_true(condition: Column) -> Column:
    """Aggregate to true if any row satisfies ``condition``, and to false otherwise, even if it is always null."""
    return F.coalesce(F.bool_or(condition), F.lit(False))


def top_n_groups(
    df: DataFrame,
    key: str,
    n: int,
    count_column: str,
    weight: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` non-null values of ``key`` by descending row count, breaking ties by ascending value.

    ``weight`` names the count column if ``df`` is pre-aggregated. If ``by`` is given, the top ``n`` is
    computed separately for each group.
    """
    total = F.sum(weight) if weight else F.count("*")
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(total.alias(count_column))
    )
    return top_rows(counts, [F.desc(count_column), F.asc(key)], n, by)


def count_by_key_sets(
    df: DataFrame,
    key_sets: Sequence[Sequence[str]],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count rows per key for several distinct sets of key columns, sharing scans and shuffles between them.

    Returns ``by``, all key columns (null if not in the row's key set), ``key_set`` (the index into
    ``key_sets``), ``key_rows`` and the additional aggregates in ``also``.
    """
    if len(set(map(frozenset, key_sets))) < len(key_sets):
        raise ValueError(f"the key sets must differ: {key_sets}")
    max_widening = (
        MAX_WIDENING if len(key_sets) <= MAX_COLUMN_PASSES else MAX_SHARED_COLUMNS
    )
    passes = _plan_passes(key_sets, MAX_SHARED_COLUMNS, max_widening)
    return union_by_name(
        _count_grouping_sets(df, pass_key_sets, by, also) for pass_key_sets in passes
    )


def count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for ``columns`` of a stored table, like ``count_by_key_sets`` with one key set per column.

    If there are few columns, each gets its own pass. On Parquet no column is read twice, and the narrow keys
    are counted up to twice as fast as in one shared pass, mainly because they spill less.
    """
    key_sets = [[column] for column in columns]
    passes = _plan_passes(
        key_sets, min(math.ceil(len(columns) / MAX_COLUMN_PASSES), MAX_SHARED_COLUMNS)
    )
    return union_by_name(
        _count_grouping_sets(df, pass_key_sets) for pass_key_sets in passes
    )


def order_timestamps_first(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Reorder the grouping ``keys`` so that timestamp columns come first.

    When an aggregation sorts or spills, its first key is much cheaper to compare than the others, so that
    key should have the fewest ties.
    """
    is_timestamp = {
        key: dtype.startswith("timestamp")
        for key, (_, dtype) in zip(keys, df.select(*keys).dtypes, strict=True)
    }
    return sorted(keys, key=is_timestamp.get, reverse=True)


def key_set_name(names: Sequence[str]) -> Column:
    """Map the ``key_set`` index from ``count_by_key_sets`` to its name in ``names``."""
    return F.lit(list(names))[F.col("key_set")]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _distinct_key_columns(key_sets: Iterable[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(column for keys in key_sets for column in keys))


def _plan_passes(
    key_sets: Sequence[Sequence[str]],
    max_columns: int,
    max_widening: int = MAX_SHARED_COLUMNS,
) -> list[dict[int, Sequence[str]]]:
    """Pack key sets into passes (first fit), keyed by their index. A key set too wide to share gets its own pass."""

    def can_share_pass(sets: list[Sequence[str]]) -> bool:
        return len(_distinct_key_columns(sets)) <= min(
            max_columns, max_widening * min(map(len, sets))
        )

    passes = []
    for i, keys in enumerate(key_sets):
        if shared_pass := next(
            (sets for sets in passes if can_share_pass([*sets.values(), keys])), None
        ):
            shared_pass[i] = keys
        else:
            passes.append({i: keys})
    return passes


def _count_grouping_sets(
    df: DataFrame,
    key_sets: Mapping[int, Sequence[str]],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    aggregates = [F.count("*").alias("key_rows"), *also]
    columns = order_timestamps_first(
        df, [*_distinct_key_columns(key_sets.values()), *by]
    )
    if len(key_sets) == 1:
        return df.groupBy(*columns).agg(F.lit(*key_sets).alias("key_set"), *aggregates)
    groupings = {i: [*keys, *by] for i, keys in key_sets.items()}

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in keys
        )

    key_set_index = F.coalesce(
        *[
            F.when(F.grouping_id() == get_grouping_id(keys), i)
            for i, keys in groupings.items()
        ]
    )
    return df.groupingSets(list(groupings.values()), *columns).agg(
        key_set_index.alias("key_set"), *aggregates
    )
