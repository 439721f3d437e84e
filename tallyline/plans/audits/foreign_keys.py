"""Referential integrity checks: foreign key values must exist in the parent table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.grouping import group_counts, union_by_name
from tallyline.sources.tables import read_table

# (child table, key column, parent table). The key column has the same name in both tables.
FOREIGN_KEYS = (
    ("usage_events", "company_id", "companies"),
    ("usage_feed", "company_id", "companies"),
    ("usage_feed", "delivery_id", "deliveries"),
    ("usage_export", "company_id", "companies"),
    ("report_requests", "company_id", "companies"),
)


def count_orphans(child_df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return one row counting rows with a non-null key, orphans missing from ``parent_df``, and distinct orphan keys.

    Both sides are reduced to one row per key before the join.
    """
    key_counts = group_counts(
        child_df.filter(F.col(column).isNotNull()), [column], "rows"
    )
    parent_keys = parent_df.select(column, F.lit(True).alias("known")).distinct()
    orphan_rows = F.when(F.col("known").isNull(), F.col("rows"))
    return key_counts.join(parent_keys, column, "left").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("element_count"),
        F.coalesce(F.sum(orphan_rows), F.lit(0)).alias("unexpected_count"),
        F.count(orphan_rows).alias("unknown_ids"),
        (F.count(orphan_rows) == 0).alias("success"),
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reference an unknown company or delivery, which an inner join would silently drop."""
    names = {name for table, _, parent in FOREIGN_KEYS for name in (table, parent)}
    tables = {name: read_table(spark, data_dir, name) for name in names}
    return union_by_name(
        count_orphans(tables[table], column, tables[parent]).select(
            F.lit(table).alias("task"),
            F.lit(column).alias("target"),
            F.lit(parent).alias("listed_in"),
            "*",
        )
        for table, column, parent in FOREIGN_KEYS
    )
