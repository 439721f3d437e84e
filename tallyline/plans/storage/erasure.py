"""Delete the events of erased accounts from the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.grouping import group_counts, union_by_name
from tallyline.operators.joins import fits_broadcast, join_lookup
from tallyline.plans.storage.history import sort_by_time, get_or_create_history
from tallyline.sources.outputs import OutputTable
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import materialize


def purge(history: OutputTable, companies: DataFrame) -> DataFrame:
    """Delete rows with a valid (positive) company id that is not in ``companies``, and return per-date counts.

    A single column-pruned scan finds the affected files, and only those are rewritten. The replaced files are removed
    from the table. Files from an earlier run are retained next to it, so erasure is complete only once their owner
    deletes them.
    """
    history.clear_abandoned()
    keys = ["event_date", history.file_name().alias("file"), "company_id"]
    event_counts = materialize(group_counts(history.read(), keys, "events"))
    company_ids = (
        event_counts.filter(F.col("company_id") > 0).select("company_id").distinct()
    )
    erased_ids = materialize(
        company_ids.join(companies.select("company_id"), "company_id", "left_anti")
    )
    delete_counts = join_lookup(event_counts, erased_ids, ["company_id"], "left_semi")
    if affected_files := [
        row.file for row in delete_counts.select("file").distinct().collect()
    ]:
        existing_rows = history.read_files(affected_files)
        retained_rows = join_lookup(
            existing_rows, erased_ids, ["company_id"], "left_anti"
        ).select(*existing_rows.columns)
        if not fits_broadcast(erased_ids):
            retained_rows = retained_rows.hint("rebalance", "event_date")
        history.swap(sort_by_time(retained_rows), affected_files)

    metrics = [
        event_counts.groupBy("event_date").agg(F.sum("events").alias("rows_before")),
        delete_counts.groupBy("event_date").agg(
            F.sum("events").alias("rows_deleted"),
            F.count_distinct("company_id").alias("erased_companies"),
        ),
        group_counts(history.read(), ["event_date"], "rows_after"),
    ]
    metric_cols = ("rows_before", "rows_deleted", "erased_companies", "rows_after")
    return (
        union_by_name(metrics)
        .groupBy("event_date")
        .agg(*[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in metric_cols])
    )


def purge_erased_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the events of erased accounts from the history table and return deletion counts per date."""
    return purge(
        get_or_create_history(spark, data_dir, output_dir),
        read_table(spark, data_dir, "companies"),
    )
