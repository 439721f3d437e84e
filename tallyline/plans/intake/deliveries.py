"""Delivery-level validation against the senders' manifests.

The feed is always aggregated per delivery before joining the manifests, so a large delivery cannot skew the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.rows import content_fingerprint
from tallyline.functions.usage import is_invalid_event
from tallyline.operators.copies import deduplicate_by_key
from tallyline.operators.grouping import group_counts
from tallyline.operators.joins import fits_broadcast, join_lookup, prefilter
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable
from tallyline.sources.schemas import EVENT_COLUMNS
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import resolve_job_dir, materialize, run_concurrently


def validate_deliveries(feed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return each delivery's row counts, ``records`` fingerprint and ``outcome`` (a failure reason or 'published')."""
    stats = feed.groupBy("delivery_id").agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_invalid_event()).alias("bad_rows"),
        _records_fingerprint().alias("records"),
    )
    outcome = (
        F.when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != F.col("total_rows"), "wrong_count")
        .when(F.col("bad_rows") > 0, "bad_rows")
        .otherwise("published")
    )
    return stats.join(manifests, "delivery_id", "left").select(
        *stats.columns, outcome.alias("outcome")
    )


def publish_deliveries(
    feed: DataFrame, manifests: DataFrame, published: OutputTable, held: OutputTable
) -> DataFrame:
    """Upsert valid deliveries into ``published`` and invalid ones into ``held``, and return the validation results.

    ``feed`` must contain all rows of each delivery it includes, and its results supersede those of earlier runs. A
    published delivery is left as is if it still passes with the same records; otherwise its old rows are removed.
    Deliveries absent from the feed are unchanged.
    """
    results = materialize(validate_deliveries(feed, manifests))
    is_valid = F.col("outcome") == "published"

    def get_delivery_rows(deliveries: DataFrame) -> DataFrame:
        outcomes = deliveries.select("delivery_id", "outcome")
        candidates = (
            feed
            if fits_broadcast(outcomes)
            else prefilter(feed, outcomes.select("delivery_id"))
        )
        return join_lookup(candidates, outcomes, ["delivery_id"]).select(
            *feed.columns, "outcome"
        )

    def upsert_published() -> None:
        if not published.exists():
            published.append(
                get_delivery_rows(results.filter(is_valid)).drop("outcome")
            )
            return
        is_unchanged = is_valid & (F.col("records") == F.col("published_records"))
        existing = materialize(
            results.join(_get_published_deliveries(published, results), "delivery_id")
        )
        to_delete = materialize(
            existing.filter(~is_unchanged).select(
                "delivery_id", F.explode("files").alias("file")
            )
        )
        files_to_rewrite = [
            row.file for row in to_delete.select("file").distinct().collect()
        ]
        to_insert = materialize(
            results.filter(is_valid).join(
                existing.filter(is_unchanged), "delivery_id", "left_anti"
            )
        )
        if files_to_rewrite or not to_insert.isEmpty():
            retained_rows = join_lookup(
                published.read_files(files_to_rewrite),
                to_delete,
                ["delivery_id"],
                "left_anti",
            )
            published.swap(
                get_delivery_rows(to_insert).drop("outcome").unionByName(retained_rows),
                files_to_rewrite,
            )

    def upsert_held() -> None:
        held_rows = get_delivery_rows(results.filter(~is_valid))
        if held.exists():
            retained_rows = join_lookup(
                held.read(), results.select("delivery_id"), ["delivery_id"], "left_anti"
            )
            held_rows = held_rows.unionByName(retained_rows)
        held.replace(held_rows)

    run_concurrently(feed.sparkSession, upsert_published, upsert_held)
    return results.drop("records")


def publish_valid_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each delivery and publish either all of its rows or none.

    Writes the ``published`` and ``held`` tables and returns one validation result per delivery.
    """
    output_dir = resolve_job_dir(spark, output_dir, "deliveries")
    return publish_deliveries(
        read_table(spark, data_dir, "usage_feed"),
        read_table(spark, data_dir, "deliveries"),
        OutputTable(spark, join_path(output_dir, "published")),
        OutputTable(spark, join_path(output_dir, "held")),
    )


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery's row count matches the count declared in its manifest.

    A delivery without a declared count fails; one that is declared empty and has no rows passes.
    """
    received = group_counts(
        read_table(spark, data_dir, "usage_feed"), ["delivery_id"], "element_count"
    )
    declared = read_table(spark, data_dir, "deliveries").select(
        "delivery_id", "declared_rows"
    )
    difference = F.abs(F.col("element_count") - F.col("declared_rows"))
    joined = declared.join(received, "delivery_id", "full").fillna({"element_count": 0})
    return joined.withColumns(
        {"unexpected_count": difference, "success": difference.eqNullSafe(0)}
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates of earlier deliveries, which cause double counting in feed aggregates.

    Deliveries are compared by a fixed-size signature: event count, event time range and content
    fingerprint. The earliest arrival is treated as the original.
    """
    signature = {
        "total_rows": F.count("*"),
        "time_span": F.struct(
            F.min("created_at").alias("first"), F.max("created_at").alias("last")
        ),
        "content": content_fingerprint(EVENT_COLUMNS),
    }
    by_delivery = read_table(spark, data_dir, "usage_feed").groupBy("delivery_id")
    agg_exprs = [expr.alias(name) for name, expr in signature.items()]
    with_signature = materialize(
        by_delivery.agg(F.min("received_at").alias("received_at"), *agg_exprs)
    )
    first_arrivals = deduplicate_by_key(
        with_signature, list(signature), ["received_at", "delivery_id"], "copies"
    ).filter(F.col("copies") > 1)
    originals = first_arrivals.withColumnsRenamed(
        {name: f"original_{name}" for name in ("delivery_id", "received_at")}
    )
    duplicates = join_lookup(with_signature, originals, list(signature)).filter(
        F.col("delivery_id") != F.col("original_delivery_id")
    )
    return duplicates.select(
        "delivery_id",
        "received_at",
        "total_rows",
        "original_delivery_id",
        "original_received_at",
    )


def _records_fingerprint() -> Column:
    return content_fingerprint(["record_id"])


def _get_published_deliveries(published: OutputTable, results: DataFrame) -> DataFrame:
    """Return ``published_records`` and ``files`` per delivery. The id range filter lets the scan skip older files."""
    in_range = F.col("delivery_id").between(
        *results.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    )
    published_rows = (
        published.read().filter(in_range).withColumn("file", published.file_name())
    )
    agg_exprs = _records_fingerprint().alias("published_records"), F.collect_set(
        "file"
    ).alias("files")
    return published_rows.groupBy("delivery_id").agg(*agg_exprs)
