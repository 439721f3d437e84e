"""Location segmentation by device mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.rows import all_not_null
from tallyline.functions.text import normalize_text
from tallyline.plans.report.questions import location_device_counts
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import materialize

MAIN_DEVICES = ("ios", "android", "windows", "macos")
SHARE_COLUMNS = tuple(f"{device}_share" for device in (*MAIN_DEVICES, "other"))


def device_shares(events: DataFrame) -> DataFrame:
    """Return each location's count of events with a non-null device and the share of each device category."""
    counts = location_device_counts(
        events.filter(all_not_null(["location_id", "device_os"]))
    )
    device = normalize_text("device_os")
    total = F.sum("total_events")
    conditions = [device == name for name in MAIN_DEVICES] + [
        ~device.isin(*MAIN_DEVICES)
    ]
    shares = [
        F.sum(F.when(condition, F.col("total_events")).otherwise(0)) / total
        for condition in conditions
    ]
    return (
        counts.groupBy("location_id")
        .agg(total, *shares)
        .toDF("location_id", "total_events", *SHARE_COLUMNS)
    )


def cluster_locations_by_device(
    spark: SparkSession, data_dir: str, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster locations by their device shares with k-means. All locations are weighted equally."""
    locations = materialize(device_shares(read_table(spark, data_dir, "usage_events")))
    if locations.isEmpty():
        return locations.withColumn("segment", F.lit(0))
    with_features = locations.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    # The default solver fails when there are fewer distinct feature vectors than clusters.
    k_means = KMeans(
        k=segments,
        seed=seed,
        maxIter=100,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    )
    return k_means.fit(with_features).transform(with_features).drop("features")
