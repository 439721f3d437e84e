"""Grouping of locations into businesses based on shared users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.components import connected_components
from tallyline.operators.grouping import group_counts
from tallyline.operators.joins import join_lookup
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import materialize


def linked_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of locations that share users, and count each component's events.

    Edges connect each of a user's locations to their minimum location id rather than pairwise, so a user with
    k locations produces k edges instead of k squared. Placeholder ids produce no edges.
    """
    events = read_table(spark, data_dir, "usage_events").filter(
        F.col("location_id") > 0
    )
    location_user_counts = materialize(
        group_counts(events, ["location_id", "user_id"], "events")
    )
    user_locations = location_user_counts.filter(F.col("user_id") > 0).select(
        "user_id", F.col("location_id").alias("node")
    )
    user_stats = user_locations.groupBy("user_id").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("locations")
    )
    edges = join_lookup(
        user_locations, user_stats.filter(F.col("locations") > 1), ["user_id"]
    )
    components = connected_components(edges).withColumnRenamed("node", "location_id")

    locations = location_user_counts.groupBy("location_id").agg(
        F.sum("events").alias("events")
    )
    with_component = locations.join(components, "location_id", "left")
    members = materialize(
        with_component.withColumn("component", F.coalesce("component", "location_id"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("location_id").alias("group_id"),
        F.count("*").alias("group_locations"),
        F.sum("events").alias("group_events"),
    )
    return join_lookup(members, component_stats, ["component"]).drop(
        "component", "events"
    )
