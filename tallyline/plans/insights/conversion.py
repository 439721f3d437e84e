"""Trial-to-paid conversion prediction from a company's first week of usage."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import normalize_text
from tallyline.functions.time import MICROS_PER_DAY, floor_divide
from tallyline.operators.grouping import group_counts, union_by_name
from tallyline.plans.insights.adoption import trial_week_events
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import materialize, run_concurrently

FOLDS = 5
# Number of feature hashing buckets for terms such as product area and industry.
HASHED_FEATURES = 2**14
L2_REG_PARAM = 0.02


def build_trial_features(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Return (company_id, first_week_events, converted, features) for each company with first-week events.

    Features cover event count, active days, distinct locations, usage per product area and industry.
    Labels are not used to select or compute features, which avoids target leakage.
    """
    day_offset = floor_divide(F.col("micros_since_signup"), MICROS_PER_DAY).cast("int")
    trial_events = trial_week_events(events, companies)
    raw_area_usage = trial_events.groupBy(
        "company_id", "location_id", "product_area"
    ).agg(
        F.count("*").alias("events"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), day_offset)).alias("day_bits"),
    )
    usage = materialize(raw_area_usage)
    area_usage = usage.groupBy(
        "company_id", normalize_text("product_area").alias("area")
    ).agg(F.sum("events").alias("events"), F.bit_or("day_bits").alias("day_bits"))
    company_usage = area_usage.groupBy("company_id").agg(
        F.sum("events").alias("first_week_events"),
        F.bit_count(F.bit_or("day_bits")).alias("days"),
        F.flatten(
            F.collect_list(
                _log_scaled_terms(F.concat(F.lit("area "), "area"), "events")
            )
        ).alias("areas"),
    )
    location_counts = usage.groupBy("company_id").agg(
        F.count_distinct("location_id").alias("locations")
    )
    terms = F.concat(
        _log_scaled_terms(F.lit("events"), "first_week_events"),
        _log_scaled_terms(F.lit("locations"), "locations"),
        F.array_repeat(F.lit("days"), "days"),
        "areas",
        F.array(F.concat(F.lit("industry "), "industry")),
    )
    joined = company_usage.join(location_counts, "company_id").join(
        companies, "company_id"
    )
    with_terms = joined.withColumn("terms", F.array_compact(terms))
    hashed = HashingTF(
        numFeatures=HASHED_FEATURES, inputCol="terms", outputCol="features"
    ).transform(with_terms)
    return hashed.select("company_id", "first_week_events", "converted", "features")


def out_of_fold_scores(examples: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Replace ``features`` with an out-of-fold logistic regression ``score``.

    Companies are assigned to folds by a hash of their id. All rows in a fold, labelled or not, are scored by a
    model trained on the labelled rows of the other folds.
    """
    examples = materialize(
        examples.withColumn("fold", F.pmod(F.xxhash64("company_id"), F.lit(folds)))
    )
    labelled = examples.filter(F.col("converted").isNotNull())
    label_counts = group_counts(labelled, ["fold", "converted"], "companies").collect()

    def score_fold(fold: int) -> DataFrame:
        holdout = examples.filter(F.col("fold") == fold)
        train_count = sum(row.companies for row in label_counts if row.fold != fold)
        positive_count = sum(
            row.companies for row in label_counts if row.fold != fold and row.converted
        )
        if positive_count in (0, train_count):
            # Fall back to the Laplace-smoothed rate when the training set is empty or has only one class.
            return holdout.withColumn(
                "score", F.lit((positive_count + 1) / (train_count + 2))
            )
        # Without standardization, L2 regularization keeps the weights of rare areas and industries near zero.
        estimator = LogisticRegression(
            regParam=L2_REG_PARAM, standardization=False, tol=1e-4
        )
        train = labelled.filter(F.col("fold") != fold).withColumn(
            "label", F.col("converted").cast("double")
        )
        return (
            estimator.fit(train)
            .transform(holdout)
            .select(*holdout.columns, vector_to_array("probability")[1].alias("score"))
        )

    scored_folds = run_concurrently(
        examples.sparkSession, *[partial(score_fold, fold) for fold in range(folds)]
    )
    return union_by_name(scored_folds).drop("fold", "features")


def predict_conversion(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Predict each company's probability of converting to a paid plan from its first week of usage."""
    examples = build_trial_features(
        read_table(spark, data_dir, "usage_events"),
        read_table(spark, data_dir, "companies"),
    )
    return out_of_fold_scores(examples, folds)


def _log_scaled_terms(term: Column, count_col: str) -> Column:
    """Repeat a term once per binary digit of the count, so that its term frequency is log-scaled."""
    return F.array_repeat(term, F.length(F.bin(count_col)))
