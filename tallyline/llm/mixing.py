"""Mix sources to target weights using capped water-filling.

The budget is allocated by weight. A source whose allocation would need more than ``max_epochs`` passes is capped,
and the excess is redistributed to the other sources by weight until none exceeds its cap. Each document is then
repeated once per full epoch of its source. The remaining fractional epoch is filled by sampling whole documents in
a seeded random order, so a source deviates from its target by at most half a document.

Only document sizes are shuffled. The plan has one row per source, from which any task can compute a document's
number of copies.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.rows import named
from tallyline.llm.columns import columns_except, unique_column_name, word_count
from tallyline.operators.joins import join_lookup
from tallyline.sources.workspace import materialize

# The sampling hash range is split into 2 ** 12 buckets. Only one is sorted, so no task processes a whole source.
BUCKET_BITS = 12


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``. The key None matches the null source."""
    entries = [
        (F.lit(name), F.lit(float(weight)))
        for name, weight in weights.items()
        if name is not None
    ]
    mapped_weight = F.try_element_at(
        F.create_map(*chain(*entries)).cast("map<string,double>"), F.col("source")
    )
    return F.coalesce(
        mapped_weight,
        F.when(F.col("source").isNull(), weights.get(None, default)).otherwise(default),
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to the sources, ordered by name with nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[position % len(weights)]


class Mix:
    """A plan for mixing ``docs`` into a corpus of ``budget`` times their total word count.

    ``weight`` is an expression over a (source, source_size) table with one row per source, such as
    ``weights_by_name(...)`` or ``F.sqrt("source_size")``. Sources with a null or non-positive weight are
    excluded. If the budget exceeds the combined caps, every weighted source stops at its cap.

    A null source is treated like any other, and null text has size 0. Rows with the same id and text have the
    same sampling hash, so they are sampled as one large document. The mix is deterministic for given rows and
    seed, regardless of partitioning. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        budget: float = 1.0,
        max_epochs: float = 2.0,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        if budget < 0 or max_epochs < 0:
            raise ValueError("budget and max_epochs must not be negative")
        self._docs = docs
        # Wrapping the source in a struct makes the join key null-safe, so the null source joins like any other.
        self._key = F.struct(named(source_column).alias("source"))
        self._place = F.xxhash64(F.lit(seed), named(id_column), named(text_column))
        columns = named(id_column), self._key, self._place, word_count(text_column)
        self._sizes = materialize(
            docs.select(*columns).toDF("id", "key", "place", "size")
        )
        self._id_column = id_column

        totals = self._sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        weighted = totals.select("*", "key.source").withColumn(
            "weight", F.greatest(weight.cast("double"), F.lit(0.0))
        )
        targets = _allocate_budget(materialize(weighted), budget, max_epochs)
        self._plan = materialize(_with_sampling_cutoff(targets, self._sizes))

    def sources(self) -> DataFrame:
        """Return each source with its ``source_size``, ``weight``, ``target`` word count and resulting ``epochs``."""
        return self._plan.select("source", "source_size", "weight", "target", "epochs")

    def report(self) -> DataFrame:
        """Return each document's id, ``size``, ``source_size``, source ``target``, words ``taken`` and ``copies``."""
        planned = join_lookup(self._sizes, self._plan, ["key"])
        copies = _num_copies(F.col("epochs"), F.col("place"), F.col("last_place"))
        sampled_words = (copies * F.col("size")).alias("taken")
        doc_id = F.col("id").alias(self._id_column)
        return planned.select(
            doc_id,
            "size",
            "source_size",
            "target",
            sampled_words,
            copies.alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy of each input row and a zero-based ``epoch``."""
        key_column = unique_column_name(self._docs, "mix_key")
        plan_column = unique_column_name(self._docs, "mix_plan")
        plans = self._plan.select(
            F.col("key").alias(key_column),
            F.struct("epochs", "last_place").alias(plan_column),
        )
        planned = join_lookup(
            self._docs.withColumn(key_column, self._key), plans, [key_column]
        )
        copies = _num_copies(
            F.col(plan_column).epochs, self._place, F.col(plan_column).last_place
        )
        epochs = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
        return planned.select(
            *columns_except(self._docs, ["epoch"]), F.explode(epochs).alias("epoch")
        )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` and ``epochs``, raising the level (words per unit of weight) until no more sources are capped."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    level, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = weight * level < cap
        allocatable = F.sum(size) * float(budget) - F.sum(
            F.when(is_uncapped, 0).otherwise(size)
        ) * float(max_epochs)
        # Sum the weights as decimals so that the result does not depend on row order.
        weight_sum = F.sum(F.when(is_uncapped, weight).cast("decimal(38,18)")).cast(
            "double"
        )
        n_uncapped, uncapped_weight, remaining = sources.agg(
            F.count_if(is_uncapped), weight_sum, allocatable
        ).first()
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            break
        level = max(level, remaining / uncapped_weight)
        prev_n_uncapped = n_uncapped
    epochs = (
        F.when(is_uncapped, weight * level / size)
        .when(weight > 0, float(max_epochs))
        .otherwise(0.0)
    )
    return sources.withColumns(
        {"target": F.least(weight * level, cap), "epochs": epochs}
    )


def _with_sampling_cutoff(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``last_place``, the inclusive sampling hash cutoff for each source's fractional epoch, or null if none."""

    def with_preceding_words(df: DataFrame, order_by: str) -> DataFrame:
        return df.withColumn(
            "before",
            F.sum("size").over(Window.partitionBy("key").orderBy(order_by))
            - F.col("size"),
        )

    size = F.col("size")
    words_before = F.col("before")
    quota = F.col("wanted")
    bucketed = sizes.withColumn("stretch", F.shiftright("place", 64 - BUCKET_BITS))
    buckets = with_preceding_words(
        bucketed.groupBy("key", "stretch").agg(F.sum(size).alias("size")), "stretch"
    )
    quotas = targets.select(
        "key", (F.col("epochs") % 1 * F.col("source_size")).alias("wanted")
    )
    cutoff_buckets = buckets.join(quotas, "key").filter(
        (words_before < quota) & (quota <= words_before + size)
    )
    bucket_quotas = materialize(
        cutoff_buckets.select("key", "stretch", (quota - words_before).alias("wanted"))
    )

    candidates = join_lookup(bucketed, bucket_quotas, ["key", "stretch"])
    hash_totals = with_preceding_words(
        candidates.groupBy("key", "wanted", "place").agg(F.sum(size).alias("size")),
        "place",
    )
    # A document is sampled if the quota extends past its midpoint.
    fallback_cutoff = F.try_subtract(F.min("place"), F.lit(1))
    cutoff = F.coalesce(
        F.max(F.when(words_before + size / 2 < quota, F.col("place"))), fallback_cutoff
    )
    return targets.join(
        hash_totals.groupBy("key").agg(cutoff.alias("last_place")), "key", "left"
    )


def _num_copies(epochs: Column, sampling_hash: Column, cutoff: Column) -> Column:
    return F.floor(epochs) + F.when(sampling_hash <= cutoff, 1).otherwise(0)
