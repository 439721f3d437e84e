"""Corpus pipeline from raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage takes the session, the documents and the data directory. All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.rows import named
from tallyline.llm import byte_bpe, jobs, toxicity
from tallyline.llm.columns import sanitize_text
from tallyline.llm.jaccard_join import drop_near_duplicates
from tallyline.llm.line_quality import clean_lines
from tallyline.sources.files import join_path
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import resolve_job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic by a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept unless most training examples are toxic. If there are no labels, nothing is dropped.
    """
    examples = toxicity.sample_labelled_examples(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        toxicity.score(_wrap_row_in_struct(docs, "text"), toxicity.train(examples))
        .filter("predicted = 0")
        .select("row.*")
    )


def keep_clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents.

    If present, ``n_chars`` is updated to the length of the cleaned text.
    """
    overrides = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
    columns = [
        overrides.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name)
        for f in docs.schema
    ]
    return (
        clean_lines(_wrap_row_in_struct(docs, "text")).filter("kept").select(*columns)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, Jaccard threshold 0.8), keeping the lowest id in each cluster.

    Duplicate rows are reduced to one. Texts with no words never match other documents.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard source mix. Null is treated as its own source."""
    return (
        jobs.build_standard_mix(_wrap_row_in_struct(docs, "doc_id", "text", "source"))
        .documents()
        .select("row.*")
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    Null text is treated as empty. Output columns overwrite input columns of the same name.
    """
    encoded_df = byte_bpe.encode(docs, jobs.RANK_FILE, with_decoded=True)
    round_trip = F.col("decoded") == sanitize_text("text").cast("binary")
    return encoded_df.withColumn("round_trip", round_trip).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", keep_clean_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written to a new Parquet table under ``output_dir`` and read back by the next stage.
    Empty input produces empty output at every stage.
    """
    job_dir = resolve_job_dir(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(job_dir, name))
        docs = spark.read.parquet(join_path(job_dir, name))
    return docs


def _wrap_row_in_struct(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns plus a ``row`` struct that keeps operators from overwriting the original columns."""
    return docs.select(
        *required_columns, F.struct(*map(named, docs.columns)).alias("row")
    )
