"""Jobs that run the corpus operators with production parameters on the tables in a data directory.

Each job takes ``(spark, data_dir)`` and reports on every row of its input table. Large outputs, such as token ids
and formatted text, are returned as digests so that runs or implementations can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import byte_bpe, chat, toxicity, url_filter
from tallyline.llm.columns import sanitize_text
from tallyline.llm.embedding_dedup import find_near_duplicate_vectors
from tallyline.llm.jaccard_join import find_similar_documents
from tallyline.llm.line_quality import clean_lines
from tallyline.llm.mixing import Mix, round_robin_weights
from tallyline.llm.token_counts import count_tokens
from tallyline.llm.token_files import read_token_files, write_token_files
from tallyline.llm.url_filter import ALLOW, BLOCK, ListedRule
from tallyline.sources.files import join_path
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import resolve_job_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 0
CONTEXT_TOKENS = 1024
FOLDS = 5
URL_LIST = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def range_coded_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TOKENIZER_FILE,
) -> DataFrame:
    """Write all documents to compressed token files, read them back, and return each one's position and checksum."""
    path = join_path(resolve_job_dir(spark, output_dir, "range_coded_tokens"), "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer, EOS_TOKEN_ID
    )
    stored = read_token_files(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its number of failing lines, and whether it is kept."""
    return clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text", "clean_text")


def trigram_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word trigram sets have a Jaccard similarity of at least 0.9."""
    return find_similar_documents(
        read_table(spark, data_dir, "documents"), n=3, threshold=0.9
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix with a budget of 1.5x the corpus, round-robin source weights of 3, 1 and 2, and at most 2 epochs."""
    return Mix(docs, round_robin_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).report()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks: str = RANK_FILE
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(docs, ranks, packed=True, with_decoded=True)
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = toxicity.MAX_EXAMPLES
) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the ids from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score(
        docs,
        toxicity.train(toxicity.sample_labelled_examples(docs, labels, max_examples)),
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the turns and loss-masked text back out, and return their digests."""
    text = F.col("formatted")
    # Each digest needs its whole conversation in one partition, so formatting and aggregation share one shuffle.
    parsed = chat.format_conversations(turns.repartition("conv_id")).select(
        "conv_id",
        "part",
        chat.parse_turns(text).alias("turns"),
        chat.extract_masked_text(text, F.col("loss_spans")).alias("loss"),
        F.length(text).alias("chars"),
    )
    sorted_parts = F.sort_array(
        F.collect_list(
            F.struct(F.col("part").isNull(), "part", "turns", "loss", "chars")
        )
    )
    parts = F.col("parts")
    all_turns = F.flatten(parts.turns)
    loss_text = F.array_join(parts.loss, "")
    conversations = parsed.groupBy("conv_id").agg(sorted_parts.alias("parts"))
    return conversations.select(
        "conv_id",
        F.size(all_turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(all_turns, _format_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.aggregate(
            parts.chars, F.lit(0).cast("long"), lambda total, chars: total + chars
        ).alias("formatted_chars"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URLs matched by ``URL_LIST`` serve as labels to mine rules for the remaining URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = url_filter.mine_rules(url_filter.apply_listed_rules(pages, URL_LIST))
    return url_filter.filter_urls(pages, URL_LIST, mined_rules).drop("url")


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    with_byte_counts = docs.select(
        "doc_id",
        "text",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
    )
    return (
        count_tokens(with_byte_counts, tokenizer)
        .drop("text")
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def _format_turn(turn: Column) -> Column:
    return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
