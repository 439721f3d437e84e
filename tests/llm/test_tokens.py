"""Test token files, token counts and BPE against the reference tokenizer libraries."""

import base64
import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm import byte_bpe, jobs
from tallyline.llm.kernels.pretokens import SPLIT_PATTERN
from tallyline.llm.token_counts import count_tokens, build_token_count_table
from tallyline.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_TEXTS, VERY_LONG_TEXT, documents
from tests.support import (
    MANY_PARTITIONS,
    create_df,
    parquet_files,
    records,
    collect_rows,
    settings,
    find_shuffles,
)

TEXTS = [*EDGE_TEXTS, VERY_LONG_TEXT, *EDGE_TEXTS]


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def load_tiktoken_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, path.read_text().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_files_contain_all_documents_in_id_order(
    spark, tiny_dir, out, library_ids
):
    docs = sorted(records(tiny_dir, "documents"), key=lambda doc: doc["doc_id"])
    ids_per_doc = [library_ids(doc["text"]) + [0] for doc in docs]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    with settings(spark, MANY_PARTITIONS):
        actual = sorted(collect_rows(jobs.range_coded_tokens(spark, tiny_dir, out)))
    assert actual == [
        (doc["doc_id"], offset, len(ids), zlib.crc32(pack_ids(ids)))
        for doc, offset, ids in zip(docs, offsets, ids_per_doc)
    ]
    file_sizes = [path.stat().st_size for path in parquet_files(out)]
    assert len(file_sizes) == 8 and sum(file_sizes) < 1.25 * sum(map(len, ids_per_doc))


def test_token_files_handle_edge_case_rows(spark, out, library_ids):
    rows = [
        (-(2**63), "first"),
        *enumerate(TEXTS),
        (99, "twice"),
        (99, "twice"),
        (None, "no id"),
    ]
    docs_df = create_df(spark, rows[::-1], DOCUMENT_SCHEMA).withColumns(
        {"shard": F.lit("x"), "start": F.lit("x")}
    )
    write_token_files(docs_df, out, jobs.TOKENIZER_FILE, end_id=2**32 - 1)
    actual = collect_rows(
        read_token_files(spark, out).orderBy("start").select("doc_id", "ids")
    )
    assert actual == [
        (doc_id, library_ids(text) + [2**32 - 1]) for doc_id, text in rows
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs_df, out, jobs.TOKENIZER_FILE, end_id=0)


@pytest.mark.parametrize("entries", [0, 20, 10_000])
def test_token_counts_match_library_for_any_lookup_table_size(
    spark, library_ids, entries
):
    docs_df = documents(spark, TEXTS).withColumn("N_TOKENS", F.lit("x"))
    counts_df = count_tokens(
        docs_df,
        jobs.TOKENIZER_FILE,
        build_token_count_table(docs_df, jobs.TOKENIZER_FILE, entries=entries),
    )
    assert collect_rows(counts_df) == [
        (i, text, len(library_ids(text))) for i, text in enumerate(TEXTS)
    ]
    assert find_shuffles(counts_df) == []


def test_count_tokens_encodes_full_text_for_other_tokenizer_types(spark, tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_TEXTS], add_special_tokens=False
    )
    assert collect_rows(
        count_tokens(documents(spark, EDGE_TEXTS), path).select("n_tokens")
    ) == [(len(e),) for e in encodings]


def test_token_count_report_flags_long_documents(spark, tiny_dir, library_ids):
    docs = records(tiny_dir, "documents")
    sizes = [
        (doc["doc_id"], len(doc["text"].encode()), len(library_ids(doc["text"])))
        for doc in docs
    ]
    assert collect_rows(jobs.token_count_report(spark, tiny_dir)) == [
        (*size, size[2] > 1024) for size in sizes
    ]


@pytest.mark.parametrize(
    "ranks", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_bpe_matches_tiktoken_and_round_trips(spark, tokenizer_dir, ranks):
    encode = load_tiktoken_encoder(tokenizer_dir / ranks)
    docs_df = documents(spark, TEXTS).withColumns(
        {"ids": F.lit("x"), "decoded": F.lit("x")}
    )
    result_df = byte_bpe.decode(byte_bpe.encode(docs_df, ranks), ranks).drop(
        "doc_id", "text"
    )
    assert collect_rows(result_df) == [
        (ids := encode(text or ""), len(ids), (text or "").encode()) for text in TEXTS
    ]
    assert find_shuffles(result_df) == []


def test_round_trip_report_includes_token_and_text_digests(
    spark, tiny_dir, tokenizer_dir
):
    encode = load_tiktoken_encoder(tokenizer_dir / jobs.RANK_FILE)
    expected = []
    for doc in records(tiny_dir, "documents"):
        ids = encode(doc["text"])
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (pack_ids(ids), doc["text"].encode())
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_rows(jobs.bpe_round_trip(spark, tiny_dir)) == expected


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark):
    assert collect_rows(
        byte_bpe.decode(create_df(spark, [(None,)], "ids array<int>"), jobs.RANK_FILE)
    ) == [(None, b"")]
    with pytest.raises(PythonException, match="token ids must lie"):
        byte_bpe.decode(
            create_df(spark, [([50_256],)], "ids array<int>"), jobs.RANK_FILE
        ).collect()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_ids):
    # Synthetic input containing an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert count_tokens(docs_df, jobs.TOKENIZER_FILE).first().n_tokens == len(
        library_ids("a�b")
    )


def test_empty_input_returns_no_rows(spark, out):
    docs_df = documents(spark, [])
    write_token_files(docs_df, out, jobs.TOKENIZER_FILE, end_id=0)
    assert collect_rows(read_token_files(spark, out)) == []
    assert collect_rows(count_tokens(docs_df, jobs.TOKENIZER_FILE)) == []
    assert (
        collect_rows(
            byte_bpe.decode(byte_bpe.encode(docs_df, jobs.RANK_FILE), jobs.RANK_FILE)
        )
        == []
    )
