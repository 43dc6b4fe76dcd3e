"""Tests for token counts and the token store, using the tokenizer libraries as the reference."""

import random
import struct
import zlib

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    document,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    load_vocabulary,
)
from tests.support.tables import assert_same_rows, collect_rows
from tremorbook.llm import plans, token_counts, token_store
from tremorbook.llm.batches import MemoizedFunction

FRAGMENTS = [
    *"aeinst .,;'~\n\r\t▁é́漢𝔘Σ1",
    "  ",
    "the",
    "ing",
    "'s",
    "<s>",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def model_file():
    return load_vocabulary("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(model_file):
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def counter(model_file):
    return token_counts.PrefixCounter(model_file)


@settings(deadline=None, max_examples=200, database=None)
@given(TEXTS_STRATEGY)
def test_prefix_token_counts_match_sentencepiece(counter, pieces, texts):
    expected = [
        [len(pieces.encode(text[:n])) for n in range(len(text) + 1)] for text in texts
    ]
    assert counter(pa.array(texts)).to_pylist() == expected


def test_counts_tokens_in_edge_case_documents(spark, odd_dir, pieces):
    expected = [
        {"doc_id": row["doc_id"], "n_bytes": len(text.encode())}
        | {"n_tokens": (count := len(pieces.encode(text))), "over_limit": count > 4096}
        for row in make_edge_case_documents()
        for text in [row["text"] or ""]
    ]
    actual_df = plans.document_token_counts(spark, odd_dir)
    assert_same_rows(actual_df.drop("chars_within_limit"), expected)


def test_truncation_returns_longest_prefix_within_token_budget(
    spark, model_file, pieces
):
    texts = ["Unquestionably international understanding matters", "𝔘𝔘", "", "short"]
    documents_df = create_corpus_df(
        spark, (document(n, text) for n, text in enumerate(texts))
    )
    prefix_counts_df = token_counts.with_prefix_tokens(documents_df, model_file)
    budgets = range(8)
    truncated_cols = map(token_counts.truncated, budgets)
    actual_df = prefix_counts_df.select(
        "text", token_counts.token_count(9), *truncated_cols
    )
    for text, prefix_token_count, *prefixes in actual_df.collect():
        assert prefix_token_count == len(pieces.encode(text[:9]))
        for budget, prefix in zip(budgets, prefixes, strict=True):
            valid_lengths = (
                n
                for n in range(len(text) + 1)
                if len(pieces.encode(text[:n])) <= budget
            )
            assert prefix == text[: max(valid_lengths)]


def test_memoized_function_is_correct_when_cache_is_full():
    memoized = MemoizedFunction(
        lambda values: pa.array(values.to_numpy() * 2), capacity=3
    )
    for values in ([1, 2, 1], [], [4, 2, 5, 6], [7, 6, 1, 7]):
        assert memoized(pa.array(values, pa.int64())).to_pylist() == [
            2 * value for value in values
        ]


def test_memoized_function_does_not_cache_values_over_max_bytes():
    cache_misses = []

    def compute_lengths(values: pa.Array) -> pa.Array:
        cache_misses.extend(values.to_pylist())
        return pa.array(map(len, values.to_pylist()), pa.int64())

    memoized = MemoizedFunction(compute_lengths, max_bytes=1000)
    long_value = "x" * 2000
    for value in ("short", long_value, "short", long_value):
        assert memoized(pa.array([value])).to_pylist() == [len(value)]
    assert cache_misses == ["short", long_value, long_value]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    vocabulary = load_vocabulary(request.param)
    return token_store.Encoder(vocabulary, 2), Tokenizer.from_buffer(vocabulary)


@settings(deadline=None, max_examples=150, database=None)
@given(TEXTS_STRATEGY)
def test_token_ids_match_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert encoder(pa.array(texts)).to_pylist() == expected


def test_token_store_orders_edge_case_documents_by_id(spark, odd_dir):
    tokenizer = Tokenizer.from_buffer(load_vocabulary("word_bpe_49k.json"))
    actual = sorted(
        collect_rows(plans.token_files(spark, odd_dir)), key=lambda row: row["start"]
    )
    assert [row["start"] for row in actual] == [
        sum(row["n_tokens"] for row in actual[:n]) for n in range(len(actual))
    ]
    first_id, *ids = (row["doc_id"] for row in actual)
    assert first_id is None and ids == sorted(ids)
    expected = []
    for row in make_edge_case_documents():
        tokens = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens))
        expected.append(
            {"doc_id": row["doc_id"], "n_tokens": len(tokens), "ids_crc32": checksum}
        )
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )


def test_orc_files_have_multiple_stripes_and_support_predicate_pushdown(
    spark, tmp_path, capsys
):
    rng = random.Random(10)
    vocabulary = load_vocabulary("word_bpe_49k.json")
    path = str(tmp_path / "store")
    documents_df = create_corpus_df(
        spark, (document(2 * n, generate_text(rng, 3)) for n in range(40_000))
    )
    token_store.write_tokens(documents_df, path, vocabulary, 2, stripe_rows=1000)
    orc_files = [
        orc.ORCFile(name) for name in sorted((tmp_path / "store/tokens").glob("*.orc"))
    ]
    assert all(
        file.nstripes > 1 and file.row_index_stride == 1000 for file in orc_files
    )
    stored_ids = [
        n for file in orc_files for n in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert stored_ids == list(range(0, 80_000, 2))

    lookup_df = token_store.read_tokens(spark, path).filter("doc_id = 5000")
    lookup_df.explain("formatted")
    assert "EqualTo(doc_id,5000)" in capsys.readouterr().out
    assert lookup_df.count() == 1
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_tokens(documents_df, path, vocabulary, 2)


def test_bloom_filters_skip_reads_for_missing_ids_within_stored_range(spark, tmp_path):
    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(f"{tmp_path}/store/tokens").filter(
            f"doc_id = {doc_id}"
        )
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        lookup_df.collect()
        return scan.metrics().apply("numOutputRows").value()

    documents_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "'a word' AS text"
    )
    token_store.write_tokens(
        documents_df, f"{tmp_path}/store", load_vocabulary("word_bpe_49k.json"), 2
    )
    assert 0 < count_scanned_rows(5000) <= 1000
    # Min/max statistics cannot exclude odd IDs, and the Bloom filter has a 1% false positive rate.
    assert (
        sum(count_scanned_rows(doc_id) > 0 for doc_id in range(1001, 40_000, 4000)) <= 3
    )
