"""Test the unigram baseline against reference counts, and context mixing on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    document,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.tables import assert_same_rows, collect_rows
from tremorbook.llm import context_mixing, plans, unigram


def tokenize_row(row: dict) -> list:
    return [*(row["text"] or "").encode().lower().split(), None]


def compute_baseline_scores(rows: list[dict], training_rows: list[dict]) -> list[dict]:
    counts = Counter(token for row in training_rows for token in tokenize_row(row))
    denominator = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(tokenize_row(row)),
            "n_known": sum(token in counts for token in tokenize_row(row)),
            "train_tokens": counts.total(),
            "base_score": math.fsum(
                math.log10((counts[t] + 1) / denominator) for t in tokenize_row(row)
            ),
        }
        for row in rows
    ]


def test_edge_case_documents_are_scored_using_training_split(spark, odd_dir):
    def is_held_out(row: dict) -> bool:
        return (
            row["doc_id"] is not None
            and zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2
        )

    rows = make_edge_case_documents()
    expected = compute_baseline_scores(
        rows, [row for row in rows if not is_held_out(row)]
    )
    actual = collect_rows(plans.language_model_scores(spark, odd_dir))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected, 1e-6
    )
    assert all(row["held_out"] == is_held_out(row) for row in actual)
    assert all(-math.inf < row["score"] < 0 for row in actual)


def test_rare_tokens_use_exact_counts(spark):
    rows = make_edge_case_documents()
    counts = unigram.count_tokens(create_corpus_df(spark, rows[:30]))
    scores_df = unigram.score(
        create_corpus_df(spark, rows), counts, frequent_tokens=5
    ).drop("row_key")
    assert_same_rows(scores_df, compute_baseline_scores(rows, rows[:30]), 1e-6)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    return context_mixing.train(
        create_corpus_df(
            spark, (document(n, generate_text(rng, 200)) for n in range(200))
        )
    )


def collect_scores(spark, model, texts: list, partitions: int = 1) -> list:
    documents_df = create_corpus_df(
        spark, (document(n, text) for n, text in enumerate(texts))
    )
    return sorted(
        context_mixing.with_scores(
            documents_df.repartition(partitions), model
        ).collect()
    )


def test_overwrites_existing_score_columns_and_preserves_others(spark, model):
    texts = ["ba de", "", None]
    preserved_values = dict.fromkeys(
        ["row_key", "document", "row", "rare", "size", "found", "a.b"], "x"
    )
    extra_columns = {name: lit("x") for name in [*preserved_values, "bits", "SCORE"]}
    documents_df = create_corpus_df(
        spark, (document(n, text) for n, text in enumerate(texts))
    ).withColumns(extra_columns)
    expected = [
        row.asDict() | preserved_values for row in collect_scores(spark, model, texts)
    ]
    assert_same_rows(context_mixing.with_scores(documents_df, model), expected, 1e-9)


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b"ba de", b"\n\n\n\n\n", b"qqqqq"):
        ngrams = [
            int.from_bytes(context + bytes([byte]), "little") for byte in range(256)
        ]
        assert np.exp2(-model.gram_bits(np.array(ngrams))).sum() == pytest.approx(1)


def test_held_out_text_costs_near_its_entropy_and_noise_costs_more(spark, model):
    rng = random.Random(12)
    text = generate_text(rng, 3000)
    entropy = 3000 * (2 + 2.5 * math.log2(18))
    held_out_row, noise_row = collect_scores(
        spark, model, [text, "".join(rng.sample(text, len(text)))]
    )
    assert 0.98 * entropy < held_out_row.bits < 1.06 * entropy
    assert noise_row.bits > 2 * held_out_row.bits

    untrained_model = context_mixing.MixingModel(
        model.counters,
        np.full_like(model.mixer, 1 / 6),
        np.zeros_like(model.refinement),
    )
    assert collect_scores(spark, untrained_model, [text])[0].bits > held_out_row.bits


def test_score_sums_byte_costs_independently_per_document(spark, model):
    texts = ["Ba  DE\nfi", None, "", "go hu " * 800_000, "é"]
    for row in collect_scores(spark, model, texts, partitions=2):
        data = b"\n" * 5 + b" ".join(tokenize_row(row)[:-1]) + b"\n"
        ngram_counts = Counter(data[n : n + 6] for n in range(len(data) - 5))
        costs = model.gram_bits(
            np.array([int.from_bytes(ngram, "little") for ngram in ngram_counts])
        )
        assert row.bits == pytest.approx(costs @ list(ngram_counts.values()))
        assert row.bits_per_byte == pytest.approx(row.bits / ngram_counts.total())
        assert row.score == pytest.approx(-row.bits * math.log10(2))


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    model = context_mixing.train(create_corpus_df(spark, []))
    assert collect_scores(spark, model, ["any text"])[0].bits_per_byte == pytest.approx(
        8
    )


def test_unseen_contexts_do_not_collide_with_seen_contexts(spark):
    # Train on random noise to get many distinct contexts, none containing a byte above 127.
    rng = random.Random(14)
    texts = ["".join(map(chr, rng.choices(range(33, 127), k=3000))) for _ in range(100)]
    trained_model = context_mixing.train(
        create_corpus_df(spark, (document(*row) for row in enumerate(texts)))
    )
    unseen_contexts = [bytes(rng.choices(range(128, 256), k=5)) for _ in range(200)]
    ngrams = [int.from_bytes(context + b"e", "little") for context in unseen_contexts]
    assert np.ptp(trained_model.gram_bits(np.array(ngrams))) < 1e-9


def test_counters_are_exact_and_join_and_broadcast_costs_match(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "_GRAMS_PER_SHARD", 500)
    rng = random.Random(15)
    texts = [generate_text(rng, 300), generate_text(rng, 40) + " unseen"]
    rows = [document(*row) for row in enumerate(texts)]
    counters = context_mixing.train(create_corpus_df(spark, rows[:1])).counters
    mixer, refinement = context_mixing._init_weights()
    uniform_model = context_mixing.MixingModel(counters, mixer, refinement)

    def iter_bit_events(text: str):
        data = b"\n" * 5 + text.encode() + b"\n"
        for n in range(5, len(data)):
            for bit_index in range(8):
                bit_prefix = (bit_index, data[n] >> (8 - bit_index))
                yield [(data[n - k : n], bit_prefix) for k in range(6)], data[n] >> (
                    7 - bit_index
                ) & 1

    bit_counts = Counter(
        (context, bit)
        for contexts, bit in iter_bit_events(texts[0])
        for context in contexts
    )

    def compute_bit_cost(contexts: list, bit: int) -> float:
        odds = math.prod(
            (bit_counts[c, 1 - bit] + 0.2) / (bit_counts[c, bit] + 0.2)
            for c in contexts
        )
        return math.log2(1 + odds ** (1 / 6))

    expected = [
        sum(compute_bit_cost(*event) for event in iter_bit_events(text))
        for text in texts
    ]
    for broadcast_limit in (0, 300):
        actual = sorted(
            context_mixing.with_scores(
                create_corpus_df(spark, rows), uniform_model, broadcast_limit
            ).collect()
        )
        assert [row.bits for row in actual] == pytest.approx(expected)
