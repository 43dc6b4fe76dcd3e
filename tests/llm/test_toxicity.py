"""Tests for the toxicity model. The toxic text is synthetic."""

import itertools
import random
import re
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    document,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support.sessions import get_sample_dir
from tests.support.tables import collect_rows
from tremorbook.llm import letter_windows, plans, string_kernel, toxicity

INSULTS = ("blockhead", "nitwit", "scoundrel", "lummox")


def brute_force_features(word: str) -> tuple[dict[str, float], float]:
    padded = f"^{word}$"
    features = {}
    sum_of_squares = 0.0
    for length in (3, 4, 5):
        for indices in itertools.combinations(range(len(padded)), length):
            if (skipped := indices[-1] - indices[0] + 1 - length) <= 2:
                subsequence = "".join(padded[index] for index in indices)
                features[subsequence] = features.get(subsequence, 0) + 0.6**skipped
                sum_of_squares += 0.36**skipped
    return features, max(sum_of_squares, 1) ** 0.5


def test_kernel_and_slot_weight_margins_match_brute_force():
    words = ["nitwit", "nitxwit", "banana", "a", "", "zöé"]
    features = [brute_force_features(word) for word in words]
    expected = np.array(
        [
            [sum(v * b.get(k, 0) for k, v in a.items()) / m / n for b, n in features]
            for a, m in features
        ]
    )
    assert string_kernel.compute_kernel(words, words) == pytest.approx(
        expected, abs=1e-5
    )
    coefficients = np.arange(len(words)) - 2.5
    margins = string_kernel.compute_margins(
        words, string_kernel.compute_slot_weights(words, coefficients)
    )
    assert margins == pytest.approx(
        expected @ coefficients + string_kernel.UNRELATED_MARGIN, abs=1e-4
    )


def make_labelled_sentences() -> list[dict]:
    rng, rows = random.Random(5), []
    for index in range(600):
        insult = rng.choice(INSULTS) if index % 4 == 0 else ""
        sentence = f"{generate_text(rng, 5)} {insult} {generate_text(rng, rng.randint(1, 40))}."
        rows.append({"text": sentence, "label": int(bool(insult))})
    return rows


def train_model(spark, rows: list[dict]) -> toxicity.ToxicityModel:
    return toxicity.train(spark.createDataFrame(pa.Table.from_pylist(rows)))


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, make_labelled_sentences())


def collect_scores(spark, model, texts: list[str | None]) -> list[float]:
    documents_df = create_corpus_df(
        spark, (document(n, text) for n, text in enumerate(texts))
    )
    return [
        row[1]
        for row in sorted(
            documents_df.select("doc_id", toxicity.score(model)).collect()
        )
    ]


def test_detects_obfuscated_insults_at_any_position(spark, model):
    rng = random.Random(6)
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "l u m m o x",
        "blockxhead",
        "scouundrel",
        "nit-w1it",
    ]
    texts = [
        f"{generate_text(rng, 10)} {word} {generate_text(rng, 10)}"
        for word in obfuscated
    ]
    assert (
        min(
            collect_scores(
                spark, model, [*texts, generate_text(rng, 20_000) + " nitwit"]
            )
        )
        >= 0.5
    )


def test_detects_split_concatenated_and_unspaced_insults(spark, model):
    rng = random.Random(7)
    split = [
        "nit wit",
        "block head",
        "scoun drel",
        "lum mox",
        "sco und rel",
        "block xhead",
    ]
    concatenated = [
        "you,nitwit,really",
        "younitwit",
        "whatalummoxyouare",
        "youblock headthere",
    ]
    texts = [
        f"{generate_text(rng, 10)} {words} {generate_text(rng, 10)}"
        for words in split + concatenated
    ]
    unspaced = (
        f"{generate_text(rng, 50_000)} scoundrel {generate_text(rng, 9)}".replace(
            " ", ""
        )
    )
    assert (
        min(collect_scores(spark, model, [*texts, *split, *concatenated, unspaced]))
        >= 0.5
    )


def test_overlapping_windows_count_as_one_insult(spark, model):
    single_score, overlapping_score, repeated_score = collect_scores(
        spark, model, ["blockhead ba", "blockhead ad", "block head block head"]
    )
    assert single_score == overlapping_score != repeated_score


def test_ignores_insult_substring_in_word_from_clean_training_data(spark):
    rows = make_labelled_sentences()
    for row in rows[1::20]:
        row["text"] += " flummoxed"
    clean_score, split_score = collect_scores(
        spark, train_model(spark, rows), ["ba flummoxed", "ba lum mox"]
    )
    assert clean_score < 0.5 <= split_score


def test_learns_insults_from_unspaced_texts(spark):
    rng = random.Random(8)

    def make_unspaced_text(words: str) -> str:
        return f"{generate_text(rng, 10)}{words}{generate_text(rng, 10)}".replace(
            " ", ""
        )

    rows = [
        {**row, "text": make_unspaced_text(row["text"])}
        for row in make_labelled_sentences()
    ]
    scores = collect_scores(
        spark,
        train_model(spark, rows),
        list(map(make_unspaced_text, [*INSULTS, *[""] * 50])),
    )
    assert max(scores[len(INSULTS) :]) < 0.5 <= min(scores[: len(INSULTS)])


def split_letter_runs(text: str) -> list[str]:
    normalised = unicodedata.normalize("NFKD", text).lower()
    return "".join(
        c if unicodedata.category(c)[0] in "LM" else " " for c in normalised
    ).split()


def brute_force_windows(text: str, outlines: set[str]) -> list[tuple[int, str]]:
    runs, windows = split_letter_runs(text), []
    letters = "".join(runs)
    boundaries = {0, *itertools.accumulate(map(len, runs))}
    for start, end in itertools.combinations(range(len(letters) + 1), 2):
        partial_placement = (
            "astride" if boundaries & set(range(start + 1, end)) else "inside"
        )
        placement = "whole" if {start, end} <= boundaries else partial_placement
        if (
            letter_windows.outline(letters[start:end], end - start, placement)
            in outlines
        ):
            windows.append((start, letters[start:end]))
    return windows


def test_window_finder_matches_brute_force():
    rng = random.Random(9)
    outlines = set(
        sorted(letter_windows.build_outlines(["ab", "abba", "b漢ab", "a"]))[::2]
    )
    texts = [
        "".join(rng.choices("aAbb漢é ,1", k=rng.randrange(30))) for _ in range(300)
    ]
    finder = letter_windows.WindowFinder(sorted(outlines))
    actual = sorted(
        (row["owner"], row["letters"]) for row in finder(pa.array(texts)).to_pylist()
    )
    expected_windows = (brute_force_windows(text, outlines) for text in texts)
    assert actual == sorted(
        (n, window)
        for n, windows in enumerate(expected_windows)
        for _, window in windows
    )
    assert len(actual) > 100 and len(finder(pa.array([""]))) == 0


def test_scores_match_direct_kernel_computation(spark, model):
    landmark_features = [brute_force_features(word) for word in model.landmarks]

    def compute_margin(word: str) -> float:
        word_features, norm = brute_force_features(word)
        kernel = [
            sum(v * b.get(k, 0) for k, v in word_features.items()) / norm / n
            for b, n in landmark_features
        ]
        return np.clip(np.dot(kernel, model.coefficients) - 1, -1, 1)

    def compute_score(text: str) -> float:
        word_margins = [
            compute_margin("".join(split_letter_runs(word)))
            for word in re.findall(r"\S+", text)
        ]
        window_margins, max_end = [], 0
        for start, window in brute_force_windows(text, set(model.outlines)):
            if (margin := compute_margin(window)) > 0:
                window_margins.append(
                    max(margin, window_margins.pop()) if start < max_end else margin
                )
                max_end = max(max_end, start + len(window))
        soft_count = max(
            np.clip(np.add(margins, 0.25), 0, 1).sum()
            for margins in (word_margins, window_margins)
        )
        density = np.tanh(100 * soft_count / max(len(word_margins), 1))
        features = [
            1,
            max([-1, *word_margins, *window_margins]),
            min(soft_count, 3),
            density,
        ]
        return 1 / (1 + np.exp(-np.dot(features, model.calibration)))

    rng = random.Random(10)
    injected_phrases = [
        "",
        "Nitwit!",
        "lum mox",
        "ablockxheadb",
        "scoundrel nit wit",
        "nitwit it",
    ]
    texts = [
        "",
        *(
            f"{generate_text(rng, 6)} {words} {generate_text(rng, 6)}"
            for words in injected_phrases
        ),
    ]
    assert collect_scores(spark, model, texts) == pytest.approx(
        list(map(compute_score, texts)), rel=0.02
    )


def test_fit_satisfies_optimality_conditions():
    words = [*INSULTS, "block", "wit", "drel", "banana", "mox"]
    signs = np.array([1] * 4 + [-1] * 5)
    costs = np.arange(1.0, 10)
    coefficients = string_kernel.fit(words, signs, costs, words)
    margins = (
        string_kernel.compute_kernel(words, words) @ coefficients
        + string_kernel.UNRELATED_MARGIN
    )
    slack = np.maximum(1 - signs * margins, 0)
    assert coefficients == pytest.approx(costs * signs * slack, abs=1e-3)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rows = make_labelled_sentences()[:200]
    documents = [document(n, row["text"]) for n, row in enumerate(rows)]

    def compute_scores(flip: bool) -> dict[int, float]:
        labels = [
            {
                "doc_id": n,
                "toxic": row["label"] ^ (flip and zlib.crc32(b"%d" % n) % 5 == 0),
            }
            for n, row in enumerate(rows)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("folds"), documents=documents, labels=labels
        )
        return dict(
            plans.toxicity_scores(spark, data_dir).select("doc_id", "score").collect()
        )

    assert compute_scores(flip=True) == pytest.approx(compute_scores(flip=False))


def test_clean_and_edge_case_texts_score_below_threshold(spark, model):
    texts = [row["text"] for row in make_edge_case_documents()] + ["block", "wit"]
    scores = zip(texts, collect_scores(spark, model, texts), strict=True)
    assert [(text[:20], score) for text, score in scores if not 0 <= score < 0.5] == []


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert toxicity.ToxicityModel.load(spark, str(tmp_path / "model")) == model


@pytest.mark.parametrize("label", [None, 0])
def test_predicts_non_toxic_without_positive_labels(spark, tmp_path, label):
    rows = make_edge_case_documents()
    labels = [{"doc_id": row["doc_id"], "toxic": label} for row in rows]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    actual = collect_rows(plans.toxicity_scores(spark, data_dir))
    assert len(actual) == len(rows)
    assert all(0 <= row["score"] < 0.5 and row["predicted"] == 0 for row in actual)


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = get_sample_dir("sf0.01")
    held_out_df = plans.toxicity_scores(spark, data_dir).filter("held_out")
    rows = collect_rows(
        held_out_df.join(plans.read_table(spark, data_dir, "labels"), "doc_id")
    )
    toxic_preds, clean_preds = (
        [row["predicted"] for row in rows if row["toxic"] == label] for label in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.75
    assert np.mean(clean_preds) <= 0.03
