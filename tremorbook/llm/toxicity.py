"""Toxicity scoring with a word-level subsequence-kernel SVM.

Labels mark a whole sentence or document as toxic without locating the insult. Training therefore
first selects indicator words: the words in each toxic text whose stem is most over-represented in
toxic texts. These are the SVM's positive examples. Negatives come from clean texts, through a few
passes of hard negative mining in Spark. Logistic regression then maps a text's pooled word margins
to its score.

The SVM also scores character windows that ignore word boundaries, to detect insults obfuscated by
inserting or removing spaces. Windows that occur incidentally in clean texts, such as the insult in
"oxymoron", are identified from the labels and excluded.
"""

import json
import random
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    explode_outer,
    expr,
    lit,
    xxhash64,
    zip_with,
)

from tremorbook.llm import string_kernel
from tremorbook.llm.batches import (
    ArrayFunction,
    MemoizedFunction,
    to_list_array,
    map_texts,
    split_words,
)
from tremorbook.llm.documents import text
from tremorbook.llm.letter_windows import (
    LETTER_CLASS,
    WindowFinder,
    build_outlines,
    normalise_text,
)
from tremorbook.sources.workspace import materialise

THRESHOLD = 0.5

# Stems are word prefixes of 3 to 9 letters.
_STEM_LENGTHS = (3, 9)
# Longer runs of letters are treated as unspaced text and split into n-grams of these lengths.
_LONGEST_WORD = 40
_UNSPACED_LENGTHS = (2, 3, 4, 6)
# Minimum log-likelihood ratio for an indicator word: absolute, and relative to its text's maximum.
_MIN_EVIDENCE, _SHARE_OF_BEST = 5.0, 0.2
_MINING_PASSES = 2
_SVM_COST = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """SVM landmarks and coefficients, logistic calibration weights, and window outlines to match."""

    landmarks: Sequence[str]
    coefficients: Sequence[float]
    calibration: Sequence[float]
    outlines: Sequence[str] = ()

    def save(self, spark: SparkSession, path: str) -> None:
        spark.range(0, 1, 1, 1).select(lit(json.dumps(asdict(self)))).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**json.loads(spark.read.text(path).first().value))


def _extract_letters(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(normalise_text(words), f"[^{LETTER_CLASS}]+", "")


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts, returning the words and the text index of each.

    Runs of three or more single-character tokens are also joined into an extra word.
    """
    words, text_idx = split_words(texts)
    is_single = pc.equal(pc.utf8_length(words), 1).to_numpy(zero_copy_only=False)
    in_run = np.concatenate(
        [[0], is_single[1:] & is_single[:-1] & (text_idx[1:] == text_idx[:-1]), [0]]
    )
    runs = np.flatnonzero(np.diff(in_run)).reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= 2]
    joined_words = [
        "".join(words[first : last + 1].to_pylist()) for first, last in runs
    ]
    words = pa.concat_arrays([words, pa.array(joined_words, words.type)])
    return words, np.concatenate([text_idx, text_idx[runs[:, 0]]])


def _split_unspaced_runs(
    words: pa.Array, text_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace tokens longer than ``_LONGEST_WORD`` with their distinct character n-grams."""
    is_word = pc.utf8_length(words).to_numpy() <= _LONGEST_WORD
    word_chunks = [words.filter(is_word)]
    idx_chunks = [text_idx[is_word]]
    for run, index in zip(
        words.filter(~is_word).to_pylist(), text_idx[~is_word], strict=True
    ):
        ngrams = {
            run[i : i + n] for n in _UNSPACED_LENGTHS for i in range(len(run) - n + 1)
        }
        word_chunks.append(pa.array(ngrams, words.type))
        idx_chunks.append(np.full(len(ngrams), index))
    return pa.concat_arrays(word_chunks), np.concatenate(idx_chunks)


def _distinct_words(texts: pa.Array) -> pa.Array:
    words, text_idx = _split(texts)
    encoded = words.dictionary_encode()
    words, text_idx = _split_unspaced_runs(
        _extract_letters(encoded.dictionary).take(encoded.indices), text_idx
    )
    normalised = words.dictionary_encode()
    vocab_size = max(len(normalised.dictionary), 1)
    text_idx, word_idx = np.divmod(
        np.unique(text_idx * vocab_size + normalised.indices.to_numpy()), vocab_size
    )
    return to_list_array(
        normalised.dictionary.take(word_idx),
        np.bincount(text_idx, minlength=len(texts)),
    )


def _make_word_scorer(
    landmarks: Sequence[str], coefficients: Sequence[float]
) -> ArrayFunction:
    weights = string_kernel.compute_slot_weights(landmarks, coefficients)

    def score_words(words: pa.Array) -> pa.Array:
        encoded = _extract_letters(words).dictionary_encode()
        margins = string_kernel.compute_margins(encoded.dictionary.to_pylist(), weights)
        return pa.array(margins).take(encoded.indices)

    return score_words


def _find_obfuscated_insults(
    texts: pa.Array, finder: WindowFinder, scorer: ArrayFunction
) -> pa.RecordBatch:
    """Return the character windows that the SVM classifies as insults, with their ``margin``."""
    windows = finder(texts)
    margins = scorer(windows["letters"])
    return windows.append_column("margin", margins).filter(pc.greater(margins, 0))


def _suppress_overlapping_windows(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the highest-margin window of each overlapping group, so each insult counts once."""
    windows = windows.sort_by("start")
    starts = windows["start"].to_numpy()
    max_ends = np.maximum.accumulate(
        starts + pc.utf8_length(windows["letters"]).to_numpy()
    )
    is_group_start = starts >= np.append(0, max_ends)[:-1]
    order = np.lexsort((-windows["margin"].to_numpy(), is_group_start.cumsum()))
    return windows.take(order[is_group_start])


def _select_precise_outlines(
    sample_df: DataFrame,
    insults: Sequence[str],
    landmarks: Sequence[str],
    coefficients: Sequence[float],
) -> list[str]:
    """Return the insults' outlines, excluding those with more false positives than true positives."""
    outlines = sorted(build_outlines(insults))

    def init_task() -> ArrayFunction:
        finder = WindowFinder(outlines)
        scorer = _make_word_scorer(landmarks, coefficients)

        def match_outlines(texts: pa.Array) -> pa.Array:
            matches = _find_obfuscated_insults(texts, finder, scorer).sort_by("owner")
            return to_list_array(
                matches["outline"], np.bincount(matches["owner"], minlength=len(texts))
            )

        return match_outlines

    matches_df = sample_df.select(
        "label", map_texts(init_task, "array<string>").alias("outlines")
    )
    exploded_df = matches_df.select(
        "label", explode_outer(array_distinct("outlines")).alias("outline")
    )
    imprecise_df = (
        exploded_df.groupBy("outline")
        .agg(avg("label").alias("right"))
        .filter("right < 0.5")
    )
    return sorted(set(outlines) - {row.outline for row in imprecise_df.collect()})


def _pool_max_and_sum(
    margins: pa.Array, text_idx: np.ndarray, texts: int
) -> np.ndarray:
    clipped = np.clip(margins.to_numpy(), -1, 1)
    max_margin = np.full(texts, -1.0)
    np.maximum.at(max_margin, text_idx, clipped)
    return np.stack(
        [max_margin, np.bincount(text_idx, np.clip(clipped + 0.25, 0, 1), texts)]
    )


def _pooled_margins(
    landmarks: Sequence[str], coefficients: Sequence[float], outlines: Sequence[str]
) -> Column:
    """Build per-text features: intercept, maximum margin, and soft count and density of insults."""

    def init_task() -> ArrayFunction:
        finder = WindowFinder(outlines)
        scorer = _make_word_scorer(landmarks, coefficients)
        cached_scorer = MemoizedFunction(scorer)

        def compute_features(texts: pa.Array) -> pa.Array:
            words, text_idx = _split(texts)
            obfuscated = _suppress_overlapping_windows(
                _find_obfuscated_insults(texts, finder, scorer)
            )
            # An unobfuscated insult matches as both a word and a window, so avoid double counting.
            max_margin, soft_count = np.maximum(
                _pool_max_and_sum(cached_scorer(words), text_idx, len(texts)),
                _pool_max_and_sum(
                    obfuscated["margin"], obfuscated["owner"].to_numpy(), len(texts)
                ),
            )
            density = soft_count / np.maximum(
                np.bincount(text_idx, minlength=len(texts)), 1
            )
            features = [
                np.ones(len(texts)),
                max_margin,
                np.minimum(soft_count, 3),
                np.tanh(100 * density),
            ]
            return to_list_array(
                np.stack(features, axis=1).ravel(), np.full(len(texts), len(features))
            )

        return compute_features

    return map_texts(init_task, "array<double>")


def _build_scored_vocabulary(words_df: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``toxic`` and ``clean`` text counts and best stem ``evidence``."""
    aggregated_df = words_df.groupBy("word").agg(
        expr("sum(label) AS toxic"), expr("sum(1 - label) AS clean")
    )
    counts_df = materialise(aggregated_df, "vocabulary")
    toxic_total, clean_total = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    prior = ((toxic_total or 0) + 1) / ((toxic_total or 0) + (clean_total or 0) + 2)
    stems_sql = f"transform(sequence({_STEM_LENGTHS[0]}, {_STEM_LENGTHS[1]}), n -> left(word || '$', n))"
    stemmed_df = counts_df.selectExpr(
        "*", f"explode(array_union({stems_sql}, array(word || '$'))) AS stem"
    )
    stem_counts_df = stemmed_df.groupBy("stem").agg(
        expr("sum(toxic) AS a"), expr("sum(clean) AS b")
    )
    log_likelihood_ratio = expr(
        f"a * ln(a / (a + b) / {prior}d) + IF(b = 0, 0, b * ln(b / (a + b) / {1 - prior}d))"
    )
    toxic_stems_df = stem_counts_df.filter(
        expr("b / (a + b)") <= 0.3 * (1 - prior)
    ).select("stem", log_likelihood_ratio.alias("evidence"))
    evidence_df = (
        stemmed_df.join(
            materialise(toxic_stems_df.filter(f"evidence >= {_MIN_EVIDENCE}"), "stems"),
            "stem",
        )
        .groupBy("word")
        .agg(F.max("evidence").alias("evidence"))
    )
    return counts_df.join(materialise(evidence_df, "evidence"), "word", "left")


def _select_indicator_words(
    words_df: DataFrame, vocabulary_df: DataFrame, limit: int
) -> list[Row]:
    candidates_df = vocabulary_df.filter("evidence IS NOT NULL AND toxic > clean")
    occurrences_df = words_df.filter("label = 1").join(candidates_df, "word")
    max_evidence = F.max("evidence").over(Window.partitionBy("bag"))
    selected_df = occurrences_df.withColumn("best", max_evidence).filter(
        f"evidence >= {_SHARE_OF_BEST} * best"
    )
    counts_df = selected_df.groupBy("word").agg(count("*").alias("texts"))
    return counts_df.orderBy(desc("texts"), "word").limit(limit).collect()


def _augment_with_insertions(words: Sequence[str], num_variants: int) -> list[str]:
    """Generate variants with one random letter inserted, to make the SVM robust to insertions."""
    rng = random.Random(0)
    insertions = (
        (word, rng.randrange(1, len(word)))
        for word in words * num_variants
        if len(word) > 3
    )
    return [
        word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]
        for word, pos in insertions
    ]


def _split_into_halves(words: Sequence[str]) -> list[str]:
    """Split words in half to create negative examples, which clean texts may not otherwise cover."""
    return [
        half
        for word in words
        for half in (word[: -(len(word) // 2)], word[len(word) // 2 :])
    ]


def _fit_word_classifier(
    words_df: DataFrame, max_landmarks: int, max_examples: int
) -> tuple[list[str], list[str], list[float]]:
    """Fit the word-level SVM and return the insult landmarks, all landmarks and their coefficients."""
    vocabulary_df = _build_scored_vocabulary(words_df)
    indicator_rows = _select_indicator_words(words_df, vocabulary_df, max_examples)
    if not indicator_rows:
        return [], [], []
    insults = [row.word for row in indicator_rows]
    top_insults = insults[: max_examples // 32]
    positives = dict.fromkeys(_augment_with_insertions(top_insults, 8), 0.5)
    positives |= {row.word: 1 + np.log(row.texts) for row in indicator_rows}
    clean_words_df = vocabulary_df.filter("evidence IS NULL AND clean > 0").select(
        "word", "clean"
    )
    clean_words_df = materialise(clean_words_df, "clean-words")
    halves = {
        half: 1.0 for half in _split_into_halves(top_insults) if half not in positives
    }
    negatives = {}
    mining_score = col("clean")
    for _ in range(_MINING_PASSES + 1):
        hard_negatives = (
            clean_words_df.orderBy(mining_score.desc(), "word")
            .limit(max_examples)
            .collect()
        )
        negatives |= halves | {
            row.word: 1 + np.log(row.clean) for row in hard_negatives
        }
        landmarks = [
            *insults[: max_landmarks // 2],
            *list(halves)[: max_landmarks // 8],
        ]
        landmarks += list(negatives)[
            :: len(negatives) // (max_landmarks - len(landmarks)) + 1
        ]
        coefficients = string_kernel.fit(
            [*positives, *negatives],
            [1] * len(positives) + [-1] * len(negatives),
            [
                _SVM_COST * weight
                for weight in (*positives.values(), *negatives.values())
            ],
            landmarks,
        ).tolist()
        mining_score = _word_margin(landmarks, coefficients)
    return insults[: max_landmarks // 2], landmarks, coefficients


def _word_margin(landmarks: Sequence[str], coefficients: Sequence[float]) -> Column:
    return map_texts(
        lambda: _make_word_scorer(landmarks, coefficients), "double", column=col("word")
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit L2-regularised logistic regression using Newton's method with a bounded step size."""
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        step = np.linalg.solve(hessian, features.T @ (labels - probs) - ridge @ weights)
        weights += step / max(np.abs(step).max(), 1)
    return weights.tolist()


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_texts: int = 20_000
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_texts`` document ids, sampled by hash.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Labels other than 0 and 1, or with no
    matching document, are ignored. An id with conflicting labels is treated as toxic.
    """
    valid_df = labels.filter("toxic IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated_df = valid_df.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    sampled_df = deduplicated_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts_df = documents.select("doc_id", "text")
    return texts_df.join(broadcast(sampled_df), "doc_id").select("text", "label")


def train(
    labelled_df: DataFrame, max_landmarks: int = 1024, max_examples: int = 2048
) -> ToxicityModel:
    """Fit a model to a bounded sample of texts of any length, each with a ``label`` of 0 or 1.

    The SVM trains on up to ``max_examples`` indicator words, plus as many clean words per mining
    pass. Texts are deduplicated first. If no word separates the classes, the model predicts the
    base rate of toxic texts. If there are no labelled texts, it predicts 0.
    """
    grouped = labelled_df.filter("label IN (0, 1)").groupBy(text().alias("text"))
    sample_df = materialise(
        grouped.agg(F.max("label").cast("int").alias("label")), "labelled"
    )
    words = map_texts(lambda: _distinct_words, "array<string>")
    tokenised_df = sample_df.select(
        xxhash64("text").alias("bag"), "label", words.alias("words")
    )
    words_df = materialise(tokenised_df, "bags").select(
        "bag", "label", explode("words").alias("word")
    )
    insults, landmarks, coefficients = _fit_word_classifier(
        words_df.filter("word != ''"), max_landmarks, max_examples
    )
    outlines = _select_precise_outlines(sample_df, insults, landmarks, coefficients)
    feature_rows = sample_df.select(
        _pooled_margins(landmarks, coefficients, outlines), "label"
    ).collect()
    if not feature_rows:
        return ToxicityModel([], [], [-np.inf, 0, 0, 0], [])
    features, labels = map(np.array, zip(*sorted(feature_rows), strict=True))
    return ToxicityModel(
        landmarks, coefficients, _fit_logistic(features, labels), outlines
    )


def score(model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic. Long texts are not truncated.

    Scoring is robust to case, non-letter characters, and spaces inserted into or removed around an
    insult. A null or empty text gets the minimum score.
    """
    weights = array(*(lit(float(weight)) for weight in model.calibration))
    features = _pooled_margins(model.landmarks, model.coefficients, model.outlines)
    terms = zip_with(features, weights, lambda feature, weight: feature * weight)
    return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the documents that score below ``THRESHOLD``. Does not trigger a shuffle."""
    return documents.filter(score(model) < THRESHOLD)
