"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002), and an SVM on Nyström landmarks.

A word's features are its subsequences of three to five characters, including boundary markers. Each
skipped character multiplies the weight by a decay factor, so "idxiot" stays similar to "idiot".
"""

from collections.abc import Iterator, Sequence

import numpy as np

_SUBSEQUENCE_LENGTHS = (3, 4, 5)
_MAX_SKIPPED = 2
_DECAY = 0.6
_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_BATCH = 4096

# The SVM's fixed bias: the margin of a word with zero similarity to every landmark.
UNRELATED_MARGIN = -1.0


class _Subsequences:
    """The subsequences of a batch of words, indexed by start position."""

    def __init__(self, words: Sequence[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        padding = " " * (max(_SUBSEQUENCE_LENGTHS) + _MAX_SKIPPED)
        delimited = "".join(f"^{word}$" for word in words) + padding
        self._codes = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        self.owner = np.repeat(np.arange(len(words)), lengths)
        self._room = lengths.cumsum()[self.owner] - np.arange(len(self.owner))

    def shapes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per gap pattern each position's hash slot and weight (0 past the word's end)."""
        num_positions = len(self.owner)
        stack = [(self._codes[:num_positions] * _HASH_MULTIPLIER, 1, 0)]
        while stack:
            hashes, length, skipped = stack.pop()
            if length in _SUBSEQUENCE_LENGTHS:
                in_bounds = self._room >= length + skipped
                yield (hashes >> (64 - _SLOT_BITS)).view(
                    np.int64
                ), in_bounds * _DECAY**skipped
            if length < max(_SUBSEQUENCE_LENGTHS):
                for gaps in range(skipped, _MAX_SKIPPED + 1):
                    next_codes = self._codes[
                        length + gaps : length + gaps + num_positions
                    ]
                    stack.append(
                        ((hashes + next_codes) * _HASH_MULTIPLIER, length + 1, gaps)
                    )

    def norms(self, squared_weights: np.ndarray) -> np.ndarray:
        """Return each word's L2 norm in feature space, assuming its subsequences are distinct."""
        return np.sqrt(np.maximum(np.bincount(self.owner, squared_weights), 1))


def _extract_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised feature vectors in sparse COO format: (word index, slot, value)."""
    subsequences = _Subsequences(words)
    slots, weights = map(np.stack, zip(*subsequences.shapes(), strict=True))
    norms = subsequences.norms((weights**2).sum(axis=0))
    pattern, start = np.nonzero(weights)
    word_idx = subsequences.owner[start]
    return word_idx, slots[pattern, start], weights[pattern, start] / norms[word_idx]


def compute_kernel(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the kernel matrix, with one row per word and one column per landmark."""
    landmark_idx, slots, values = _extract_features(landmarks)
    unique_keys, inverse = np.unique(
        slots * len(landmarks) + landmark_idx, return_inverse=True
    )
    slots, landmark_idx = np.divmod(unique_keys, len(landmarks))
    values = np.bincount(inverse, values)
    similarities = np.empty((len(words), len(landmarks)), np.float32)
    for start in range(0, len(words), 128):
        rows = similarities[start : start + 128]
        word_idx, word_slots, word_values = _extract_features(
            words[start : start + 128]
        )
        first_match = np.searchsorted(slots, word_slots, "left")
        counts = np.searchsorted(slots, word_slots, "right") - first_match
        matches = np.repeat(
            first_match - (counts.cumsum() - counts), counts
        ) + np.arange(counts.sum())
        flat_idx = np.repeat(word_idx, counts) * len(landmarks) + landmark_idx[matches]
        products = np.repeat(word_values, counts) * values[matches]
        rows[:] = np.bincount(flat_idx, products, rows.size).reshape(rows.shape)
    return similarities


def _fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Minimise the squared hinge loss by Newton's method (Chapelle, 2007), with a fixed bias."""

    def objective(weights: np.ndarray) -> float:
        slack = np.maximum(1 - labels * (features @ weights + UNRELATED_MARGIN), 0)
        return weights @ weights + costs @ slack**2

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(30):
        support = labels * (features @ weights + UNRELATED_MARGIN) <= 1
        sqrt_costs = np.sqrt(costs[support])
        scaled = features[support] * sqrt_costs[:, None]
        hessian = (scaled.T @ scaled).astype(np.float64) + np.eye(len(weights))
        solution = np.linalg.solve(
            hessian, scaled.T @ (sqrt_costs * (labels[support] - UNRELATED_MARGIN))
        )
        previous_loss = objective(weights)
        candidates = (
            weights + step * (solution.astype(np.float32) - weights)
            for step in (1, 0.5, 0.1)
        )
        weights = min([weights, *candidates], key=objective)
        if objective(weights) > 0.999 * previous_loss:
            break
    return weights


def fit(
    words: Sequence[str],
    labels: Sequence[int],
    costs: Sequence[float],
    landmarks: Sequence[str],
) -> np.ndarray:
    """Train an SVM in the span of the landmarks and return each landmark's coefficient."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_kernel(landmarks, landmarks).astype(np.float64)
    )
    retained = eigenvalues > 1e-4
    whitening = (eigenvectors[:, retained] / np.sqrt(eigenvalues[retained])).astype(
        np.float32
    )
    features = compute_kernel(words, landmarks) @ whitening
    return whitening @ _fit_svm(features, np.float32(labels), np.float32(costs))


def compute_slot_weights(
    landmarks: Sequence[str], coefficients: Sequence[float]
) -> np.ndarray:
    """Precompute one weight per feature, so scoring time is independent of the landmark count."""
    weights = np.zeros(1 << _SLOT_BITS, np.float32)
    if len(landmarks):
        landmark_idx, slots, values = _extract_features(landmarks)
        np.add.at(
            weights, slots, np.float32(values * np.asarray(coefficients)[landmark_idx])
        )
    return weights


def compute_margins(words: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """Return each word's SVM decision value, given ``weights`` from ``compute_slot_weights``."""
    batch_scores = [np.empty(0)]
    for start in range(0, len(words), _WORDS_PER_BATCH):
        subsequences = _Subsequences(words[start : start + _WORDS_PER_BATCH])
        scores, squared_weights = np.zeros((2, len(subsequences.owner)))
        for slots, gap_weights in subsequences.shapes():
            scores += weights[slots] * gap_weights
            squared_weights += gap_weights * gap_weights
        batch_scores.append(
            np.bincount(subsequences.owner, scores)
            / subsequences.norms(squared_weights)
        )
    return np.concatenate(batch_scores) + UNRELATED_MARGIN
