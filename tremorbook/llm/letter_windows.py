"""Sliding windows over the letters of texts, ignoring spaces and punctuation.

An insult can be split ("nit wit") or joined to adjacent words ("younitwit"). The kernel is too
expensive to evaluate for every start and length, so it only scores windows that match the outline
of a known insult: its first two letters, last two letters and approximate length.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTER_CLASS = r"\pL\pM"

# A window covers whole runs of letters, lies within one run, or crosses a gap into part of a run.
PLACEMENTS = ("whole", "inside", "astride")
_MAX_INSERTED = 2
_CODE_BITS, _SIEVE_SIZE = 21, 65_521

# ``owner`` is the index of the window's text, and ``start`` is its letter offset across all texts.
WINDOW_SCHEMA = pa.schema(
    {"letters": "string", "outline": "string", "owner": "int64", "start": "int64"}
)


def normalise_text(texts: pa.Array) -> pa.Array:
    """Apply NFKD and lower-case. Decomposed accents distinguish words without masking a match."""
    return pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))


def outline(letters: str, length: int, placement: str) -> str:
    return f"{letters[:2]} {letters[-2:]} {length} {placement}"


def build_outlines(insults: Iterable[str]) -> set[str]:
    """Return the outlines of the insults for every placement, allowing for inserted letters."""
    return {
        outline(insult, len(insult) + num_inserted, placement)
        for insult in insults
        for num_inserted in range(_MAX_INSERTED + 1)
        for placement in PLACEMENTS
        if len(insult) > 1
    }


def _encode_pair(pair: str) -> int:
    return ord(pair[0]) << _CODE_BITS | ord(pair[1])


class _LetterIndex:
    """The concatenated letters of a batch of texts, with the boundaries of texts and letter runs."""

    def __init__(self, texts: pa.Array):
        normalised_texts = normalise_text(texts).to_pylist()
        code_points = np.frombuffer(
            " ".join(normalised_texts).encode("utf-32-le"), "<u4"
        )
        is_letter = np.bincount(code_points) > 0
        distinct_chars = pa.array(map(chr, np.flatnonzero(is_letter)), pa.string())
        is_letter[is_letter.copy()] = pc.match_substring_regex(
            distinct_chars, f"[{LETTER_CLASS}]"
        ).to_pylist()
        self._places = np.flatnonzero(is_letter[code_points])
        self._text_ends = np.cumsum([len(text) + 1 for text in normalised_texts])
        self._is_bound = np.append(np.diff(self._places, prepend=-2) > 1, True)
        self.codes = code_points[self._places]

    def owners(self, letter_offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._text_ends, self._places[letter_offsets], "right")

    def placements(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return each window's index in ``PLACEMENTS``."""
        has_gap = self._places[starts + length - 1] - self._places[starts] >= length
        return np.where(
            self._is_bound[starts] & self._is_bound[starts + length], 0, 1 + has_gap
        )

    def spelled(self, starts: np.ndarray, length: int) -> list[str]:
        return (
            self.codes[starts[:, None] + np.arange(length)]
            .view(f"<U{length}")
            .ravel()
            .tolist()
        )


class WindowFinder:
    """Finds the windows that match one of the given outlines, in time linear in the text length."""

    def __init__(self, outlines: Sequence[str]):
        self._outlines = frozenset(outlines)
        affixes_by_length = defaultdict(set)
        for prefix, suffix, length, _ in map(str.split, outlines):
            affixes_by_length[int(length)].add(
                (_encode_pair(prefix), _encode_pair(suffix))
            )
        # Prefiltering on hashed bigrams can give false positives, but never false negatives.
        self._ends = {
            n: np.array(list(affixes)) % _SIEVE_SIZE
            for n, affixes in affixes_by_length.items()
        }
        self._may_open = np.zeros(_SIEVE_SIZE, bool)
        for affix_hashes in self._ends.values():
            self._may_open[affix_hashes[:, 0]] = True

    def __call__(self, texts: pa.Array) -> pa.RecordBatch:
        """Return a ``WINDOW_SCHEMA`` row per match within a single text. Matches may overlap."""
        index = _LetterIndex(texts)
        code_points = index.codes.astype(np.int64)
        bigram_hashes = (code_points[:-1] << _CODE_BITS | code_points[1:]) % _SIEVE_SIZE
        candidate_starts = np.flatnonzero(self._may_open[bigram_hashes])
        matches = []
        for length, affix_hashes in self._ends.items():
            starts = candidate_starts[
                : np.searchsorted(candidate_starts, len(code_points) - length, "right")
            ]
            keys = (
                bigram_hashes[starts] * _SIEVE_SIZE + bigram_hashes[starts + length - 2]
            )
            starts = starts[np.isin(keys, affix_hashes @ [_SIEVE_SIZE, 1])]
            starts = starts[index.owners(starts) == index.owners(starts + length - 1)]
            windows = index.spelled(starts, length)
            placement_ids = index.placements(starts, length)
            for window, placement_id, *location in zip(
                windows, placement_ids, index.owners(starts), starts
            ):
                if (
                    window_outline := outline(window, length, PLACEMENTS[placement_id])
                ) in self._outlines:
                    matches.append(
                        dict(
                            zip(
                                WINDOW_SCHEMA.names,
                                (window, window_outline, *location),
                                strict=True,
                            )
                        )
                    )
        return pa.RecordBatch.from_pylist(matches, WINDOW_SCHEMA)
