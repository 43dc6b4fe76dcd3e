"""Apply BPE merges to individual words, exactly as specified by a ``tokenizers`` file.

Each word starts as a sequence of bytes. The adjacent pair with the lowest merge rank is merged,
leftmost first on ties, until no mergeable pair remains.
"""

import heapq

import numpy as np
import pyarrow as pa

from tremorbook.llm.batches import to_list_array
from tremorbook.llm.transducer import to_byte_buffer

# Longer words would add rounds for the whole vectorised batch, so they are merged individually.
_MAX_VECTORISED_BYTES = 64


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


BYTE_TO_CHAR = _build_byte_alphabet()
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}


def spelled_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to the raw bytes it represents."""
    is_byte_level = all(ord(char) in _CODEPOINT_TO_BYTE for char in token)
    return (
        token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        if is_byte_level
        else token.encode()
    )


class BpeMerger:
    """Applies the byte-level BPE merges from the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError(f"Needs a BPE model without {', '.join(unsupported)}")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        if not all(char in vocab and char + suffix in vocab for char in BYTE_TO_CHAR):
            raise ValueError("Needs a vocabulary with a token for every byte")
        self._inner = np.array([vocab[char] for char in BYTE_TO_CHAR])
        self._final = np.array([vocab[char + suffix] for char in BYTE_TO_CHAR])
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._joined = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._rank_of = {
            vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self._no_merge = len(merges)
        sorted_pair_ranks = [
            *sorted(self._rank_of.items()),
            (2**63 - 1, self._no_merge),
        ]
        self._pairs, self._ranks = np.array(sorted_pair_ranks).T.copy()

    def __call__(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word."""
        data, offsets = to_byte_buffer(words)
        sizes = np.diff(offsets)
        symbols = self._inner[data]
        word_indices = np.repeat(np.arange(len(words)), sizes)
        last_positions = offsets[1:][sizes > 0] - 1
        symbols[last_positions] = self._final[data[last_positions]]
        is_short = (sizes <= _MAX_VECTORISED_BYTES)[word_indices]
        merged = self._merge_in_step(symbols[is_short], word_indices[is_short])
        for i in np.flatnonzero(sizes > _MAX_VECTORISED_BYTES):
            ids = self._merge_alone(symbols[offsets[i] : offsets[i + 1]].tolist())
            merged.append(np.stack([ids, np.full(len(ids), i)]))
        ids, word_indices = np.concatenate(
            [np.empty((2, 0), np.int64), *merged], axis=1
        )
        ordered_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
        return to_list_array(
            ordered_ids, np.bincount(word_indices, minlength=len(words))
        )

    def _merge_in_step(
        self, symbols: np.ndarray, word_indices: np.ndarray
    ) -> list[np.ndarray]:
        """Apply one merge per word per round. Return arrays of (token id, word index) columns."""
        finished, ranks = [], np.full(len(symbols), -1)
        while len(symbols):
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks_at(stale, symbols, word_indices)
            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), starts
            )
            can_merge = best_merges >> 32 < self._no_merge
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ranks)))
            finished.append(np.stack([symbols[~is_active], word_indices[~is_active]]))
            left = best_merges[can_merge] & 0xFFFFFFFF
            symbols[left], is_active[left + 1] = self._joined[ranks[left]], False
            ranks[left] = ranks[left - 1] = -1
            symbols = symbols[is_active]
            word_indices = word_indices[is_active]
            ranks = ranks[is_active]
        return finished

    def _ranks_at(
        self, left: np.ndarray, symbols: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(symbols) - 1)
        pairs = symbols[left] << 32 | symbols[right]
        pair_indices = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[pair_indices] == pairs)
            & (word_indices[left] == word_indices[right])
            & (left < right)
        )
        return np.where(can_merge, self._ranks[pair_indices], self._no_merge)

    def _merge_alone(self, symbols: list[int]) -> np.ndarray:
        """Merge one word in O(n log n) using a heap and a linked list. Removed symbols become -1."""

        def get_rank(left: int) -> int | None:
            if left < 0 or symbols[left] < 0 or next_pos[left] == end:
                return None
            return self._rank_of.get(symbols[left] << 32 | symbols[next_pos[left]])

        def push_candidate(left: int) -> None:
            if (rank := get_rank(left)) is not None:
                heapq.heappush(heap, rank << 32 | left)

        end, heap = len(symbols), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        for left in range(end):
            push_candidate(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(left) == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._joined[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return np.array([symbol for symbol in symbols if symbol >= 0])
