"""Compute the exact token count of every prefix of a text, for a SentencePiece BPE model.

Truncating a text changes its last tokens, so prefix counts cannot be read from the full encoding.
However, a sequence of pieces is a valid encoding if and only if every adjacent pair is. So exactly
one of the pieces ending at a position can follow the last piece of the preceding prefix, and the
count at that position is that prefix's count plus one. Dynamic programming over this recurrence
builds a lookup table that answers truncation and token budget queries without re-encoding.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    get,
    greatest,
    least,
    left,
    lit,
    size,
    transform,
    when,
)

from tremorbook.llm.batches import MemoizedFunction, to_list_array, map_texts

PREFIX_TOKENS = "prefix_tokens"

_SPACE = "▁"
# The unknown piece's id is reused as the sentinel for "no previous piece".
_NO_PIECE = 0
_MAX_PAIRS = 500_000


class _PieceAdjacency(dict):
    """Lazily populated cache of whether one piece can follow another in the model's encoding."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self._model = model
        # Nothing merges with a newline, so it isolates the pair from the model's leading space.
        self._lead = len(model.encode("\n"))

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _MAX_PAIRS:
            self.clear()
        piece_ids = [piece_id for piece_id in pair if piece_id != _NO_PIECE]
        joined = "".join(map(self._model.id_to_piece, piece_ids))
        self[pair] = self._model.encode("\n" + joined)[self._lead :] == piece_ids
        return self[pair]


class PrefixCounter:
    """Builds prefix token count tables. No piece spans two words, so counts are cached per word."""

    def __init__(self, model_file: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        vocabulary = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in special_checks)
        }
        probe = " A  ﬁ\t\U000f0000 "
        if (
            model.unk_id() != _NO_PIECE
            or model.unk_id() in model.encode(probe)
            or model.normalize(probe) != _SPACE + probe.replace(" ", _SPACE)
            or any(
                "\n" in piece or _SPACE in piece.lstrip(_SPACE) for piece in vocabulary
            )
        ):
            raise ValueError(
                "Needs a BPE model with byte fallback that keeps text and word starts"
            )
        self._pieces = ahocorasick.Automaton()
        for piece, piece_id in vocabulary.items():
            self._pieces.add_word(piece.replace(_SPACE, " "), (len(piece), piece_id))
        self._pieces.make_automaton()
        self._neighbours = _PieceAdjacency(model)
        self._steps = MemoizedFunction(self._steps_of_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, _SPACE, " "), ""
        )
        deltas = self._steps(_split_into_words(prefixed)).flatten().to_numpy()
        # The prepended space gives each table an entry for the empty prefix.
        lengths = pc.utf8_length(prefixed).to_numpy()
        starts = lengths.cumsum() - lengths
        running_totals = deltas.cumsum(dtype=np.int32)
        counts = running_totals - np.repeat(
            running_totals[starts] - deltas[starts], lengths
        )
        counts[starts] = 0
        return to_list_array(counts, lengths)

    def _counts(self, word: str) -> list[int]:
        """Return the token count of each non-empty prefix of a word."""
        can_follow = self._neighbours
        last_pieces = [_NO_PIECE]
        counts = [0]
        position = 0
        # The appended space only flushes trailing unknown characters; its own count is discarded.
        for end, (length, piece_id) in self._pieces.iter(word + " "):
            if end < position:
                continue
            while position < end:
                last_pieces.append(_NO_PIECE)
                counts.append(counts[-1] + len(word[position].encode()))
                position += 1
            if can_follow[last_pieces[-length], piece_id]:
                last_pieces.append(piece_id)
                counts.append(counts[-length] + 1)
                position += 1
        return counts[1 : len(word) + 1]

    def _steps_of_words(self, words: pa.Array) -> pa.Array:
        """Return the change in token count at each character of each word."""
        tables = pa.array(map(self._counts, words.to_pylist()), pa.list_(pa.int32()))
        counts = tables.values.to_numpy()
        offsets = tables.offsets.to_numpy()
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_list_array(deltas.astype(np.int16), np.diff(offsets))


def _split_into_words(texts: pa.Array) -> pa.Array:
    """Split an unsliced array of non-empty texts before each run of spaces and around newlines."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), texts.buffers()[2]
    )


def with_prefix_tokens(documents: DataFrame, model_file: bytes) -> DataFrame:
    """Add ``prefix_tokens``, whose element i is the token count of the text's first i characters.

    Counts match the model's encoding, excluding BOS and EOS tokens. A null or empty text gives [0].
    Raises ``ValueError`` if the model normalises text or has pieces that could span words.
    """
    PrefixCounter(model_file)
    prefix_counts = map_texts(lambda: PrefixCounter(model_file), "array<int>")
    return documents.withColumn(PREFIX_TOKENS, prefix_counts)


def token_count(prefix_length: Column | int | None = None) -> Column:
    """Return the token count of the whole text, or of its first ``prefix_length`` characters."""
    length = size(PREFIX_TOKENS) - 1
    end = (
        length
        if prefix_length is None
        else greatest(least(lit(prefix_length), length), lit(0))
    )
    return get(PREFIX_TOKENS, end.cast("int")).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or 0 if none fits.

    Counts are not monotonic: an extra character can save a token, so the search cannot stop at the
    first prefix that exceeds the budget.
    """
    ends = transform(
        PREFIX_TOKENS, lambda count, end: when(count <= budget, end).otherwise(0)
    )
    return when(token_count() <= budget, size(PREFIX_TOKENS) - 1).otherwise(
        array_max(ends)
    )


def truncated(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``budget`` tokens."""
    return left("text", max_prefix_length(budget))
