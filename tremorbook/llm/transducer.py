"""A word-to-id-list lexicon stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Each arc consumes one byte and emits zero or more ids. Outputs are pushed towards the start state,
which makes many of the remaining states equivalent. Equivalent states are stored once, so words
share suffixes as well as prefixes.

The automaton is stored as flat arrays in an Arrow file and read zero-copy through a memory map.
All workers on a machine therefore share one copy, and loading needs no deserialisation.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Terminator appended to every word. This byte never occurs in valid UTF-8.
_END = 0xFF
# Each state has a bitmap of its outgoing byte labels, stored as this many 64-bit masks.
_MASKS_PER_STATE = 4

_Ids = tuple[int, ...]
_State = tuple[tuple[int, _Ids, int], ...]


@dataclass(slots=True)
class _Transition:
    label: int
    output: _Ids
    target: int = 0


def _common_prefix_length(a: Sequence[int], b: Sequence[int]) -> int:
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return i
    return min(len(a), len(b))


def _build_minimal_states(
    entries: Iterable[tuple[bytes, Sequence[int]]],
) -> list[_State]:
    """Return the states indexed by id, with the final state first and the start state last.

    Words are added in sorted order, so states that are not on the next word's path can no longer
    change. Each of these is frozen and replaced by an equivalent state if one already exists.
    """
    state_ids: dict[_State, int] = {(): 0}
    path: list[list[_Transition]] = [[]]

    def freeze_last_state() -> int:
        state = tuple((arc.label, arc.output, arc.target) for arc in path.pop())
        return state_ids.setdefault(state, len(state_ids))

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            target = freeze_last_state()
            path[-1][-1].target = target

    previous_word = b""
    for word, ids in sorted(
        (word + bytes([_END]), tuple(ids)) for word, ids in entries
    ):
        if word == previous_word or word.count(_END) > 1:
            raise ValueError(f"{word[:-1]!r} is repeated or holds the end byte")
        prefix_len = _common_prefix_length(previous_word, word)
        freeze_suffix(prefix_len)
        for depth in range(prefix_len):
            if (arc := path[depth][-1]).output:
                output_prefix_len = _common_prefix_length(arc.output, ids)
                for next_arc in path[depth + 1]:
                    next_arc.output = arc.output[output_prefix_len:] + next_arc.output
                arc.output, ids = (
                    arc.output[:output_prefix_len],
                    ids[output_prefix_len:],
                )
        for label in word[prefix_len:]:
            path[-1].append(_Transition(label, ids))
            path.append([])
            ids = ()
        previous_word = word
    freeze_suffix(0)
    freeze_last_state()
    return list(state_ids)


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile ``(word, ids)`` pairs into the bytes of an Arrow IPC file. Words must be distinct."""
    states = _build_minimal_states(entries)
    # Arc 0 is a sentinel: it belongs to no state and has no output.
    arcs = [(0, (), 0), *(arc for state in states for arc in state)]
    labels = np.array([label for label, _, _ in arcs[1:]], np.uint8)
    mask_idx = (
        np.repeat(np.arange(len(states)), [*map(len, states)]) * _MASKS_PER_STATE
        + labels // 64
    )
    masks = np.zeros(len(states) * _MASKS_PER_STATE, np.uint64)
    np.bitwise_or.at(masks, mask_idx, np.uint64(1) << labels % 64)
    arc_counts = np.bitwise_count(masks).astype(np.int32)
    arrays = {
        "masks": pa.array(masks),
        "first_arcs": pa.array(1 + arc_counts.cumsum() - arc_counts, pa.int32()),
        "outputs": pa.array([output for _, output, _ in arcs], pa.list_(pa.int32())),
        "targets": pa.array([target for _, _, target in arcs], pa.int32()),
    }
    batch = pa.record_batch(
        {n: pa.ListArray.from_arrays([0, len(a)], a) for n, a in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def to_byte_buffer(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words and their zero-based offsets."""
    _, offset_buffer, data = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        words.offset : words.offset + len(words) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Transducer:
    """A compiled transducer, memory-mapped from a local file."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._outputs = batch["outputs"].values
        self._masks, self._first_arcs, self._targets = (
            batch[name].values.to_numpy(zero_copy_only=True)
            for name in ("masks", "first_arcs", "targets")
        )
        self.states = len(self._masks) // _MASKS_PER_STATE

    def __call__(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's ids, or null if unknown. Vectorised over words, one byte per step."""
        data, offsets = to_byte_buffer(words)
        labels = np.insert(data, offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        visited_arcs = np.zeros(len(labels), np.int32)
        pos = offsets[:-1]
        state = np.full(len(words), self.states - 1)
        while len(pos):
            label = labels[pos]
            mask_idx = state * _MASKS_PER_STATE + label // 64
            bit = np.uint64(1) << label % 64
            mask = self._masks[mask_idx]
            arc = (self._first_arcs[mask_idx] + np.bitwise_count(mask & (bit - 1))) * (
                mask & bit != 0
            )
            visited_arcs[pos] = arc
            is_active = (arc != 0) & (label != _END)
            pos = pos[is_active] + 1
            state = self._targets[arc[is_active]]
        is_unknown = visited_arcs[offsets[1:] - 1] == 0
        visited_arcs[np.repeat(is_unknown, np.diff(offsets))] = 0
        outputs = self._outputs.take(visited_arcs)
        return pa.ListArray.from_arrays(
            outputs.offsets.take(offsets), outputs.values, mask=pa.array(is_unknown)
        )
