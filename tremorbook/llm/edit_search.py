"""Shortest-path search for the cheapest edits that make turn roles match ``(s?(ua)+)?``.

The graph has one layer of edges per turn, connecting the states of that pattern. An edge's weight
is a single big integer in base 256. The high digits hold its cost. Below them, each layer has its
own fixed-width field holding the edge's audit codes, right-padded with zeros. A path's weight is
the sum of its edge weights, so the smallest integer is the cheapest path, with ties broken by the
lexicographically first audit string. Its digits encode that string, so no backtracking is needed.

A long conversation is split into blocks. The best paths through a block, one per pair of states,
then become the edges of a single layer, and the same search combines the blocks.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# A turn's type is its role's initial or OTHER, upper-cased if the turn is truncated, or SPOILT if
# the turn must be deleted. END is the sentinel after a conversation's last turn.
OTHER, SPOILT, END = "ox$"

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, DONE = range(5)

# A third consecutive insert would only undo the second. A field holds the inserts plus the turn's
# own edit code.
_MAX_INSERTS = 2
_FIELD_DIGITS = _MAX_INSERTS + 1


class Path(NamedTuple):
    """A path or single edge between two states, with one field of ``digits`` per layer."""

    source: int
    target: int
    cost: int
    digits: bytes


def _next_expected_role(state: int) -> tuple[str, int]:
    """Return the role that an edit must assign next, and the resulting state."""
    return (
        ("assistant", _AFTER_ASSISTANT)
        if state == _AFTER_USER
        else ("user", _AFTER_USER)
    )


def _transitions(turn_type: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Yield the edit code, cost and next state of every operation allowed on a turn."""
    if turn_type == END:
        if state in (START, _AFTER_ASSISTANT):
            yield "", 0, DONE
        return
    yield DELETE, EDIT_COSTS[DELETE], state
    if turn_type != SPOILT:
        (role, next_state), penalty = (
            _next_expected_role(state),
            TRUNCATED_COST * turn_type.isupper(),
        )
        op = KEEP if turn_type.lower() == role[0] else REROLE
        yield op, EDIT_COSTS[op] + penalty, next_state
        if (turn_type.lower(), state) == ("s", START):
            yield KEEP, EDIT_COSTS[KEEP] + penalty, _AFTER_SYSTEM


def _build_edges(turn_type: str) -> Iterator[Path]:
    for source in range(DONE):
        state = source
        for num_inserts in range(_MAX_INSERTS + 1):
            for op, cost, target in _transitions(turn_type, state):
                field = (INSERT * num_inserts + op).encode().ljust(_FIELD_DIGITS, b"\0")
                yield Path(
                    source, target, cost + num_inserts * EDIT_COSTS[INSERT], field
                )
            _, state = _next_expected_role(state)


def _shortest_paths_from(
    layers: Sequence[Sequence[Path]], source: int
) -> dict[int, Path]:
    """Return the minimum-weight path to each reachable state."""
    audit_bits = bit_offset = 8 * _FIELD_DIGITS * len(layers)
    min_weights = {source: 0}
    for layer in layers:
        bit_offset -= 8 * _FIELD_DIGITS
        prev_weights, min_weights = min_weights, {}
        for start, end, cost, field in layer:
            if start in prev_weights:
                weight = (
                    prev_weights[start]
                    + (cost << audit_bits)
                    + (int.from_bytes(field) << bit_offset)
                )
                min_weights[end] = min(weight, min_weights.get(end, weight))
    return {
        end: Path(
            source,
            end,
            weight >> audit_bits,
            (weight % (1 << audit_bits)).to_bytes(audit_bits // 8),
        )
        for end, weight in min_weights.items()
    }


def _all_pairs_shortest_paths(layers: Sequence[Sequence[Path]]) -> list[Path]:
    return [
        path
        for source in range(DONE)
        for path in _shortest_paths_from(layers, source).values()
    ]


_TURN_TYPES = f"sua{OTHER}SUA{OTHER.upper()}{SPOILT}{END}"
_LAYERS = {
    turn_type: _all_pairs_shortest_paths([[*_build_edges(turn_type)]])
    for turn_type in _TURN_TYPES
}


def _paths_to_layer(paths: Sequence[Path]) -> list[Path]:
    """Convert a block's paths to edges. Ranking their digits preserves the sort order."""
    ranked = enumerate(sorted(paths, key=lambda path: path.digits))
    return [
        path._replace(digits=bytes([rank, path.source, path.target]))
        for rank, path in ranked
    ]


def across_turns(sorts: str) -> list[Path]:
    """Return the best path through the turn types in ``sorts`` for every pair of states."""
    return _all_pairs_shortest_paths([_LAYERS[turn_type] for turn_type in sorts])


def across_blocks(blocks: Sequence[Sequence[Path]]) -> list[Path]:
    """Combine the paths of consecutive blocks into the best path for every pair of states."""
    return _all_pairs_shortest_paths([*map(_paths_to_layer, blocks)])


def seams(blocks: Sequence[Sequence[Path]], source: int, target: int) -> list[int]:
    """Return the state at each block boundary on the best path, including both endpoints."""
    digits = _shortest_paths_from([*map(_paths_to_layer, blocks)], source)[
        target
    ].digits
    return [source, *digits[2::_FIELD_DIGITS]]


class Edits(NamedTuple):
    """An edit script giving each repaired turn's source index (``rows``) and new role (``roles``).

    None marks an inserted turn in ``rows`` and an unchanged role in ``roles``.
    """

    cost: int
    audit: str
    rows: list[int | None]
    roles: list[str | None]


def best_edits(sorts: str, source: int = START, target: int = DONE) -> Edits:
    """Return the edits along the best path through the turn types in ``sorts``."""
    path = _shortest_paths_from([_LAYERS[turn_type] for turn_type in sorts], source)[
        target
    ]
    audit = path.digits.replace(b"\0", b"").decode()
    rows, roles, row_index, state = [], [], 0, source
    for op in audit:
        if op != DELETE:
            role, state = _next_expected_role(state)
            if op == KEEP and sorts[row_index] in "sS":
                state = _AFTER_SYSTEM
            rows.append(None if op == INSERT else row_index)
            roles.append(None if op == KEEP else role)
        row_index += op != INSERT
    return Edits(path.cost, audit, rows, roles)
