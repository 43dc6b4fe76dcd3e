"""Synthetic test conversations and pure-Python reference implementations of the operators."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
TEXTS = ["Hi.", "Why? \t\v", "No!", "cut off", "é. ", "a:b\nc.", " \n\f\r", "", None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def said(
    conv_id: int | None, turn: int | None, role: str | None, text: str | None
) -> dict:
    return {"conv_id": conv_id, "turn": turn, "role": role, "text": text}


def make_edge_case_conversations() -> list[dict]:
    """Build shuffled conversation rows that cover edge cases.

    Includes nulls in every column, tied turn numbers, duplicate rows, duplicate conversations,
    shared prefixes and a few long conversations.
    """
    rng, rows = random.Random(12), []
    for conv_id in [None, *range(-25, 70)]:
        for turn in range(rng.choice([1, 2, 3, 4, 6, 9, 30])):
            turn_number = rng.choice([turn] * 8 + [turn + 1, turn + 7, None])
            text = (
                rng.choice(TEXTS)
                if rng.random() < 0.4
                else f"Line {rng.randrange(60)}."
            )
            rows += [said(conv_id, turn_number, rng.choice(ROLES), text)] * rng.choice(
                [1] * 15 + [2]
            )
    for conv_id in range(101, 150):
        prefix_length = rng.choice([0, 2, 4, 7, 8, 9, 16, 18, 33])
        texts = [f"Shared turn {n}." for n in range(prefix_length)] + ["Own words."] * (
            conv_id % 3
        )
        rows += [said(conv_id, n, ROLES[n % 2], text) for n, text in enumerate(texts)]
    rows += [said(160, 0, "user", "Long. " * 50_000), said(161, None, None, None)]
    rows += [
        said(162, 0, "ab", "c"),
        said(163, 0, "a", "bc"),
        *[said(164, 5, "user", " ")] * 9,
    ]
    return rng.sample(rows, len(rows))


def group_sorted_turns(rows: Iterable[dict]) -> dict[int | None, list[tuple]]:
    """Group rows by conversation ID into sorted lists of (turn, role, text) tuples."""
    conversations = defaultdict(list)
    for row in rows:
        conversations[row["conv_id"]].append(
            (row["turn"], row["role"] or "", row["text"] or "")
        )
    for turns in conversations.values():
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
    return dict(conversations)


def detect_faults(turns: list[tuple]) -> list[str | None]:
    faults = []
    for index, (_, role, text) in enumerate(turns):
        words = re.findall(WORD_PATTERN, text)
        if not words:
            faults.append("blank")
        elif any(earlier_turn[1:] == (role, text) for earlier_turn in turns[:index]):
            faults.append("duplicate")
        else:
            faults.append(None if words[-1][-1] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns of the minimum-cost repair.

    Uses uniform-cost search over edit sequences, breaking ties by audit string.
    """
    faults, visited = detect_faults(turns), set()
    frontier = [(0, "", (), 0)]
    while True:
        cost, audit, repaired_turns, index = heapq.heappop(frontier)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired_turns)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (index, role_initials) in visited
        ):
            continue
        visited.add((index, role_initials))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired_turns
        edits = [(5, "I", [(new_role, "")]) for new_role in ("user", "assistant")]
        if index < len(turns):
            edits.append((2, "D", []))
            if faults[index] in (None, "truncated"):
                (_, role, text), penalty = turns[index], 5 * bool(faults[index])
                edits.append((penalty, "K", [(role, text)]))
                edits += [
                    (1 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op, added_turns in edits:
            next_state = (
                cost + edit_cost,
                audit + op,
                (*repaired_turns, *added_turns),
                index + (op != "I"),
            )
            heapq.heappush(frontier, next_state)


def build_repair_row(conv_id: int | None, turns: list[tuple]) -> dict:
    cost, audit, repaired_turns = find_min_cost_repair(turns)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            name: detect_faults(turns).count(name)
            for name in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired_turns)
        ),
    }


def build_trie_rows(conversations: dict[int | None, list[tuple]]) -> list[dict]:
    ids_by_path = defaultdict(list)
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        path = tuple(turn[1:] for turn in conversations[conv_id])
        for depth in range(len(path) + 1):
            ids_by_path[path[:depth]].append(conv_id)
    parents = [path[:-1] for path in ids_by_path if path]
    word_counts = {
        path: len(re.findall(WORD_PATTERN, path[-1][1])) if path else 0
        for path in ids_by_path
    }
    rows = []
    for path, conv_ids in ids_by_path.items():
        subtree = [node for node in ids_by_path if node[: len(path)] == path]
        terminal_ids = [
            str(c)
            for c in conv_ids
            if len(conversations[c]) == len(path) and c is not None
        ]
        rows.append(
            {
                "conv_id": conv_ids[0],
                "depth": len(path),
                "parent_conv_id": ids_by_path[path[:-1]][0] if path else None,
                "n_convs": len(conv_ids),
                "n_children": parents.count(path),
                "n_leaves": len(
                    set(subtree).difference(node[:-1] for node in subtree if node)
                ),
                "saved_tokens": sum(
                    (len(ids_by_path[node]) - 1) * word_counts[node] for node in subtree
                ),
                "ends_sha256": sha256(",".join(terminal_ids)),
            }
        )
    return rows
