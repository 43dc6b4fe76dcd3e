"""Tests for conversation repair. All turns are synthetic."""

import itertools
import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.conversations import (
    find_min_cost_repair,
    group_sorted_turns,
    make_edge_case_conversations,
    build_repair_row,
    said,
)
from tests.llm.corpus import create_corpus_df
from tests.support.tables import assert_same_rows
from tremorbook.llm import edit_search
from tremorbook.llm.conversation_repair import (
    repair,
    build_repair_report,
    explode_repaired_turns,
)
from tremorbook.llm.edit_search import DONE, END, START

CONFLICTING_COLUMNS = (
    "block",
    "rows",
    "place",
    "size",
    "cost",
    "audit",
    "said",
    "count",
    "_conv_id",
    "a.b",
)


def make_turns(turn_types: str) -> list[tuple]:
    texts = (
        "" if t == "x" else f"Turn {n}" + "." * t.islower()
        for n, t in enumerate(turn_types)
    )
    return [
        (0, turn_type.lower(), text)
        for turn_type, text in zip(turn_types, texts, strict=True)
    ]


def test_best_edits_matches_reference_cost_and_audit_for_all_short_conversations():
    for length in range(5):
        for turn_types in map("".join, itertools.product("suaoSUAx", repeat=length)):
            assert (
                edit_search.best_edits(turn_types + END)[:2]
                == find_min_cost_repair(make_turns(turn_types))[:2]
            )


def test_audit_is_independent_of_block_boundaries():
    rng = random.Random(4)
    for _ in range(300):
        turn_types = "".join(rng.choices("uuuaaasoUAx", k=rng.randint(4, 40))) + END
        boundaries = [
            0,
            *sorted(rng.sample(range(1, len(turn_types)), 3)),
            len(turn_types),
        ]
        blocks = [
            turn_types[start:end] for start, end in itertools.pairwise(boundaries)
        ]
        boundary_states = edit_search.seams(
            [*map(edit_search.across_turns, blocks)], START, DONE
        )
        audits = (
            edits.audit
            for edits in map(
                edit_search.best_edits, blocks, boundary_states, boundary_states[1:]
            )
        )
        assert "".join(audits) == edit_search.best_edits(turn_types).audit


@pytest.mark.parametrize("block_rows", [256, 4])
def test_edge_cases_match_reference_repair_for_any_block_size(spark, block_rows):
    rows = make_edge_case_conversations()
    df = create_corpus_df(spark, rows, "conversations").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )
    repaired_df = repair(df, block_rows)
    conversations = group_sorted_turns(rows)
    assert_same_rows(
        build_repair_report(repaired_df),
        [build_repair_row(*item) for item in conversations.items()],
    )
    expected = [
        said(conv_id, turn_number, *turn)
        for conv_id, turns in conversations.items()
        for turn_number, turn in enumerate(find_min_cost_repair(turns)[2])
    ]
    assert_same_rows(explode_repaired_turns(repaired_df), expected)


def test_repairs_conversation_with_multiple_faults(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (4, "user", "Hi."),
        (5, "user", "And th"),
        (6, "assistant", None),
    ]
    repaired_df = repair(
        create_corpus_df(spark, [said(7, *turn) for turn in turns], "conversations")
    )
    (row,) = repaired_df.collect()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (
        2,
        1,
        1,
        1,
        3,
    )
    assert (row.cost, row.audit) == (7, "KKDRDD")
    assert row.turns == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hi."),
    ]


def test_empty_input_returns_empty_report_unless_ids_are_provided(spark):
    repaired_df = repair(create_corpus_df(spark, [], "conversations"))
    assert (
        build_repair_report(repaired_df).collect()
        == explode_repaired_turns(repaired_df).collect()
        == []
    )
    ids_df = create_corpus_df(spark, [said(3, 0, "", "")] * 2, "conversations")
    assert_same_rows(
        build_repair_report(repaired_df, ids_df), [build_repair_row(3, [])]
    )
