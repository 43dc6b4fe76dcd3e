"""Tests for the conversation trie. All turns are synthetic."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.conversations import (
    group_sorted_turns,
    make_edge_case_conversations,
    said,
    build_trie_rows,
)
from tests.llm.corpus import create_corpus_df
from tests.support.tables import assert_same_rows, collect_rows
from tremorbook.llm.conversation_trie import (
    build_trie,
    fingerprint_turns,
    with_end_digests,
    with_turns,
)

CONFLICTING_COLUMNS = (
    "block",
    "place",
    "size",
    "words",
    "turn_1",
    "turn_id",
    "depth",
    "_conv_id",
    "a.b",
)
KEY_COLUMNS = ("node", "parent", "turn_id", "words")


@pytest.mark.parametrize(
    ("block_turns", "run_blocks", "piece"), [(8, 32, 1024), (2, 3, 2)]
)
def test_edge_cases_match_reference_trie_for_any_block_size(
    spark, block_turns, run_blocks, piece
):
    rows = make_edge_case_conversations()
    df = create_corpus_df(spark, rows, "conversations").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )
    ids_df = create_corpus_df(
        spark, [said(n, 0, "", "") for n in (5, -99, 1000, 1000)], "conversations"
    )
    trie = build_trie(fingerprint_turns(df), ids_df, block_turns, run_blocks)
    actual = collect_rows(with_end_digests(trie, piece))
    conversations = {**group_sorted_turns(rows), -99: [], 1000: []}
    node_stats = [
        {name: row[name] for name in row if name not in KEY_COLUMNS} for row in actual
    ]
    assert_same_rows(node_stats, build_trie_rows(conversations))

    nodes = {row["node"]: row for row in actual}
    assert len(nodes) == len(actual)
    assert all(
        nodes[row["parent"]]["depth"] == row["depth"] - 1
        for row in actual
        if row["depth"]
    )
    depths = {
        row["conv_id"]: nodes[row["node"]]["depth"] for row in collect_rows(trie.ends)
    }
    assert depths == {conv_id: len(turns) for conv_id, turns in conversations.items()}


@pytest.mark.parametrize("block_turns", [8, 3])
def test_nodes_with_turns_reconstruct_every_conversation(spark, block_turns):
    rows = [*make_edge_case_conversations(), said(999, 0, "user", "long " * 200_000)]
    df = create_corpus_df(spark, rows, "conversations").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )
    trie = build_trie(fingerprint_turns(df), block_turns=block_turns)
    actual = collect_rows(with_turns(trie.nodes, df))
    nodes = {row["node"]: row for row in actual}

    def reconstruct_turns(node: dict) -> list[tuple]:
        if node["parent"] is None:
            assert node["role"] is node["text"] is None
            return []
        return [*reconstruct_turns(nodes[node["parent"]]), (node["role"], node["text"])]

    expected = {
        conv_id: [turn[1:] for turn in turns]
        for conv_id, turns in group_sorted_turns(rows).items()
    }
    assert {
        end["conv_id"]: reconstruct_turns(nodes[end["node"]])
        for end in collect_rows(trie.ends)
    } == expected
    prefixes = {
        tuple(turns[:n]) for turns in expected.values() for n in range(len(turns) + 1)
    }
    assert len(actual) == len(prefixes)


def test_empty_input_returns_empty_or_root_only_trie(spark):
    turns_df = fingerprint_turns(create_corpus_df(spark, [], "conversations"))
    assert with_end_digests(build_trie(turns_df)).collect() == []
    ids_df = create_corpus_df(
        spark, [said(n, 0, "", "") for n in (10, 9)], "conversations"
    )
    root_df = with_end_digests(build_trie(turns_df, ids_df)).drop(*KEY_COLUMNS)
    assert_same_rows(root_df, build_trie_rows({9: [], 10: []}))
    nodes_df = with_turns(
        build_trie(turns_df, ids_df).nodes, create_corpus_df(spark, [], "conversations")
    )
    assert [(row.depth, row.text) for row in nodes_df.collect()] == [(0, None)]
