"""Build a trie of conversation prefixes and measure the savings from deduplicating them.

Each distinct prefix of turns is a node, and the conversations that start with it are its members.
A conversation's turn ids are pivoted into positional columns, and one ROLLUP over them aggregates
every prefix at once; ``grouping_id`` gives the number of columns a group retains. A longer
conversation is split into blocks, one per row, each keyed by the node where the previous block
ends. Those keys are digests of the whole prefix, so blocks can be processed independently.

Subtree totals are also plain sums over a node's members. Every node is *owned* by its member with
the lowest id, and a conversation owns all its nodes from some depth on, called its *fork*. A first
ROLLUP finds the forks. Each member then contributes a child if it owns the next node, a leaf if it
owns one, and the words between the node and its fork as savings.

A null role or text is treated as empty. Null turns sort first. Rows with the same turn sort by
role, text prefix and then digest, and duplicate rows count as separate turns. Rows with a null id
form one conversation, which ranks last. Other columns are ignored. Empty input produces no nodes,
not even a root.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lag, sha2

from tremorbook.llm.sequences import (
    EMPTY_SHA256,
    number_group_rows,
    null_safe_join,
    compute_streaming_sha256,
)
from tremorbook.sources.workspace import materialise

BLOCK_TURNS = 8
TURN_SORT_COLUMNS = ("turn", "tie", "turn_id")

_BLOCKS_PER_RUN = 32
_IDS_PER_CHUNK = 1024
_ROOT_KEY = "X''"


@dataclass(frozen=True)
class Trie:
    """The trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has a key (``node``), its ``parent`` key and a ``depth``, which is 0 for the root.
    ``conv_id`` is its lowest member id, whose leading turns form the prefix, and ``parent_conv_id``
    is the same for the parent. ``n_convs`` and ``n_children`` count its members and children, and
    ``turn_id`` and ``words`` describe its last turn. Two columns cover its subtree, including the
    node itself: ``n_leaves`` counts the leaves, and ``saved_tokens`` counts the words saved by
    storing each node once rather than once per member.
    """

    nodes: DataFrame
    ends: DataFrame


def _digest(*parts: str) -> str:
    """Return SQL for the SHA-256 of the concatenated binary values, truncated to 128 bits."""
    return f"unhex(left(sha2(concat({', '.join(parts)}), 256), 32))"


def _joined(digests: str) -> str:
    return f"aggregate({digests}, X'', (so_far, digest) -> concat(so_far, digest))"


def _with_turn_ids(conversations: DataFrame) -> DataFrame:
    turns = conversations.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    turn_id = _digest("binary(concat(octet_length(role), ':', role, text))")
    return turns.withColumn("turn_id", expr(turn_id))


def fingerprint_turns(conversations: DataFrame) -> DataFrame:
    """Replace each row's role and text with ``turn_id`` and ``words`` to avoid shuffling full text.

    ``conversations`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    return _with_turn_ids(conversations).selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "struct(left(role, 16) AS role, left(text, 32) AS text) AS tie",
        "turn_id",
        r"bigint(regexp_count(text, r'[^\x20\x09-\x0D]+')) AS words",
    )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
    blocks_per_run: int = _BLOCKS_PER_RUN,
) -> Trie:
    """Build the trie from the output of ``fingerprint_turns``.

    ``conv_ids`` may add conversations that have no turns. ``block_turns`` is the number of ROLLUP
    columns, and ``blocks_per_run`` is the number of blocks whose keys are computed together. Both
    only tune how the work is executed.
    """
    if not 1 <= block_turns <= 60 or blocks_per_run < 2:
        raise ValueError(
            "Needs 1 to 60 turns in a block, and 2 or more blocks in a run"
        )
    max_short_blocks = blocks_per_run - 1
    groups = number_group_rows(
        turns, "conv_id", TURN_SORT_COLUMNS, max_short_blocks * block_turns
    )
    blocks = _group_into_blocks(
        groups.short, block_turns, max_short_blocks, blocks_per_run
    )
    if groups.long is not None:
        max_blocks = -(-groups.longest // block_turns)
        blocks = blocks.union(
            _group_into_blocks(groups.long, block_turns, max_blocks, blocks_per_run)
        )
    if conv_ids is not None:
        requested_ids, present_ids = (
            df.select("conv_id").distinct() for df in (conv_ids, turns)
        )
        empty_conv_ids = requested_ids.subtract(present_ids)
        root_blocks = empty_conv_ids.selectExpr(
            "conv_id",
            "0L AS first",
            "0L AS size",
            f"{_ROOT_KEY} AS prior",
            f"array_repeat(0L, {block_turns + 1}) AS reached",
        )
        blocks = blocks.unionByName(root_blocks, allowMissingColumns=True)
    blocks = materialise(blocks, "turn-blocks")

    last_blocks = blocks.filter(f"size <= first + {block_turns}")
    word_totals = last_blocks.selectExpr(
        "conv_id", f"reached[{block_turns}] AS words_above"
    )
    forks = materialise(_find_forks(blocks, word_totals, block_turns), "forks")
    nodes = materialise(
        _build_nodes(null_safe_join(blocks, forks, ["conv_id"]), block_turns),
        "trie-nodes",
    )
    shared_nodes = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    # An unshared parent has a single member, so its conv_id is the same as its child's.
    parent_conv_id = expr("IF(depth = 0, NULL, coalesce(parent_conv_id, conv_id))")
    with_parents = nodes.join(
        materialise(shared_nodes, "shared-nodes"), "parent", "left"
    )
    ends = last_blocks.selectExpr(
        "conv_id", f"{_node_key_expr('size - first', block_turns)} AS node"
    )
    return Trie(with_parents.withColumn("parent_conv_id", parent_conv_id), ends)


def with_end_digests(trie: Trie, ids_per_chunk: int = _IDS_PER_CHUNK) -> DataFrame:
    """Add ``ends_sha256`` to each node: the digest of the sorted, comma-joined ids that end there."""
    groups = number_group_rows(trie.ends, "node", ["conv_id"], ids_per_chunk)
    ids = expr(
        "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')"
    )
    digests = groups.short.groupBy("node").agg(sha2(ids, 256).alias("ends_sha256"))
    if groups.long is not None:
        chunk_index = expr(f"place div {ids_per_chunk} AS piece")
        chunks = groups.long.filter("conv_id IS NOT NULL").groupBy("node", chunk_index)
        digests = digests.union(
            compute_streaming_sha256(chunks.agg(ids.alias("ids")), ",")
        )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": EMPTY_SHA256}
    )


def with_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn. Both are null for the root.

    Together with the trie's ``ends``, this stores the conversations with shared prefixes
    deduplicated: the path from a terminal node up to the root gives the turns in reverse order.
    """
    turns = _with_turn_ids(conversations).select("turn_id", "role", "text")
    texts = materialise(turns.dropDuplicates(["turn_id"]), "turn-texts")
    return nodes.join(texts, "turn_id", "left").select(*nodes.columns, "role", "text")


def _turn_columns(block_turns: int) -> list[str]:
    return [f"turn_{number}" for number in range(1, block_turns + 1)]


def _node_key_expr(prefix_len: str, block_turns: int) -> str:
    """Return SQL for the key of the node reached by the first ``prefix_len`` turns of a block."""
    turn_ids = _joined(
        f"slice(array({', '.join(_turn_columns(block_turns))}), 1, int({prefix_len}))"
    )
    inner_key = _digest("X'00'", "prior", turn_ids)
    return f"CASE {prefix_len} WHEN 0 THEN prior WHEN {block_turns} THEN closing ELSE {inner_key} END"


def _group_into_blocks(
    turns: DataFrame, block_turns: int, max_blocks: int, blocks_per_run: int
) -> DataFrame:
    """Return one row per block: turn ids, turn offset (``first``) and cumulative words (``reached``)."""
    blocks = turns.groupBy("conv_id", expr(f"place div {block_turns} AS block")).agg(
        expr("sort_array(collect_list(struct(place, turn_id, words))) AS turns"),
        F.sum("words").alias("words"),
        F.max("size").alias("size"),
    )
    content_digest = expr(_digest("X'01'", _joined("turns.turn_id")))
    cumulative_words = (
        "aggregate(slice(turns.words, 1, kept), words_before, (a, b) -> a + b)"
    )
    return _with_node_keys(
        blocks.withColumn("content", content_digest), max_blocks, blocks_per_run
    ).selectExpr(
        "conv_id",
        f"block * {block_turns} AS first",
        "size",
        "prior",
        "closing",
        *(
            f"get(turns, {n}).turn_id AS {name}"
            for n, name in enumerate(_turn_columns(block_turns))
        ),
        f"transform(sequence(0, {block_turns}), kept -> {cumulative_words}) AS reached",
    )


def _with_node_keys(
    blocks: DataFrame, max_blocks: int, blocks_per_run: int
) -> DataFrame:
    """Add each block's start and end node keys (``prior``, ``closing``) and ``words_before``.

    A key is the digest of the key preceding a run of blocks and the run's ``content`` so far. Runs
    are keyed recursively, as larger blocks, until ``max_blocks`` blocks fit in a single run. A key
    therefore depends only on the prefix, and no window partition is larger than one run.
    """
    blocks = blocks.withColumn("run", expr(f"block div {blocks_per_run}"))
    if max_blocks < blocks_per_run:
        run_columns = [
            f"{_ROOT_KEY} AS run_prior",
            "binary(NULL) AS run_closing",
            "0L AS run_words_before",
        ]
        blocks = blocks.selectExpr("*", *run_columns)
    else:
        contents = _joined("sort_array(collect_list(struct(block, content))).content")
        runs = blocks.groupBy("conv_id", "run").agg(
            expr(_digest("X'02'", contents)).alias("content"),
            F.sum("words").alias("words"),
        )
        runs = _with_node_keys(
            runs.withColumnRenamed("run", "block"),
            -(-max_blocks // blocks_per_run),
            blocks_per_run,
        )
        run_columns = (
            f"{name} AS run_{name}" for name in ("prior", "closing", "words_before")
        )
        runs = materialise(
            runs.selectExpr("conv_id", "block AS run", *run_columns), "run-keys"
        )
        blocks = null_safe_join(blocks, runs, ["conv_id", "run"])
    run_window = Window.partitionBy("conv_id", "run").orderBy("block")
    inner_key = _digest("X'03'", "run_prior", _joined("contents"))
    words_before = (
        col("run_words_before") + F.sum("words").over(run_window) - col("words")
    )
    return (
        blocks.withColumn("contents", collect_list("content").over(run_window))
        .withColumn(
            "closing",
            expr(f"IF((block + 1) % {blocks_per_run} = 0, run_closing, {inner_key})"),
        )
        .withColumn("prior", coalesce(lag("closing").over(run_window), "run_prior"))
        .withColumn("words_before", words_before)
    )


def _rollup_depth_expr(block_turns: int) -> str:
    """Return SQL for a ROLLUP group's number of turn columns. ``closing`` is grouped with the last."""
    return f"least({block_turns + 1} - bit_count(grouping_id()), {block_turns})"


def _rollup_nodes(blocks: DataFrame, block_turns: int, *aggregates: str) -> DataFrame:
    """Aggregate blocks into one row per node.

    ``aggregates`` may use the placeholders {depth} (the node's depth), {above} (the word count of
    its ancestors) and {in} (the word count of its own turn).
    """
    *leading, last = columns = _turn_columns(block_turns)
    prefix_len = _rollup_depth_expr(block_turns)
    words_above = f"reached[greatest({prefix_len} - 1, 0)]"
    placeholders = {
        "depth": f"(first + {prefix_len})",
        "above": words_above,
        "in": f"reached[{prefix_len}] - {words_above}",
    }
    has_turn = " ".join(
        f"WHEN {n} THEN {name} IS NOT NULL" for n, name in enumerate(columns, 1)
    )
    groups = blocks.sparkSession.sql(
        f"""SELECT first, prior, {", ".join(columns)}, closing, {prefix_len} AS kept,
                   min(conv_id) AS conv_id, {", ".join(aggregates).format_map(placeholders)}
            FROM {{blocks}}
            GROUP BY first, prior, ROLLUP({", ".join([*leading, f"({last}, closing)"])})""",
        blocks=blocks,
    )
    # Catalyst pushes this filter below the aggregation, so no padding is shuffled.
    nodes = groups.filter(f"CASE kept WHEN 0 THEN first = 0 {has_turn} END")
    return nodes.withColumn("depth", col("first") + col("kept"))


def _find_forks(
    blocks: DataFrame, word_totals: DataFrame, block_turns: int
) -> DataFrame:
    """Return each conversation's ``fork`` (null if it owns no node) and the ``shared_words`` above."""
    owned_nodes = _rollup_nodes(
        blocks,
        block_turns,
        "min({above}) AS words_above",
        "bool_and(size = {depth}) AS is_leaf",
    )
    return (
        owned_nodes.unionByName(word_totals, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            F.min("depth").alias("fork"),
            F.min("words_above").alias("shared_words"),
            F.max("is_leaf").alias("owns_leaf"),
        )
    )


def _build_nodes(blocks: DataFrame, block_turns: int) -> DataFrame:
    metrics = {
        "n_convs": "count(*)",
        "n_children": "count_if(size > {depth} AND fork <= {depth} + 1)",
        "n_leaves": "count_if(owns_leaf)",
        "words": "min({in})",
        "saved_tokens": "sum(greatest(shared_words - {above}, 0))",
    }
    nodes = _rollup_nodes(
        blocks, block_turns, *(f"{sql} AS {name}" for name, sql in metrics.items())
    )
    return nodes.selectExpr(
        f"{_node_key_expr('kept', block_turns)} AS node",
        f"IF(kept = 0, NULL, {_node_key_expr('greatest(kept - 1, 0)', block_turns)}) AS parent",
        "depth",
        "conv_id",
        f"get(array({', '.join(_turn_columns(block_turns))}), kept - 1) AS turn_id",
        *metrics,
    )
