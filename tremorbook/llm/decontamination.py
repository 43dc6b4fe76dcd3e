"""Detect benchmark items in documents, including copies with different numbers, names or units.

Token windows of the templated texts are joined on their hash; see ``templates``. Each hit is then
extended in both directions. An item's numbers and units match any other number or unit, and its
names match any word, so matching is case-insensitive. A run counts only if its placeholders are
substituted consistently, as they are when a question is re-parameterised.

Narrower windows serve as anchors next to names, and where an item is too short or has too many
placeholders for a full window. Boilerplate shared by many items, such as an instruction, is joined
only once and is not evidence of a leak.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    row_number,
    size,
)

from tremorbook.functions.rows import with_pushdown_barrier, named_struct
from tremorbook.llm.documents import ROW_KEY, row_key, join_findings, drop_flagged
from tremorbook.llm.templates import (
    ends_sentence,
    is_name,
    is_placeholder,
    token_kind,
    tokenise,
    token_value,
    explode_windows,
    with_join_keys,
    mark_proper_names,
)
from tremorbook.sources.workspace import materialise

# Tokens compared on either side of a hit, and tokens per item segment. Every segment has an anchor.
_REACH, _STRETCH = 16, 16
_MIN_WINDOW_WIDTH = 2
# A re-parameterised copy must leave at least this many words unchanged.
_MIN_UNMASKED_WORDS = 3
# Maximum rows in the bitmap prefilter, at 64 bits each, regardless of benchmark size.
_PREFILTER_ROWS = 1 << 20


def _tokenize_items(benchmark: DataFrame) -> DataFrame:
    """Return the ``tokens`` of each ``item_id``. Ids with equal token values share an ``item``."""
    token_values = f"transform(tokens, token -> {token_value('token')})"
    return mark_proper_names(tokenise(benchmark.select("item_id", "text"))).selectExpr(
        "item_id", f"xxhash64({token_values}) AS item", "tokens", "words"
    )


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Select all full windows, half windows next to a name, and each segment's top-ranked window."""
    distinct_items = items.groupBy("item").agg(
        expr("max(struct(tokens, words)) AS form")
    )
    half_width = max(window // 2, _MIN_WINDOW_WIDTH)
    widths = sorted({window, half_width, _MIN_WINDOW_WIDTH})
    is_beside_name = " OR ".join(
        is_name(f"get(tokens, start + {offset})") for offset in (-1, "width")
    )
    window_tokens = "slice(tokens, start + 1, width)"
    has_name = f"exists({window_tokens}, token -> {is_name('token')})"
    columns = ["item", "template", "key", "verbatim", "width", "start"]
    all_windows = with_join_keys(
        explode_windows(distinct_items.select("item", "form.*"), widths), window_tokens
    ).selectExpr(
        *columns,
        f"NOT (is_dense OR {has_name}) AS takes_refills",
        f"{is_beside_name} AS is_beside_name",
        "length(array_join(slice(words, start + 1, width), '')) AS letters",
        f"least(start div {_STRETCH}, greatest(size(tokens) div {_STRETCH} - 1, 0)) AS stretch",
    )
    # Long words are rare, so the anchor with the most letters produces the fewest false positives.
    sort_order = [*map(desc, ("takes_refills", "width", "letters")), "start"]
    rank = row_number().over(Window.partitionBy("item", "stretch").orderBy(*sort_order))
    selected_windows = all_windows.withColumn("rank", rank).filter(
        f"width = {window} OR width = {half_width} AND takes_refills AND is_beside_name OR rank = 1"
    )
    return materialise(selected_windows.select(*columns), "item-windows")


def _find_distinctive_positions(
    items: DataFrame, item_windows: DataFrame, window: int, max_sharers: int
) -> DataFrame:
    """Return each item's ``tokens`` and ``own`` positions: the unshared, or else least shared."""
    full_windows = item_windows.filter(col("width") == window)
    item_counts = full_windows.groupBy("verbatim").agg(
        count_distinct("item").alias("sharers")
    )
    shared_windows = full_windows.join(
        item_counts.filter(col("sharers") > max_sharers), "verbatim"
    )
    shared_spans = shared_windows.groupBy("item").agg(
        expr("collect_list(struct(start, sharers)) AS shared")
    )
    covering_spans = (
        f"filter(shared, span -> place - span.start BETWEEN 0 AND {window - 1})"
    )
    share_counts = f"transform(tokens, (_, place) -> coalesce(array_max({covering_spans}.sharers), 0))"
    least_shared = (
        "transform(levels, (level, place) -> IF(level = least_level, place, NULL))"
    )
    items_with_spans = (
        items.groupBy("item")
        .agg(F.max("tokens").alias("tokens"))
        .join(shared_spans, "item", "left")
    )
    items_with_counts = _with_computed_columns(items_with_spans, levels=share_counts)
    return _with_computed_columns(
        items_with_counts, least_level="array_min(levels)"
    ).selectExpr(
        "item", "tokens", "least_level", f"array_compact({least_shared}) AS own"
    )


def _build_anchors(
    item_windows: DataFrame, items: DataFrame, max_sharers: int
) -> DataFrame:
    """Build the benchmark side of the join: each window's ``key`` and surrounding ``pattern``.

    A key shared by too many items is kept for one representative, preferably an item made up only
    of shared text. The others fall back to their verbatim key, unless that is also too common.
    """
    windows_with_level = item_windows.join(items.select("item", "least_level"), "item")
    exploded_keys = windows_with_level.withColumn(
        "key", explode(array_distinct(array("key", "verbatim")))
    )
    common_keys = exploded_keys.groupBy("key").agg(
        count_distinct("item").alias("sharers"),
        expr("max(struct(least_level, item)).item AS speaker"),
    )
    common_keys = materialise(
        common_keys.filter(f"sharers > {max_sharers}").drop("sharers"), "common-keys"
    )
    keeps_key = "speaker IS NULL OR speaker = item"
    rekeyed_windows = item_windows.join(common_keys, "key", "left").selectExpr(
        "item", "width", "start", "template", f"IF({keeps_key}, key, verbatim) AS key"
    )
    return (
        rekeyed_windows.join(common_keys, "key", "left")
        .filter(keeps_key)
        .join(items, "item")
        .selectExpr(
            "key",
            "template",
            "width",
            "item",
            "size(tokens) AS item_tokens",
            "start AS item_start",
            f"{_context_tokens_expr()} AS pattern",
        )
    )


def _context_tokens_expr() -> str:
    left_width = f"least(start, {_REACH})"
    return f"slice(tokens, start - {left_width} + 1, {left_width} + width + {_REACH})"


def _with_computed_columns(df: DataFrame, **columns: str) -> DataFrame:
    return df.selectExpr("*", with_pushdown_barrier(named_struct(columns)))


def _prefilter_by_anchors(df: DataFrame, anchors: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` column may match an anchor. False positives are possible."""
    bucket = expr(f"shiftright({key}, 6) & {_PREFILTER_ROWS - 1}").alias("sieve_row")
    bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = anchors.groupBy(bucket).agg(bit_or(bit_mask).alias("bits"))
    joined = df.select("*", bucket).join(broadcast(bitmap), "sieve_row")
    return joined.filter(col("bits").bitwiseAND(bit_mask) != 0).drop(
        "sieve_row", "bits"
    )


def _find_anchor_hits(documents: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join document windows with the anchors, prefiltering to avoid nearly all of the shuffle."""
    widths = [width for (width,) in anchors.select("width").distinct().collect()]
    all_windows = explode_windows(
        tokenise(documents.select(row_key().alias(ROW_KEY), "text")), widths
    )
    candidates = _with_computed_columns(
        _prefilter_by_anchors(all_windows, anchors, "template"),
        near=_context_tokens_expr(),
    )
    keyed_windows = with_join_keys(
        candidates, f"slice(near, least(start, {_REACH}) + 1, width)"
    ).selectExpr(
        ROW_KEY, "start", "near", "explode(array_distinct(array(key, verbatim))) AS key"
    )
    return _prefilter_by_anchors(keyed_windows, anchors, "key").join(anchors, "key")


def _extend_hits_to_runs(
    hits: DataFrame, window: int, min_item_tokens: int
) -> DataFrame:
    """Extend each hit to the matching item positions ``first`` to ``last``, with its substitutions.

    A changed name at either end of a run is not evidence of a match, so it counts only if the whole
    item matches.
    """

    def doc_token_at(position: str) -> str:
        return f"get(near, {position} - item_start + least(start, {_REACH}))"

    is_same_value = f"{token_value('p.old')} = {token_value('p.new')}"
    is_same_kind = (
        f"{token_kind('p.old')} != 0 AND {token_kind('p.old')} = {token_kind('p.new')}"
    )
    is_mismatch = f"p.new IS NULL OR NOT ({is_same_value} OR {is_same_kind} OR {is_name('p.old')})"
    position = f"(greatest(item_start - {_REACH}, 0) + n)"
    token_pair = (
        f"struct({position} AS place, old AS old, {doc_token_at(position)} AS new)"
    )
    df = _with_computed_columns(
        hits, pairs=f"transform(pattern, (old, n) -> {token_pair})"
    )
    boundaries = "array(pairs[0].place - 1, pairs[0].place + size(pairs))"
    df = _with_computed_columns(
        df, breaks=f"concat(filter(pairs, p -> {is_mismatch}).place, {boundaries})"
    )
    df = _with_computed_columns(
        df,
        low="array_max(filter(breaks, place -> place < item_start))",
        high="array_min(filter(breaks, place -> place >= item_start))",
    )
    is_strong_match = f"p.place > low AND p.place < high AND ({is_same_value} OR NOT {is_name('p.old')})"
    df = _with_computed_columns(df, firm=f"filter(pairs, p -> {is_strong_match}).place")
    df = _with_computed_columns(df, first="array_min(firm)", last="array_max(firm)")

    is_full_match = "high - low > item_tokens"
    is_sentence = f"""{ends_sentence(doc_token_at("-1"))} IS NOT FALSE
        AND ({ends_sentence(doc_token_at("item_tokens - 1"))} OR {doc_token_at("item_tokens")} IS NULL)"""
    substitution = f"struct(p.place, {is_name('p.old')} AS is_name, {token_value('p.old')} AS old, "
    substitution += f"{token_value('p.new')} AS new)"
    placeholders = f"filter(pairs, p -> p.place >= first AND p.place <= last AND {is_placeholder('p.old')})"
    is_valid_run = f"""last - first + 1 >= {window}
        OR {is_full_match} AND (item_tokens >= {min_item_tokens} OR {is_sentence})"""
    return df.filter(is_valid_run).selectExpr(
        ROW_KEY,
        "item",
        "item_tokens",
        "start - item_start AS shift",
        "first",
        "last",
        f"{is_full_match} AS is_whole",
        f"transform({placeholders}, p -> {substitution}) AS fills",
    )


def _find_consistent_alignments(runs: DataFrame, max_conflicts: float) -> DataFrame:
    """Return item-document alignments with consistent substitutions, and the ``places`` they cover.

    A conflict occurs when one value in the item is replaced by two different values, or when two of
    the item's names map to the same name.
    """
    exploded_runs = runs.withColumn("fill", explode_outer("fills"))
    spans = "transform(collect_set(struct(first, last)), run -> sequence(run.first, run.last))"
    alignments = exploded_runs.groupBy(ROW_KEY, "item", "item_tokens", "shift").agg(
        expr(f"array_distinct(flatten({spans})) AS places"),
        collect_set("fill").alias("slots"),
        F.max("is_whole").alias("is_whole"),
    )
    alignments = _with_computed_columns(
        alignments,
        fills="array_distinct(transform(slots, s -> struct(s.is_name, s.old, s.new)))",
    )
    name_substitutions = "filter(fills, fill -> fill.is_name)"
    conflict_count = expr(
        f"""size(fills) - size(array_distinct(fills.old))
          + size({name_substitutions}) - size(array_distinct({name_substitutions}.new))"""
    )
    is_reparameterised = (
        "exists(fills, f -> f.old != f.new) OR is_whole AND size(places) < item_tokens"
    )
    unchanged_word_count = (
        "size(places) - size(filter(slots, s -> NOT s.is_name OR s.old != s.new))"
    )
    return (
        alignments.withColumn("refilled", expr(is_reparameterised))
        .filter(conflict_count <= max_conflicts * size("slots"))
        .filter(f"NOT refilled OR {unchanged_word_count} >= {_MIN_UNMASKED_WORDS}")
        .withColumn(
            "places", expr("IF(is_whole, sequence(0, item_tokens - 1), places)")
        )
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.6,
    max_conflicts: float = 0.25,
    min_item_tokens: int = 5,
    max_sharers: int = 8,
) -> DataFrame:
    """Return one row per document and ``benchmark`` (item_id, text) item that has leaked into it.

    An item has leaked if consistent runs of at least ``window`` tokens cover ``min_tokens`` of its
    tokens, or the fraction ``min_coverage``. The same must hold for its distinctive tokens: those
    outside passages shared by more than ``max_sharers`` distinct items. Up to the fraction
    ``max_conflicts`` of a run's placeholders may conflict, since two numbers can be equal by
    chance. Case, punctuation and spacing are ignored, and in scripts without spaces each letter is
    a token.

    Returns ``row_key``, ``item_id``, ``matched_tokens``, ``coverage``, ``first_token`` (the start
    of the first run in the document) and ``reparameterised`` (some placeholder has a different
    value). A re-parameterised copy must leave three words unchanged. If it matches the template of
    many items, it is attributed to only one.

    An item shorter than ``window`` must match in full, and one with fewer than ``min_item_tokens``
    must also appear as a standalone sentence. See ``find_unsearchable_items`` for items that can
    never match. Duplicate items count once, and a null text has no leaks.
    """
    if window < _MIN_WINDOW_WIDTH:
        raise ValueError(f"A window needs at least {_MIN_WINDOW_WIDTH} tokens")
    tokenised_items = materialise(_tokenize_items(benchmark), "item-tokens")
    item_windows = _build_item_windows(tokenised_items, window)
    items = materialise(
        _find_distinctive_positions(tokenised_items, item_windows, window, max_sharers),
        "items",
    )
    anchors = materialise(
        _build_anchors(item_windows, items, max_sharers), "item-anchors"
    )
    alignments = _find_consistent_alignments(
        _extend_hits_to_runs(
            _find_anchor_hits(documents, anchors), window, min_item_tokens
        ),
        max_conflicts,
    )
    matches = alignments.groupBy(ROW_KEY, "item", "item_tokens").agg(
        expr("array_distinct(flatten(collect_set(places))) AS places"),
        expr("min(array_min(places) + shift) AS first_token"),
        F.max("refilled").alias("reparameterised"),
    )

    def meets_threshold(positions: str, total: str) -> str:
        return f"(size({positions}) >= {min_tokens} OR size({positions}) / {total} >= {min_coverage}d)"

    leaks = (
        matches.filter(meets_threshold("places", "item_tokens"))
        .join(items.select("item", "own"), "item")
        .filter(meets_threshold("array_intersect(places, own)", "size(own)"))
    )
    return leaks.join(
        tokenised_items.select("item", "item_id").distinct(), "item"
    ).selectExpr(
        ROW_KEY,
        "item_id",
        "size(places) AS matched_tokens",
        "size(places) / item_tokens AS coverage",
        "first_token",
        "reparameterised",
    )


def find_unsearchable_items(benchmark: DataFrame) -> DataFrame:
    """Return the ``item_id`` of items with fewer than two tokens, which can never match."""
    return (
        _tokenize_items(benchmark)
        .filter(size("tokens") < _MIN_WINDOW_WIDTH)
        .select("item_id")
        .distinct()
    )


def build_contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Report whether each document is ``contaminated``, by how many items, and its top leak.

    The top leak has the highest coverage, with ties broken by the lowest ``item_id``.
    """
    leak_struct = "struct(item_id, matched_tokens, coverage, reparameterised)"
    findings = leaks.groupBy(ROW_KEY).agg(
        count("*").alias("items"),
        expr(
            f"min_by({leak_struct}, struct(-coverage, item_id, reparameterised)) AS leak"
        ),
    )
    return join_findings(documents, findings).selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS leaked_items",
        "leak.item_id",
        "coalesce(leak.matched_tokens, 0) AS matched_tokens",
        "coalesce(leak.coverage, 0d) AS coverage",
        "coalesce(leak.reparameterised, false) AS reparameterised",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents with a leak. Texts are not shuffled if the leaks are few enough to broadcast."""
    return drop_flagged(
        documents, materialise(leaks.select(ROW_KEY).distinct(), "leaks")
    )
