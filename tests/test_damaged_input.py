"""Fuzz tests for synthetic frames, records and CSV lines against the row-by-row reference."""

import json
import random
from datetime import datetime

from tests.brute_force import feed as feed_rules
from tests.brute_force import ports as port_rules
from tests.brute_force import topic as topic_rules
from tests.support.awkward import make_frame_json
from tests.support.tables import assert_same_rows, create_df
from tremorbook.functions import csv_text
from tremorbook.operators import envelopes, feed, topic_reports
from tremorbook.schemas import (
    FRAME_SCHEMA,
    ROW_COLUMNS,
    TEXT,
    TOPIC_RECORD_SCHEMA,
    build_schema,
)

NOON = datetime(2024, 3, 1, 12)
FUZZ_VALUES = [
    None,
    True,
    False,
    0,
    17,
    2**63,
    "",
    "x",
    "12",
    "true",
    "{",
    "delete",
    "d",
    "c",
    [],
    {},
]
FUZZ_VALUES += [
    [1, 2, 3],
    [None],
    {"unid": "B"},
    {"op": "u", "after": {"unid": "C"}},
    "2024-03-01",
]


def list_json_members(node: object) -> list[tuple]:
    """Recursively list every (container, key or index) pair in a JSON value."""
    if not isinstance(node, dict | list):
        return []
    keys = list(node) if isinstance(node, dict) else range(len(node))
    return [
        pair for key in keys for pair in [(node, key), *list_json_members(node[key])]
    ]


def corrupt_json(rng: random.Random, valid_json: str) -> str:
    """Randomly replace or remove a few JSON members, and sometimes corrupt the text as well."""
    document = json.loads(valid_json)
    for _ in range(rng.randrange(4)):
        for container, key in (
            rng.sample(list_json_members(document), 1) if document else []
        ):
            if rng.random() < 0.25:
                del container[key]
            else:
                container[key] = json.loads(json.dumps(rng.choice(FUZZ_VALUES)))
    text = json.dumps(document)
    if rng.random() < 0.3:
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", *'"{}[],: \\'])
            + text[pos + rng.choice([0, 1, 999]) :]
        )
    return text


def test_corrupt_frames_match_reference(spark):
    rng = random.Random(8)
    frames = [
        corrupt_json(rng, make_frame_json(action=rng.choice(["create", "delete"])))
        for _ in range(20_000)
    ]
    rows = [
        {"seq": seq, "received_at": NOON, "frame": frame}
        for seq, frame in enumerate(frames)
    ]
    audit_df = feed.audit_frames(create_df(spark, rows, FRAME_SCHEMA))
    expected_outcomes = feed_rules.outcomes({"feed_frames": rows})
    assert_same_rows(audit_df.select(*expected_outcomes[0]), expected_outcomes)
    assert_same_rows(
        feed.select_events(audit_df), feed_rules.events({"feed_frames": rows})
    )


def test_corrupt_records_match_reference(spark):
    rng = random.Random(9)
    after = {
        name: 5 if name in ("time", "lat", "mag") else None for name in ROW_COLUMNS
    }
    envelope = {"before": {"unid": "A"}, "after": {**after, "unid": "A", "auth": "NET"}}
    envelope |= {"source": {"lsn": 7}, "op": "u", "ts_ms": 1}
    variants = [
        json.dumps(v)
        for v in (envelope, {**envelope, "op": "d"}, {"payload": envelope})
    ]
    metadata = {"topic": topic_rules.TOPIC, "partition_no": 0, "logged_at": NOON}
    rows = [
        {
            **metadata,
            "log_offset": offset,
            "value": corrupt_json(rng, rng.choice(variants)).encode(),
        }
        for offset in range(20_000)
    ]
    records_df = create_df(spark, rows, TOPIC_RECORD_SCHEMA)
    tables = {"topic_records": rows}
    assert_same_rows(envelopes.flatten(records_df), topic_rules.flat_rows(tables))
    decoded_df = envelopes.decode(records_df).drop("raw_key", "raw_value")
    assert_same_rows(decoded_df, topic_rules.decoded(tables))
    assert_same_rows(
        topic_reports.detect_schema_drift(records_df), topic_rules.schema_drift(tables)
    )


def test_split_record_matches_csv_module_on_random_quotes_and_commas(spark):
    rng = random.Random(10)
    lines = {
        "".join(rng.choices('"",,a \\', k=rng.randrange(1, 12))) for _ in range(20_000)
    }
    lines |= {'"' + 'a""' * 30_000 + '",x', '"",' * 30_000}
    fields_expr = (
        f"IF({csv_text.has_open_quote('line')}, NULL, {csv_text.split_record('line')})"
    )
    df = create_df(spark, ({"line": line} for line in lines), build_schema(line=TEXT))
    expected = [{"line": line, "fields": port_rules.split(line)} for line in lines]
    assert_same_rows(df.selectExpr("line", f"{fields_expr} AS fields"), expected)
