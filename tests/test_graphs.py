import random

from tests.support.tables import assert_same_rows, create_df
from tremorbook.operators.graphs import connected_components, resolve_roots
from tremorbook.schemas import LONG, build_schema


def test_resolves_root_of_long_chain(spark):
    chain_df = spark.range(3000).selectExpr(
        "id", "nullif(id + 1, 3000) AS next", "id * 2 AS label"
    )
    expected = [
        {
            "id": n,
            "next": n + 1 if n < 2999 else None,
            "label": 5998,
            "root": 2999,
            "hops": 2999 - n,
        }
        for n in range(3000)
    ]
    assert_same_rows(resolve_roots(chain_df, "id", "next", inherit=["label"]), expected)


def test_connected_components_of_shuffled_paths_and_star_graph(spark):
    nodes = random.Random(2).sample(range(10_000), 700)
    paths = [nodes[:400], nodes[400:402], nodes[402:500]]
    star = sorted(nodes[500:])
    edges = [pair for path in paths for pair in zip(path, path[1:], strict=False)]
    edges += [(leaf, star[-1]) for leaf in star[:-1]] + edges[:5]
    edges_df = create_df(
        spark, ({"a": a, "b": b} for a, b in edges), build_schema(a=LONG, b=LONG)
    )
    expected = [
        {"node": n, "component": min(group)} for group in [*paths, star] for n in group
    ]
    assert_same_rows(connected_components(edges_df), expected)
