import random

import pytest

from pricelake.operators import skew
from pricelake.operators.graphs import connected_components, resolve_chains
from tests.helpers import reference_connected_components, collect_sorted_rows


@pytest.fixture(params=["plain", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 40)


def test_resolve_chains_matches_reference_traversal(spark, either_join):
    links = {node: node + 1 for node in range(70)}
    links |= {100: 101, 101: 102, 102: 103, 103: 100, 104: 100, 105: 105}
    links |= dict.fromkeys(range(200, 400), 3)

    def follow_chain(node):
        for hops in range(len(links)):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    chains_df = resolve_chains(
        spark.createDataFrame(list(links.items()), "node long, target long")
    )

    assert set(collect_sorted_rows(chains_df)) == {
        (node, *follow_chain(node)) for node in links
    }


def test_connected_components_handles_paths_stars_and_loops(spark, either_join):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (7, 7),
        (300, 300),
    ]
    edges += [(401, 400), (400, 401), (401, 400)]

    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))

    expected = reference_connected_components(edges)
    assert sorted(collect_sorted_rows(roots_df)) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_connected_components_converges_on_long_randomized_path(spark):
    edges_df = spark.range(3000).selectExpr(
        "xxhash64(id) AS a", "xxhash64(id + 1) AS b"
    )

    roots = collect_sorted_rows(connected_components(edges_df), "root")

    assert roots == [(min(min(edge) for edge in collect_sorted_rows(edges_df)),)] * 3000


def test_empty_graph_returns_no_rows(spark):
    empty_df = spark.range(0).selectExpr("id AS a", "id AS b")

    assert connected_components(empty_df).isEmpty()
    assert resolve_chains(empty_df.toDF("node", "target")).isEmpty()
