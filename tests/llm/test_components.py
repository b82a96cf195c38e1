import itertools
import random

import pytest

from matchloom.llm.components import find_connected_components
from matchloom.operators import graph
from matchloom.workspace import materialize, create_report_df
from tests.llm.support import records, canonicalize_rows
from tests.support import with_settings

NODES = random.Random(0).sample(range(-1_000, 1_000), 120)
CHAINS = [NODES[:80], NODES[80:118], NODES[118:]]
EXPECTED = [(node, min(chain)) for chain in CHAINS for node in chain]


def make_edges_df(spark, chains):
    edges = [sorted(pair) for chain in chains for pair in itertools.pairwise(chain)]
    return materialize(
        create_report_df(spark, edges, "low long, high long").repartition(5)
    )


@pytest.mark.parametrize("pool_links", [7, 100])
def test_merges_chains_with_duplicate_edges_across_pools_and_tasks(spark, pool_links):
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert canonicalize_rows(
            records(
                find_connected_components(make_edges_df(spark, CHAINS * 2), pool_links)
            )
        ) == canonicalize_rows(EXPECTED)


def test_skips_distributed_step_when_edges_fit_in_one_pool(spark, monkeypatch):
    monkeypatch.delattr(graph, "_large_star")
    assert canonicalize_rows(
        records(find_connected_components(make_edges_df(spark, CHAINS)))
    ) == canonicalize_rows(EXPECTED)


def test_empty_edge_list_returns_no_rows(spark):
    assert find_connected_components(make_edges_df(spark, [])).isEmpty()
