import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.support import builders as make
from tests.support.builders import to_multiset
from tests.support.geometry import brute_force_components
from wardmark import tuning
from wardmark.operators.components import connected_components
from wardmark.operators.grid import label_connected_cells


@pytest.mark.parametrize(
    "single_task_links", [10_000, 150], ids=["in_one_task", "by_contraction"]
)
def test_chain_star_and_random_graphs_match_brute_force(
    spark, override, single_task_links
):
    override(tuning.SINGLE_TASK_EDGES.setting, single_task_links)
    rng = random.Random(4)
    nodes = [f"{letter}{number}" for letter in "aZé" for number in range(400)]
    rng.shuffle(nodes)
    chain = nodes[:500]
    star = nodes[500:800]
    others = nodes[800:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *(rng.sample(others, 2) for _ in range(200)),
    ]

    labels_df = connected_components(
        make.table(spark, "a string, b string", [*edges, *edges[:50], ("self", "self")])
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    sizes = Counter(expected.values())
    assert to_multiset(labels_df) == to_multiset(
        (node, root, sizes[root]) for node, root in expected.items()
    )


def test_diagonal_cells_connect_only_when_corners_enabled(spark):
    cells_df = make.table(
        spark, "cell_x int, cell_y int", [(-1, -1), (-1, 0), (0, 1), (5, -5)]
    )
    assert to_multiset(
        label_connected_cells(cells_df).select("region_x", "region_y")
    ) == {(-1, -1): 2, (0, 1): 1, (5, -5): 1}
    assert to_multiset(
        label_connected_cells(cells_df, corners=True).select("region_x", "region_y")
    ) == {(-1, -1): 3, (5, -5): 1}
