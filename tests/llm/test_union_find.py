import random

from wardmark.llm.union_find import union_find


def test_chain_and_star_graphs_use_minimum_node_as_root(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (7000, 7000),
    ]
    edges += [(999, n) for n in range(200, 300)]
    roots = dict(union_find(spark.createDataFrame(edges, "x long, y long")).collect())
    expected = {0: range(1, 41), 100: range(101, 160), 200: [*range(201, 300), 999]}
    assert roots == {node: root for root, nodes in expected.items() for node in nodes}
