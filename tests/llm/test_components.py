import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from aerostrata.llm.components import LocalComponents, with_components
from tests.llm.brute_force import smallest_reachable


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=20),
        max_size=3,
    )
)
def test_local_components_use_smallest_row_as_root(batches):
    components = LocalComponents(30)
    for edges in batches:
        components.link(*np.array(edges, int).reshape(-1, 2).T)
    assert components.roots.tolist() == smallest_reachable(range(30), sum(batches, []))


def test_finds_roots_for_shuffled_chain_star_and_isolated_nodes(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (45, 45),
        (99, 50),
    ]
    nodes = spark.range(100).toDF("node")
    result = with_components(
        nodes, spark.createDataFrame(edges, "node long, other long")
    )
    assert [row.root for row in result.orderBy("node").collect()] == smallest_reachable(
        range(100), edges
    )
