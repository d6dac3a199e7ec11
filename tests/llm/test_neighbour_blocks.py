"""Tests that neighbour search shuffles vectors by block and that blocking does not affect results."""

import re

import numpy as np

from cinderline.llm.neighbours import build_index, search_index
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.corpus import make_df
from tests.llm.test_neighbours import brute_force_knn
from tests.watching import watching_plans


def test_vectors_are_shuffled_by_block_and_not_by_edge_or_query(spark, monkeypatch):
    monkeypatch.setattr("cinderline.llm.node_blocks._MOST_NODES", 50)
    monkeypatch.setattr("cinderline.llm.neighbours._LINKS_PER_TASK", 5000)
    vectors = dict(
        enumerate(np.random.default_rng(6).normal(size=(120, 8)).astype(np.float32))
    )
    embeddings = make_df(spark, "embeddings", vectors.items())
    plans = []
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        actual = collect_sorted_rows(
            search_index(
                build_index(embeddings, passes=1), embeddings.filter("vec_id % 10 = 0")
            )
        )
    assert actual == [
        row
        for query_id in range(0, len(vectors), 10)
        for row in brute_force_knn(vectors, query_id)
    ]
    vector_shuffles = [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
        if "vector#" in columns
    ]
    assert vector_shuffles and not any(
        "pivot#" in columns or "seeker#" in columns for columns in vector_shuffles
    )
