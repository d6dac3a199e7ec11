"""Tests for neighbour graph construction and search against brute-force k-NN."""

import numpy as np
import pytest

from cinderline.llm.neighbours import build_index, nearest_embeddings, search_index
from cinderline.llm.nn_descent import descend
from cinderline.llm.tables import store
from tests.builders import INF, NAN, collect_sorted_rows
from tests.llm.corpus import make_df, read_rows, add_conflicting_columns


def brute_force_knn(vectors, query_id, k=10):
    query = np.float32(vectors[query_id]).astype(float)
    distances = sorted(
        (np.linalg.norm(np.float32(vectors[n]) - query), n)
        for n in vectors.keys() - {query_id}
    )
    return [
        (query_id, rank, n, pytest.approx(distance, rel=1e-12))
        for rank, (distance, n) in enumerate(distances[:k], 1)
    ]


def test_nn_descent_achieves_high_recall(spark):
    points = np.random.default_rng(9).normal(size=(1500, 6)).astype(np.float32)
    nodes = store(
        make_df(spark, "embeddings", enumerate(points)).toDF("node", "vector")
    )
    graph = dict(
        collect_sorted_rows(
            descend(nodes, len(points), degree=12, passes=6).select("node", "other")
        )
    )
    ground_truth = np.linalg.norm(points[:, None] - points, axis=2).argsort(axis=1)[
        :, 1:11
    ]
    assert (
        np.mean(
            [
                np.isin(neighbours, graph[node])
                for node, neighbours in enumerate(ground_truth)
            ]
        )
        > 0.95
    )


def test_search_handles_duplicates_ties_and_invalid_rows(strained):
    valid_vectors = {n: [1.0, 1.0] for n in range(100, 400)} | {
        n: [float(n % 7), float(n // 7 - 3)] for n in range(50)
    }
    del valid_vectors[21]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 1000),
        (None, [1.0, 1.0]),
        (3, valid_vectors[3]),
    ]
    embeddings = add_conflicting_columns(make_df(strained, "embeddings", rows))
    queries = embeddings.filter("vec_id % 3 = 0 OR vec_id >= 1000")
    result_df = search_index(build_index(embeddings, degree=6, passes=2), queries)
    assert collect_sorted_rows(result_df) == [
        row
        for n in sorted(valid_vectors)
        if n % 3 == 0
        for row in brute_force_knn(valid_vectors, n)
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_vectors_when_fewer_than_k(spark, count):
    vectors = {vec_id: [1.0, float(vec_id**2)] for vec_id in range(count)}
    embeddings = make_df(spark, "embeddings", vectors.items())
    expected = [row for vec_id in vectors for row in brute_force_knn(vectors, vec_id)]
    assert (
        collect_sorted_rows(search_index(build_index(embeddings), embeddings))
        == expected
    )


def test_recall_on_embeddings_table(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    ground_truth = {
        (row[0], row[2]): row[3]
        for n in vectors
        if n % 100 == 0
        for row in brute_force_knn(vectors, n)
    }
    actual = collect_sorted_rows(nearest_embeddings(spark, data_dir))
    assert len(actual) == len(ground_truth)
    assert (
        np.mean(
            [
                ground_truth.get((query_id, vec_id)) == score
                for query_id, _, vec_id, score in actual
            ]
        )
        >= 0.95
    )


def test_search_widens_beam_when_too_narrow(spark):
    vectors = dict(
        enumerate(np.random.default_rng(4).normal(size=(1000, 32)).astype(np.float32))
    )
    embeddings = make_df(spark, "embeddings", vectors.items())
    index = build_index(embeddings, degree=6, passes=1)
    actual = collect_sorted_rows(
        search_index(index, embeddings.filter("vec_id % 25 = 0"), beam=20).select(
            "query_id", "vec_id"
        )
    )
    ground_truth = {
        (row[0], row[2])
        for n in range(0, len(vectors), 25)
        for row in brute_force_knn(vectors, n)
    }
    assert len(ground_truth.intersection(actual)) >= 0.95 * len(ground_truth)


def test_index_is_built_from_converged_graph(spark, monkeypatch):
    update_rates = []

    def descend_spy(*args):
        graph = descend(*args)
        update_rates.append(np.mean([row.fresh for row in graph.collect()]))
        return graph

    monkeypatch.setattr("cinderline.llm.neighbours.descend", descend_spy)
    points = np.random.default_rng(5).normal(size=(2000, 16)).astype(np.float32)
    build_index(make_df(spark, "embeddings", enumerate(points)), degree=8)
    assert update_rates[0] <= 0.02
