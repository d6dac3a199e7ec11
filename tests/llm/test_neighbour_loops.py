"""Tests that NN-Descent and search iterations launch few jobs, since Spark retains threads and metadata per job."""

import numpy as np
import pytest

from cinderline.llm.neighbours import build_index, search_index
from cinderline.llm.nn_descent import descend
from cinderline.llm.tables import store
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.corpus import make_df
from tests.llm.test_neighbours import brute_force_knn
from tests.watching import watching_plans

VECTORS = dict(
    enumerate(np.random.default_rng(7).normal(size=(120, 8)).astype(np.float32))
)


@pytest.fixture(scope="module")
def embeddings(spark):
    return make_df(spark, "embeddings", VECTORS.items())


@pytest.fixture(scope="module")
def index(embeddings):
    return build_index(embeddings, passes=1)


def get_search_plans(index, embeddings):
    plans = []
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        actual = collect_sorted_rows(
            search_index(index, embeddings.filter("vec_id % 10 = 0"))
        )
    assert actual == [
        row
        for query_id in range(0, len(VECTORS), 10)
        for row in brute_force_knn(VECTORS, query_id)
    ]
    return [plan for plan in plans if "FlatMapCoGroupsInArrow" in plan]


def test_nn_descent_launches_three_jobs_per_pass(spark, embeddings):
    nodes = store(embeddings.toDF("node", "vector"))
    sc = spark.sparkContext
    job_counts = []
    for passes in (0, 2):
        sc.setLocalProperty("spark.jobGroup.id", f"descent-{passes}")
        try:
            descend(nodes, len(VECTORS), degree=6, passes=passes)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"descent-{passes}"))
        )
    assert job_counts[1] - job_counts[0] == 2 * 3
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_search_step_runs_without_aqe_or_implicit_shuffles(spark, index, embeddings):
    plans = get_search_plans(index, embeddings)
    assert plans and not any(
        "AdaptiveSparkPlan" in plan or "ENSURE_REQUIREMENTS" in plan for plan in plans
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_search_step_uses_aqe_when_too_large_to_broadcast(
    index, embeddings, monkeypatch
):
    monkeypatch.setattr("cinderline.llm.neighbours._FEW_STEPS", 0)
    plans = get_search_plans(index, embeddings)
    assert plans and all(
        "AdaptiveSparkPlan" in plan and "SortMergeJoin" in plan for plan in plans
    )
