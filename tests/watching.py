"""Helpers for inspecting every query plan a job executes, including intermediate writes and collects."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

_ACTIONS = ("collect", "count", "isEmpty", "toArrow", "toLocalIterator", "checkpoint")


@contextmanager
def watching_plans(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call `inspect` on each DataFrame before an action or write, in any thread, while the context is active."""

    def wrap_action(action):
        def wrapper(df, *args, **kwargs):
            inspect(df)
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in _ACTIONS:
            patch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
        patch.setattr(DataFrame, "write", property(wrap_action(DataFrame.write.fget)))
        yield


def refuse_unscalable(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan
