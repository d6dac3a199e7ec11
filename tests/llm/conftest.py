"""Check every query plan executed by the corpus operator tests for Cartesian joins and row-at-a-time Python UDFs."""

import pytest

from tests.watching import refuse_unscalable, watching_plans


@pytest.fixture(autouse=True, scope="package")
def checked_plans():
    with watching_plans(refuse_unscalable):
        yield
