"""Test how many times a refresh parses and shuffles its raw staging data."""

import pytest
from cinderline.operators.ordering import assign_ids_by_position
from cinderline.sources.tables import create_local_df
from tests.builders import collect_sorted_rows, table


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_assigns_consecutive_ids_for_arbitrary_positions(request, session):
    positions = [
        -(2**63),
        -16385,
        -1,
        0,
        7,
        7,
        16383,
        16384,
        2**40,
        2**63 - 1,
        None,
        None,
    ]
    df = create_local_df(
        request.getfixturevalue(session),
        [(position,) for position in reversed(positions)],
        "position long",
    )
    assert collect_sorted_rows(
        assign_ids_by_position(df, "row_no", "position")
    ) == list(enumerate(positions, start=1))
