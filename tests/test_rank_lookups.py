"""Tests for rank correlations over a mix of common and rare values."""

import numpy as np
import pandas as pd
import pytest

from cinderline.plans.analytics import skill
from tests.builders import observation, collect_sorted_rows, table


def test_rank_lookup_shuffles_only_rows_with_rare_values(strained, monkeypatch):
    values = np.random.default_rng(1).integers(3, size=(200, 2)).astype(float)
    values[:10, 0] += np.arange(1, 11) / 100
    values[5:15, 1] += np.arange(1, 11) / 100
    rows = [
        observation(n, altitude_m=float(n), ndvi=ndvi, indice_fwi=fwi)
        for n, (ndvi, fwi) in enumerate(values)
    ]
    original_lookup, lookup_inputs = skill.lookup, []

    def lookup_spy(df, *args, **kwargs):
        lookup_inputs.append(df)
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(skill, "_COMMON_VALUES", 10)
    monkeypatch.setattr(skill, "lookup", lookup_spy)
    actual_df = skill.compute_spearman_correlations(
        table(strained, "observations", rows), ["ndvi", "indice_fwi"]
    )
    expected = pd.DataFrame(values).rank().corr()[0][1]
    assert collect_sorted_rows(actual_df) == [
        ("indice_fwi", "ndvi", 200, pytest.approx(expected, rel=1e-12))
    ]
    assert lookup_inputs[0].count() == 15
