"""Tests for the cost of casting fields when reading a CSV stage."""

from cinderline.sources.stages import read_csv
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan


def test_read_csv_checks_null_tokens_once_per_field(spark, tmp_path):
    (tmp_path / "stage.csv").write_text("cover,heat\nNA,1.5\ncerrado,#N/A\n")
    df = read_csv(spark, str(tmp_path), "cover string, heat double")
    assert collect_sorted_rows(df) == [(None, 1.5), ("cerrado", None)]
    assert get_physical_plan(df).count("-1.#QNAN") == 2
