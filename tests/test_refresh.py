"""Tests comparing the refresh from real CSV files with hand-calculated results."""

import json
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from cinderline.cli import main
from cinderline.plans.refresh.load import load_weather_table
from tests.builders import HEADER, collect_sorted_rows, table

LINES = [
    "5,35.0,29.9,10.0,0.0,21,0.200,24.0,-15.5,-47.9,1000, Cerrado ,1",
    "5,35.0,29.9,10.0,0.0,21,0.2,24,-15.5,-47.9,1000, Cerrado ,1",
    "5,35.0,29.9,10.0,0.0,21,0.200,24.0,-15.5,-47.9,1000,cerrado,1",
    "9,33.0,29.96,20.0,0.0,25,0.300,30.0,-15.4999,-48.0,900,PASTAGEM,1",
    "10,28.0,20.0,,5.0,20.9,0.500,26.0,-3.4,-60.0,50,floresta,0",
    "4,25.0,80.0,30.0,12.0,0,0.800,11.96,-2.5,-60.5,40,floresta,0",
    "1,26.0,70.0,40.0,8.0,1,NA,12.0,-23.5,-46.6,760.5,urbano,0",
    "7,31.0,45.0,50.0,0.0,9,0.400,,-9.0,-40.5,370,,1",
    "7,30.0,50.0,,1.0,5,0.600,18.0,0.4,-51.0,10,agricultura,0",
    "6,,40.0,99.0,0.0,3,0.100,99.0,-19.0,-57.6,100,cerrado,1",
    ",30.0,40.0,99.0,0.0,3,0.100,99.0,-19.0,-57.6,100,cerrado,",
]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    deliveries_dir = tmp_path_factory.mktemp("deliveries")
    for filename, lines in {"a.csv": LINES[:5], "b.csv": LINES[5:]}.items():
        (deliveries_dir / filename).write_text("\n".join([HEADER, *lines]))
    return str(deliveries_dir)


def test_weather_load_uses_current_timestamp(spark, small_dir):
    ((collected_at,),) = collect_sorted_rows(
        load_weather_table(spark, small_dir).select("coletado_em").distinct()
    )
    assert timedelta(0) <= datetime.now(UTC) - collected_at < timedelta(hours=1)


def test_cli_lists_and_runs_queries(spark, small_dir, capsys):
    main(["list"])
    assert "monthly_fires: Observations, fires" in capsys.readouterr().out
    main(["run", "check_file_headers", small_dir])
    assert "missing_columns" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "check_file_headers", small_dir, "--target", "anywhere"])
