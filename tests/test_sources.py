"""Tests for source files, stages and scratch tables. The malformed records are synthetic."""

from datetime import timedelta
from itertools import product, zip_longest
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from cinderline.sources.folders import get_shared_folder
from cinderline.sources.scratch import materialize, scratch_scope
from cinderline.sources.stages import read_csv, read_json, write_csv
from cinderline.sources.tables import create_local_df
from cinderline.sources.workspace import Workspace
from tests.builders import INF, START, collect_sorted_rows, table

SPECIAL_CHARACTERS = 'aé ,;"\\\n\r\t#\0\N{ZERO WIDTH NO-BREAK SPACE}'


def test_read_csv_raises_on_unclosed_quote_in_last_column(spark, tmp_path):
    (tmp_path / "file.csv").write_text('a,note\n1,"cut off\n2,fine\n')
    with pytest.raises(ValueError, match="never closed"):
        read_csv(spark, str(tmp_path), "a double")


def test_csv_and_json_stages_round_trip_losslessly(spark):
    strings = [
        None,
        "NA",
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(SPECIAL_CHARACTERS, repeat=length)
        ),
    ]
    random_doubles = (
        np.random.default_rng(6)
        .integers(2**64, size=len(strings), dtype=np.uint64)
        .view(np.float64)
    )
    numbers = [
        None,
        INF,
        -INF,
        5e-324,
        2e23,
        *random_doubles[~np.isnan(random_doubles)].tolist(),
    ]
    rows = [(index, *pair) for index, pair in enumerate(zip_longest(strings, numbers))]
    schema = "id bigint, text string, number double"
    workspace = Workspace(spark, "test")
    df = create_local_df(spark, rows, schema)
    assert (
        collect_sorted_rows(
            read_csv(
                spark, workspace.stage_csv("csv", df), schema, missing_tokens=False
            )
        )
        == rows
    )
    assert (
        collect_sorted_rows(read_json(spark, workspace.stage_json("json", df), schema))
        == rows
    )


def test_rerun_overwrites_stage_and_leaves_single_copy(spark, tmp_path):
    paths = {
        Workspace(spark, "test", str(tmp_path)).stage_csv("numbers", spark.range(size))
        for size in (9, 2)
    }
    assert (
        paths
        == {str(path.parent) for path in tmp_path.rglob("*.csv")}
        == {str(tmp_path / "stages/numbers")}
    )
    assert collect_sorted_rows(read_csv(spark, paths.pop(), "id long")) == [(0,), (1,)]


def test_externally_written_stage_is_backed_up_when_replaced(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers/old.csv").write_text("id\n7\n")
    stage_path = Workspace(spark, "test", staging=str(tmp_path)).stage_csv(
        "numbers", spark.range(1)
    )
    assert collect_sorted_rows(read_csv(spark, stage_path, "id long")) == [(0,)]
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/old.csv")] == [
        "id\n7\n"
    ]


def test_failed_write_preserves_previous_stage(spark):
    workspace = Workspace(spark, "test")
    stage_path = workspace.stage_csv("numbers", spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        workspace.stage_csv(
            "numbers",
            spark.range(1).selectExpr("bigint(raise_error('on purpose')) AS id"),
        )
    assert collect_sorted_rows(read_csv(spark, stage_path, "id long")) == [(0,)]


def test_json_stage_preserves_microseconds_and_null_fields(spark):
    rows = [(START + timedelta(microseconds=1), None)]
    stage_path = Workspace(spark, "test").stage_json(
        "json", create_local_df(spark, rows, "at timestamp, gap double")
    )
    assert '"gap":null' in spark.read.text(stage_path).first().value
    assert (
        collect_sorted_rows(read_json(spark, stage_path, "at timestamp, gap double"))
        == rows
    )


def test_read_json_supports_multiline_array(spark, tmp_path):
    (tmp_path / "weather.json").write_text('[\n  {"x": 1},\n  {"x": null}\n]')
    assert collect_sorted_rows(
        read_json(spark, str(tmp_path), "x double", arrays=True)
    ) == [(None,), (1,)]


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "file.csv").write_text("b,extra,a\nNA,x,24\n")
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), "a double, b double")
    ) == [(24, None)]
    with pytest.raises(ValueError, match="c"):
        read_csv(spark, str(tmp_path), "a double, c double")


def test_existing_folder_is_not_overwritten_by_default(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException):
        write_csv(spark.range(1), str(tmp_path))
    Workspace(spark, "test", str(tmp_path)).stage_csv("stage", spark.range(1))
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert inner_file.exists() and inner_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_file.exists() and not inner_file.exists()
