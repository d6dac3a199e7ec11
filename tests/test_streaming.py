"""Test streaming jobs with crashes, replays, late-arriving data and varying batch sizes."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cinderline.sources.tables import INPUT_SCHEMAS
from cinderline.sources.warehouse import Warehouse
from cinderline.streaming.live import MicroBatch
from cinderline.streaming.observations import (
    build_alerts_job,
    build_ingest_job,
    build_monthly_fires_job,
    replay_ingest,
    stream_monthly_fires,
)
from cinderline.streaming.weather import (
    build_band_windows_job,
    build_current_weather_job,
    build_outages_job,
)
from tests.builders import (
    HEADER,
    make_arrow_table,
    at,
    make_csv_line,
    make_location,
    observation,
    make_response,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_same_rows, run_reference_query


class StreamFixture:
    """A landing directory for one input table and a target warehouse for the streaming job that reads it."""

    def __init__(self, spark, base_dir, name):
        self.name = name
        self.landing = base_dir / "landing"
        self.target = base_dir / "target"
        self.landing.mkdir()
        self.stream = spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
            str(self.landing)
        )
        self.warehouse = Warehouse(spark, str(self.target))

    def run(self, job, *rows):
        if rows:
            pq.write_table(
                make_arrow_table(self.name, rows),
                self.landing / f"{len(list(self.landing.iterdir()))}.parquet",
            )
        job.start(str(self.target), partitions=2).awaitTermination()


def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    spark, tmp_path, monkeypatch
):
    harness = StreamFixture(spark, tmp_path, "observations")
    job = build_monthly_fires_job(harness.stream)
    original_publish = Warehouse.publish

    def stage_then_crash(df, batch):
        job.apply(df, batch)
        raise OSError("crashed on purpose")

    def publish_then_crash(*args):
        original_publish(*args)
        raise OSError("crashed on purpose")

    with pytest.raises(StreamingQueryException, match="on purpose"):
        harness.run(
            replace(job, apply=stage_then_crash), observation(1), observation(2)
        )
    assert not harness.warehouse.snapshot().tables
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Warehouse, "publish", publish_then_crash)
        harness.run(job)
    harness.run(job, observation(3), observation(4, ocorrencia_foco=1))
    assert collect_sorted_rows(harness.warehouse.read("live_monthly_fires")) == [
        (7, "cerrado", 2, 1, 50.0)
    ]


def test_job_rejects_stale_checkpoint_and_preserves_session_config(spark, tmp_path):
    harness = StreamFixture(spark, tmp_path, "observations")
    job = build_monthly_fires_job(harness.stream)
    original_conf = spark.conf.getAll
    harness.warehouse.publish({}, progress={job.name: 5})
    with pytest.raises(StreamingQueryException, match="its tables at 5"):
        harness.run(job, observation(1))
    assert spark.conf.getAll == original_conf


def test_late_failure_merges_two_outages(spark, tmp_path):
    harness = StreamFixture(spark, tmp_path, "weather_responses")
    job = build_outages_job(harness.stream)
    harness.run(
        job,
        make_response(1, hours=0, error="timeout"),
        make_response(2, hours=50, body=None),
        make_response(3, hours=9000),
    )
    assert harness.warehouse.read("live_outages").count() == 2
    harness.run(
        job,
        make_response(4, hours=25, http_status=503),
        make_response(1, hours=0, error="timeout"),
    )
    assert collect_sorted_rows(harness.warehouse.read("live_outages").drop("week")) == [
        (1, at(0), at(50), 3, 1)
    ]


def test_late_failure_extends_start_of_multi_week_outage(spark, tmp_path):
    harness = StreamFixture(spark, tmp_path, "weather_responses")
    job = build_outages_job(harness.stream)
    harness.run(
        job, *(make_response(day, hours=24 * day, body=None) for day in range(1, 31))
    )
    harness.run(job, make_response(0, hours=0, body=None))
    assert collect_sorted_rows(harness.warehouse.read("live_outages").drop("week")) == [
        (1, at(0), at(720), 31, 0)
    ]


def test_alert_is_emitted_once_in_triggering_batch(spark, tmp_path):
    harness = StreamFixture(spark, tmp_path, "observations")
    job = build_alerts_job(
        harness.stream,
        table(spark, "locations", [make_location(1), make_location(2, lat=20)]),
    )
    critical_fields = {
        "indice_fwi": 24,
        "umidade_relativa": 29.99,
        "dias_sem_chuva": 21,
    }
    harness.run(job, observation(1, **critical_fields))
    assert harness.warehouse.read("alerts").count() == 1
    harness.run(
        job,
        observation(2, received_at=at(23), **critical_fields),
        observation(3, received_at=at(-1), **critical_fields),
    )
    alerts_df = harness.warehouse.read("alerts").select("location_id", "day")
    assert collect_sorted_rows(alerts_df) == [(1, at(-1).date()), (1, at(0).date())]


def test_batch_rewrites_only_affected_week_partitions(spark, tmp_path):
    harness = StreamFixture(spark, tmp_path, "weather_responses")
    job = build_band_windows_job(
        harness.stream, table(spark, "locations", [make_location(1)])
    )
    harness.run(job, make_response(1, hours=30), make_response(2, hours=1000))
    old_week, *new_weeks = (
        harness.warehouse.snapshot().tables["live_band_windows"].folders
    )
    harness.run(job, make_response(3, hours=1000))
    folders = harness.warehouse.snapshot().tables["live_band_windows"].folders
    assert new_weeks and set(folders) & {old_week, *new_weeks} == {old_week}
    assert (
        collect_sorted_rows(
            harness.warehouse.read("live_band_windows").select("readings")
        )
        == [(1,)] * 4 + [(2,)] * 4
    )


def test_plain_csv_files_are_ingested_in_order_of_arrival(spark, tmp_path):
    harness = StreamFixture(spark, tmp_path, "observation_lines")
    job = build_ingest_job(spark, str(harness.landing))
    for filename, months in {"z.csv": [1, 2], "a.csv": [3, "March"]}.items():
        (harness.landing / filename).write_text(
            "\n".join([HEADER, *(make_csv_line(mes=month) for month in months)])
        )
        harness.run(job)
    assert [
        row[1]
        for row in collect_sorted_rows(
            harness.warehouse.read("raw_observations").select("src_pos", "mes")
        )
    ] == [1, 2, 3]
    assert collect_sorted_rows(
        harness.warehouse.read("rejected_lines").select("line")
    ) == [(make_csv_line(mes="March"),)]


def test_source_positions_continue_across_backlog_batches(spark, tmp_path):
    harness = StreamFixture(spark, tmp_path, "observation_lines")
    for filename in ("a.csv", "b.csv"):
        (harness.landing / filename).write_text(
            "\n".join([HEADER, make_csv_line(), make_csv_line()])
        )
    harness.run(build_ingest_job(spark, str(harness.landing), batch_bytes=10))
    assert harness.warehouse.snapshot().progress["ingest"] == 1
    assert collect_sorted_rows(
        harness.warehouse.read("raw_observations").select("src_pos")
    ) == [(2,), (3,), (5,), (6,)]


def test_single_location_batch_rewrites_one_bucket(spark, tmp_path):
    harness = StreamFixture(spark, tmp_path, "weather_responses")
    job = build_current_weather_job(harness.stream)
    harness.run(
        job, *(make_response(location_id, location_id) for location_id in range(20))
    )
    folders_before = set(harness.warehouse.snapshot().tables["live_weather"].folders)
    harness.run(job, make_response(99, 3, hours=1))
    folders_after = set(harness.warehouse.snapshot().tables["live_weather"].folders)
    assert (
        len(folders_before) == len(folders_after) > 1
        and len(folders_after - folders_before) == 1
    )
    assert harness.warehouse.read("live_weather").count() == 20


def test_appends_are_compacted_to_keep_commit_record_small(spark):
    warehouse = Warehouse(spark)
    for batch_id in range(66):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        warehouse.publish(
            MicroBatch(batch_id, warehouse, warehouse.snapshot()).append(
                numbers=batch_df
            )
        )
    assert len(warehouse.snapshot().tables["numbers"].folders) == 3
    assert collect_sorted_rows(warehouse.read("numbers")) == [
        (batch_id,) for batch_id in range(66)
    ]


def test_replayed_ingest_matches_batch_extract(spark, awkward_dir):
    raw_df = replay_ingest(spark, awkward_dir, waves=2).read("raw_observations")
    assert_same_rows(
        raw_df, run_reference_query("extract_observation_files", awkward_dir)
    )


@pytest.mark.parametrize("waves", [1, 5])
def test_result_is_independent_of_batch_count(spark, awkward_dir, waves):
    assert_same_rows(
        stream_monthly_fires(spark, awkward_dir, waves),
        run_reference_query("stream_monthly_fires", awkward_dir),
    )
