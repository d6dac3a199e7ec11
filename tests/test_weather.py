"""Test weather response parsing, lookups, archiving and the fire weather index. Malformed bodies are synthetic."""

import io
import urllib.error
import urllib.request
import urllib.response
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from cinderline.functions.clock import MICROS_PER_HOUR
from cinderline.functions.numbers import format_plain_decimal
from cinderline.operators.weather import apply_fallback, parse_weather
from cinderline.plans.refresh.extract import fetch_live_weather
from cinderline.plans.steps.storage import live_weather_rows
from cinderline.plans.weather.fire_index import (
    daily_fire_index,
    fwi_from_weather,
    noon_weather,
)
from cinderline.plans.weather.lookups import archive_lookups, parse_log
from cinderline.schemas import WEATHER_MEASURES
from cinderline.sources.folders import Folder
from cinderline.sources.tables import create_local_df
from tests.builders import (
    answer,
    make_location,
    make_response,
    collect_sorted_rows,
    table,
    write_tables,
)

VALID_RESPONSE_BODY = answer()
EXPECTED_OUTCOMES = {
    f" {VALID_RESPONSE_BODY}\n": "ok",
    answer(heat=None): "ok",
    '{"current":null,' + VALID_RESPONSE_BODY[1:]: "ok",
    VALID_RESPONSE_BODY.replace('{"temp', '{"precipitation":"wet","temp'): "ok",
    VALID_RESPONSE_BODY[:-2] + ',"precipitation":"wet"}}': "malformed",
    VALID_RESPONSE_BODY[:-1] + ',"current":{}}': "incomplete",
    VALID_RESPONSE_BODY.replace("current", "Current"): "incomplete",
    '{"current":{"temperature_2m":"hot"}}': "incomplete",
    '{"current":"{}"}': "malformed",
    answer(heat="30"): "malformed",
    answer(heat=float("nan")): "malformed",
    VALID_RESPONSE_BODY.replace('"', "'"): "malformed",
    VALID_RESPONSE_BODY[:-1] + ",}": "malformed",
    VALID_RESPONSE_BODY + VALID_RESPONSE_BODY: "malformed",
    VALID_RESPONSE_BODY + ",1": "malformed",
    VALID_RESPONSE_BODY + "]": "malformed",
}


def test_parses_strict_json_and_keeps_last_duplicate_key(spark):
    responses_df = table(
        spark,
        "weather_responses",
        [make_response(n, body=body) for n, body in enumerate(EXPECTED_OUTCOMES)],
    )
    parsed_df = parse_weather(responses_df)
    assert (
        dict(collect_sorted_rows(parsed_df.select("body", "outcome")))
        == EXPECTED_OUTCOMES
    )
    assert parsed_df.where("(outcome = 'ok') <> (umidade_relativa <=> 40)").isEmpty()


def test_strict_mode_fails_only_on_malformed_response(spark):
    def get_source(body):
        parsed_df = parse_weather(
            table(spark, "weather_responses", [make_response(1, body=body)])
        )
        return apply_fallback(parsed_df, strict=True).first().fonte

    assert [get_source(body) for body in (VALID_RESPONSE_BODY, None, "{}")] == [
        "open-meteo",
        "fallback",
        "fallback",
    ]
    with pytest.raises(PySparkException, match="malformed"):
        get_source("<html>")


def test_late_lookups_update_only_their_day_partition(spark, tmp_path):
    def archive(*responses):
        archive_lookups(
            parse_log(table(spark, "weather_responses", responses)),
            Folder(spark, tmp_path),
        )
        return set(Path(tmp_path).glob("day=*/*.json"))

    initial_files = archive(make_response(1), make_response(2, hours=24))
    updated_files = archive(make_response(2, hours=24), make_response(3, hours=25))
    assert {path.parent.name for path in updated_files - initial_files} == {
        "day=2025-08-02"
    }
    assert archive(make_response(3, hours=25)) == updated_files > initial_files
    assert sum(len(path.read_text().splitlines()) for path in updated_files) == 3


def test_fwi_matches_published_example(spark):
    """Compare against the first five days of the worked example in Van Wagner and Pickett (1985)."""
    weather = [
        (17.0, 42, 25, 0),
        (20.0, 21, 25, 2.4),
        (8.5, 40, 17, 0),
        (6.5, 25, 6, 0),
        (13.0, 34, 24, 0),
    ]
    expected = [
        (87.7, 8.5, 19.0, 10.9, 8.5, 10.1),
        (86.2, 10.4, 23.6, 8.8, 10.4, 9.3),
        (87.0, 11.8, 26.1, 6.5, 11.7, 7.6),
        (88.8, 13.2, 28.2, 4.9, 13.1, 6.2),
        (89.1, 15.4, 31.5, 12.6, 15.3, 14.8),
    ]
    schema = "location_id long, lat double, day date, " + ", ".join(
        f"{name} double" for name in WEATHER_MEASURES
    )
    daily_weather_df = create_local_df(
        spark,
        [
            (1, 46.0, date(2025, 4, 13 + n), *measures)
            for n, measures in enumerate(weather)
        ],
        schema,
    )
    actual = collect_sorted_rows(
        daily_fire_index(daily_weather_df).select(
            "day", "ffmc", "dmc", "dc", "isi", "bui", "indice_fwi"
        )
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(row, abs=0.06) for row in expected
    ]


def test_fwi_uses_valid_reading_nearest_local_noon_per_measure(spark):
    readings = {
        13: answer(heat=20, rain=1),
        15: answer(heat=999999, humidity=9),
        16: answer(heat=31),
    }
    readings[26] = answer(heat=15, wind=None, rain=2)
    responses = [
        make_response(hours, hours=hours, body=body) for hours, body in readings.items()
    ]
    log_df = parse_log(table(spark, "weather_responses", responses))
    daily_weather_df = noon_weather(
        table(spark, "locations", [make_location(1, lon=-45)]),
        log_df,
        rain_period=6 * MICROS_PER_HOUR,
    )
    assert collect_sorted_rows(daily_weather_df.select("day", *WEATHER_MEASURES)) == [
        (date(2025, 8, 1), 31, 9, 10, 3)
    ]


def test_fwi_is_independent_of_lookup_frequency(spark):
    body = answer(heat=33, humidity=25, wind=15, rain=0.01)
    lookups_per_day = (1, 24, 288)
    responses = [
        make_response(1000 * n + i, n, 24 * i / n, body=body)
        for n in lookups_per_day
        for i in range(3 * n)
    ]
    locations_df = table(
        spark, "locations", [make_location(n, lon=0) for n in lookups_per_day]
    )
    fwi_df = daily_fire_index(
        noon_weather(
            locations_df, parse_log(table(spark, "weather_responses", responses))
        )
    )
    assert (
        collect_sorted_rows(
            fwi_df.groupBy("day", "indice_fwi", "risco_classe").count().select("count")
        )
        == [(3,)] * 3
    )


def test_formats_coordinates_as_shortest_plain_decimals(spark):
    values = [
        0.0,
        5.0,
        -3.1,
        100.0,
        0.1 + 0.2,
        0.002,
        -179.99999999999997,
        5e-324,
        *(2.0**-n for n in range(1, 45)),
    ]
    values_df = create_local_df(spark, enumerate(values), "place int, value double")
    formatted = [
        text
        for _, text in collect_sorted_rows(
            values_df.select("place", format_plain_decimal("value").alias("text"))
        )
    ]
    assert formatted == [
        np.format_float_positional(value, trim="0") for value in values
    ]


def test_live_queries_record_success_timeout_and_http_error(spark, tmp_path):
    stub_responses = {
        "1.0": (200, None, VALID_RESPONSE_BODY),
        "2.0": (None, "timeout", None),
        "3.0": (503, "http", "busy"),
    }

    def stub_fetch(url, timeout):
        return stub_responses[url.partition("latitude=")[2][:3]]

    data_dir = write_tables(
        tmp_path,
        locations=[
            make_location(location_id, lat=location_id) for location_id in (1, 2, 3)
        ],
    )
    log_df = fetch_live_weather(spark, data_dir, fetch=stub_fetch, tasks=2)
    logged_responses = collect_sorted_rows(
        log_df.select("location_id", "http_status", "error", "body")
    )
    assert [row[1:] for row in logged_responses] == list(stub_responses.values())
    weather_df = live_weather_rows(spark, data_dir, fetch=stub_fetch).select(
        "location_id", "temperatura_c", "fonte"
    )
    assert collect_sorted_rows(weather_df) == [
        (1, 30, "open-meteo"),
        (2, None, "fallback"),
        (3, None, "fallback"),
    ]


def test_fwi_stays_in_valid_range_for_full_log(spark, medium_dir):
    fwi_pdf = fwi_from_weather(spark, medium_dir).toPandas()
    assert len(fwi_pdf) and not fwi_pdf.duplicated(["location_id", "day"]).any()
    assert fwi_pdf.ffmc.between(0, 101).all() and (
        fwi_pdf[["dmc", "dc", "isi", "bui", "indice_fwi"]] >= 0
    ).all(axis=None)
