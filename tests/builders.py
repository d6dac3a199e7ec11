"""Builders for input rows with sensible defaults, so each test overrides only the relevant fields."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cinderline.schemas import FILE_COLUMNS
from cinderline.sources.tables import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 8, 1, tzinfo=UTC)
HEADER = ",".join(FILE_COLUMNS)
DEFAULT_OBSERVATION = dict(
    zip(
        FILE_COLUMNS,
        (
            7.0,
            30.0,
            40.0,
            10.0,
            0.0,
            5.0,
            0.5,
            15.0,
            -10.0,
            -50.0,
            300.0,
            "cerrado",
            0.0,
        ),
    )
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours):
    return START + timedelta(hours=hours)


def observation(src_pos, **changes):
    return {
        "src_pos": src_pos,
        "delivery_id": 1,
        "received_at": START,
        **DEFAULT_OBSERVATION,
        **changes,
    }


def fix(fix_id, src_pos, hours=0, kind="upsert", **changes):
    return {
        "fix_id": fix_id,
        "src_pos": src_pos,
        "issued_at": at(hours),
        "fix_kind": kind,
        **DEFAULT_OBSERVATION,
        **changes,
    }


def make_location(location_id, lat=-10.0, lon=-50.0, regiao="Vale"):
    return {"location_id": location_id, "regiao": regiao, "lat": lat, "lon": lon}


def answer(heat=30.0, humidity=40, wind=10.0, rain=0.0):
    current = {
        "temperature_2m": heat,
        "relative_humidity_2m": humidity,
        "wind_speed_10m": wind,
        "precipitation": rain,
    }
    return json.dumps({"current": current})


def make_response(response_id, location_id=1, hours=0, **changes):
    defaults = {
        "requested_at": at(hours),
        "logged_at": at(hours),
        "http_status": 200,
        "error": None,
        "body": answer(),
    }
    return {
        "response_id": response_id,
        "location_id": location_id,
        **defaults,
        **changes,
    }


def make_csv_line(**changes):
    return ",".join(str(value) for value in {**DEFAULT_OBSERVATION, **changes}.values())


def make_arrow_table(table_name, rows):
    fields = [field.split() for field in INPUT_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def table(spark, table_name, rows):
    """Create a DataFrame from rows, using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory path. Tables not provided are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def collect_sorted_rows(df, *sort_columns):
    """Collect rows as tuples, sorted by `sort_columns` (default: all columns). Timestamps stay timezone-aware."""
    return [
        tuple(row.values())
        for row in df.orderBy(*(sort_columns or df.columns)).toArrow().to_pylist()
    ]
