"""Small edge-case tables with boundary values, ties, missing data and malformed records. All corrupted text is synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

from cinderline.schemas import FILE_COLUMNS, NUMERIC_COLUMNS
from tests.builders import INF, NAN, answer

# Timestamps span the Unix epoch, because truncation and flooring differ for negative values.
BASE_TIMESTAMP = datetime(1969, 12, 20, tzinfo=UTC)

EDGE_CASE_NUMBERS = [
    None,
    None,
    NAN,
    INF,
    -INF,
    -0.0,
    -999.0,
    65535.0,
    3.4e38,
    1e9,
    9999.95,
    9999.949,
    99.9995,
    0.5005,
    5e-5,
]
LAND_COVERS = ["cerrado"] * 6 + ["floresta"] * 4
LAND_COVERS += [
    None,
    "",
    "   ",
    "NA",
    "NULL",
    "NAN",
    " Cerrado\xa0",
    "\tCERRADO",
    "VÁRZEA",
    "a,b",
    'a "b"',
    "a\\",
    "#a",
]
LAND_COVERS += [
    "a\nb",
    "a\r\nb",
    "a\rb",
    '""',
    "\\N",
    "é" * 10,
    "é" * 11,
    "x" * 3000,
    "\N{FIRE}",
    "\N{FULLWIDTH TILDE}",
]
# Coordinates cluster at the poles, on both sides of the antimeridian, at the origin and on band and tile boundaries.
CENTRES = [
    (89.99, 10),
    (-90, 0),
    (5, 179.99),
    (5, -180),
    (0, 0),
    (-11.5, -52),
    (-12, -52),
    (-15.5, -47.93),
    (95, 200),
]
REGION_NAMES = [None, "", "Vale", "Vale", " Vale ", "Sertão", "ã" * 20, "ã" * 21]
RESPONSE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"current":null}',
    '{"current":[]}',
    '{"current":{"temperature_2m":"hot"}}',
    answer()[:-1],
    answer() + " x",
    answer().upper(),
    f"[{answer()}]",
    answer(heat="30"),
    answer(wind=True),
    answer(rain=[0]),
    answer(heat=999999),
    answer(None, None, None, None),
]
NUMERIC_STRINGS = [
    "",
    "NA",
    "null",
    ".5",
    "5.",
    "+31.2",
    "7.6E+02",
    " 12 ",
    "inf",
    "-Infinity",
]
NUMERIC_STRINGS += ["40,5", "3d", " ", "0x1p3"]


def _ids(rng, count):
    """Generate distinct positive and negative ids with gaps of varying size."""
    return rng.sample([*range(-count, count), -(2**62), 2**62, 2**40], count)


def _generate_timestamp(rng):
    hours = rng.randrange(0, 720, rng.choice([1, 24]))
    return BASE_TIMESTAMP + timedelta(
        hours=hours, microseconds=rng.choice([0, 0, 1, -1])
    )


def _generate_coordinates(rng):
    jitter = rng.choice([0, 0.02, 0.1, 0.5])
    return [
        round(coordinate + rng.uniform(-jitter, jitter), 5)
        for coordinate in rng.choice(CENTRES)
    ]


def _generate_observation_values(rng):
    base_values = [
        rng.choice([6, 6, 6, 9, 12, 1, rng.randint(0, 13), 7.5]),
        round(rng.uniform(-5, 45), 2),
        rng.choice([0, 20, 29.94, 29.95, 30, 100, round(rng.uniform(0, 100), 1)]),
        round(rng.uniform(0, 40), 1),
        rng.choice([0, 0, 2.5]),
        rng.choice([0, 10, 11, 20, 20.9, 21, 40, -0.5]),
        round(rng.uniform(-1, 1), 4),
        rng.choice(
            [11.96, 12, 18, 24, 30, round(rng.uniform(0, 40), 2), rng.uniform(0, 40)]
        ),
        *_generate_coordinates(rng),
        rng.randrange(2000) / 2,
        rng.choice(LAND_COVERS),
        rng.choice([0] * 6 + [1] * 10 + [2, -1, 0.5, 10]),
    ]
    values = dict(zip(FILE_COLUMNS, base_values))
    return values | {
        name: rng.choice(EDGE_CASE_NUMBERS)
        for name in NUMERIC_COLUMNS
        if rng.random() < 0.03
    }


def _generate_observations(rng):
    rows = [_generate_observation_values(rng) for _ in range(600)]
    rows += [rows[0]] * 200 + [
        {**row, "ndvi": ndvi} for row in rows[:20] for ndvi in (None, NAN, 0.0, -0.0)
    ]
    return [
        {
            "src_pos": position,
            "delivery_id": rng.choice([1, 1, 2, 3, position]),
            "received_at": _generate_timestamp(rng),
            **row,
        }
        for position, row in zip(_ids(rng, len(rows)), rows)
    ]


def _generate_corrections(rng, observations):
    positions = [None, 2**61, *(row["src_pos"] for row in rng.sample(observations, 60))]
    rows = [
        {
            **rng.choice(
                [
                    _generate_observation_values(rng),
                    {name: observations[0][name] for name in FILE_COLUMNS},
                ]
            ),
            "fix_id": fix_id,
            "src_pos": rng.choice(positions),
            "issued_at": BASE_TIMESTAMP + timedelta(days=rng.randrange(3)),
            "fix_kind": rng.choice(["upsert"] * 4 + ["delete"] * 2 + [None, "UPSERT"]),
        }
        for fix_id in _ids(rng, 120)
    ]
    return rows + rows[:10]


def _format_csv_record(rng, fields):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return buffer.getvalue().removesuffix("\r\n")


def _generate_csv_lines(rng):
    layouts = [FILE_COLUMNS, FILE_COLUMNS[::-1], ("nota", *FILE_COLUMNS, "nota")]
    layouts += [FILE_COLUMNS[1:], (*FILE_COLUMNS, "mes")]
    files = [[""], ["  ", ",".join(FILE_COLUMNS)], [";".join(FILE_COLUMNS), "1;2"]]
    for columns in layouts:
        header = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + _format_csv_record(
            rng, columns
        )
        files.append(["", header])
        for _ in range(60):
            values = _generate_observation_values(rng) | {
                name: rng.choice(NUMERIC_STRINGS)
                for name in NUMERIC_COLUMNS
                if rng.random() < 0.03
            }
            line = _format_csv_record(rng, [values.get(name, "x") for name in columns])
            files[-1].append(
                rng.choice(
                    [line] * 12
                    + [line + ",", line[: rng.randrange(60)], "   ", "\t", header]
                )
            )
    file_indices = [index for index, lines in enumerate(files) for _ in lines]
    rng.shuffle(file_indices)
    positions = sorted(_ids(rng, len(file_indices)))
    return [
        {"src_pos": position, "file_id": index - 3, "line": files[index].pop(0)}
        for position, index in zip(positions, file_indices)
    ]


def _generate_locations(rng):
    coordinates = [_generate_coordinates(rng) for _ in range(40)]
    coordinates += [
        (None, 0),
        (NAN, NAN),
        (INF, 0),
        (1e-5, -2.5e-7),
        (0, 0),
        (0, 0),
        (5, None),
    ]
    return [
        {
            "location_id": location_id,
            "regiao": rng.choice(REGION_NAMES),
            "lat": lat,
            "lon": lon,
        }
        for location_id, (lat, lon) in zip(_ids(rng, len(coordinates)), coordinates)
    ]


def _generate_responses(rng, locations):
    location_ids = (
        [row["location_id"] for row in locations[3:]]
        + [777]
        + [locations[5]["location_id"]] * 22
    )
    rows = []
    for response_id in _ids(rng, 700):
        requested_at = _generate_timestamp(rng)
        measure_choices = (
            [20, 31.25, None],
            [12, 29.96, 50],
            [3, 7.5],
            [0] * 9 + [1, None],
        )
        well_formed_body = answer(*map(rng.choice, measure_choices))
        status, error = rng.choice(
            [(200, None)] * 12
            + [(None, "timeout"), (None, None), (503, "http"), (200, "http")]
        )
        rows.append(
            {
                "response_id": response_id,
                "location_id": rng.choice(location_ids),
                "requested_at": requested_at,
                "logged_at": requested_at
                + timedelta(hours=rng.choice([0, 0, 1, 1.5, 24, 100, -1])),
                "http_status": status,
                "error": error,
                "body": (
                    rng.choice(RESPONSE_BODIES)
                    if rng.random() < 0.2
                    else rng.choice([well_formed_body, answer()])
                ),
            }
        )
    return rows + rows[:30]


def _generate_weather_files(rng):
    mistyped_record = {
        "regiao": "Sertão",
        "latitude": -3.1,
        "temperatura_c": "30",
        "fonte": 5,
    }
    records = [mistyped_record, {}, {"Regiao": "x", "longitude": 2}]
    valid_json = json.dumps(records, indent=2)
    contents = [valid_json, valid_json, valid_json[:-2], valid_json + "]"]
    contents += ["", "[]", "{}", "[1]", "[{}, null]", "[[{}]]", '[{"latitude":true}]']
    return [
        {"file_id": file_id, "written_at": _generate_timestamp(rng), "content": content}
        for file_id, content in zip(_ids(rng, len(contents)), contents)
    ]


def generate_edge_case_tables(seed=7):
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    locations = _generate_locations(rng)
    return {
        "observations": observations,
        "observation_fixes": _generate_corrections(rng, observations),
        "observation_lines": _generate_csv_lines(rng),
        "locations": locations,
        "weather_responses": _generate_responses(rng, locations),
        "weather_files": _generate_weather_files(rng),
    }
