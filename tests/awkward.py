"""A small dataset covering many edge cases.

All data is synthetic, including the deliberately corrupted documents and fields.
"""

import json
from datetime import date, datetime, timedelta
from itertools import cycle, product
from random import Random

from hazeline.schemas import ARCHIVE_MEASURES, MEASURES, POLLUTANTS
from tests.builders import archive_day, make_fetch, reading, make_upload

NAN, INF = float("nan"), float("inf")

BAD_WALL_TIMES = [
    "",
    "n/a",
    "2025-02-29T10:00",
    "2025-03-09T24:00",
    "2025-03-09T10:60",
    "2025-13-01T10:00",
    "2025-3-9T10:00",
    "2025-03-09T10:00Z",
    " 2025-03-09T10:00",
    "2025-03-09T10:00\n",
    "2025-03-09t10:00",
    "09/03/2025 10:00",
    "2025-03-09",
    "２０２５-03-09T10:00",
]
LOOSE_WALL_TIMES = ["2025-03-09T02:00:30", "2025-03-09 02:00", "2025-03-09 02:00:59"]
NUMERIC_STRINGS = [
    "12",
    " 1.5 ",
    "-999",
    "+3",
    "1e2",
    "2.5E-1",
    ".5",
    "5.",
    "007",
    "-0",
]
NON_NUMERIC_STRINGS = [
    "NA",
    "NaN",
    "Infinity",
    "-inf",
    "1,5",
    "12 ppm",
    "<0.5",
    "12d",
    "0x1p3",
    "1_0",
    ".",
]
NON_OBJECT_BODIES = [
    None,
    "",
    " ",
    "[]",
    "null",
    "12",
    '"text"',
    "<html>no answer</html>",
    '[{"us_aqi": 1, "current": {}}]',
    '{"us_aqi": 1, "current": {"us_aqi": 1}',
    '{"us_aqi": 1, "current": {}} trailing',
    '{"us_aqi": 1, "current": {}}}',
    '{"us_aqi": 1, "current": {}}]',
    '{"us_aqi": 1, "current": {}},{"us_aqi": 2}',
    '{"us_aqi": 1, "current": {}}\n{"us_aqi": 2}',
    "{'us_aqi': 1, 'current': {}}",
]
ARCHIVE_FILES = [
    "",
    "\n\n",
    "date,pm10\n",
    "\ufeffDATE,Pm10,US_AQI\r\n01-01-24,1,2\r\n\r\n01-01-24,1,2\r\n",
    '\n\nus_aqi,Note,date,us_aqi,site\n1,"a, ""b""",02-01-24,9,x\n,,,,\n3\n4,,05-01-24,5,y,beyond',
    '"date","pm2_5",dust\n"03-01-24"," 1,5 ",""\n" padded ", 2 ,3\n',
    'date,ozone,remark\n04-01-24,5,"cut\nin two"\n05-01-24,5"6,it\'s\n06-01-24,"7"x,back\\slash\n',
    "unknown\nvalue\n",
    'date,remark\n07-01-24,"' + "long, " * 20_000 + '"\n',
]
# Start times near both New York DST transitions and the Unix epoch.
_FEED_STARTS = {
    1: "2025-03-08T20:00",
    2: "2025-03-09T12:30",
    3: "2024-11-02T22:45",
    -4: "1969-12-31",
}
_CITY_STATIONS = {1: (1, 2, 3, 4, 5, 6), 2: (7, 8, 1), 3: (9, 10), -4: (-11,)}
_STATION_SETTINGS = {
    1: "BACKGROUND",
    2: "Roadside ",
    3: " roadside",
    7: "industrial",
    9: "",
    -11: None,
    99: None,
}


def build_edge_case_tables() -> dict[str, list]:
    rng = Random(7)
    return {
        "cities": _make_cities(),
        "stations": [
            (station_id, 1, 0.0, 0.0, setting, None)
            for station_id, setting in _STATION_SETTINGS.items()
        ],
        "api_payloads": _make_fetches(rng),
        "bronze_hourly": _make_uploads(rng),
        "archive_rows": _make_archive_lines(rng),
        "archive_files": [
            (file_id, 1, text) for file_id, text in enumerate(ARCHIVE_FILES)
        ],
        "raw_historical": _make_archive_days(rng),
        "raw_hourly": _make_readings(rng),
        "index_bands": _make_bands(),
    }


def _make_cities() -> list[tuple]:
    return [
        (1, "Easterly", "Aland", 10.0, 179.9, -300),
        (2, "Westerly", "Aland", 10.0, -179.9, 330),
        (3, "Farther", "aland", 10.0, -179.5, None),
        (-4, "Polar", None, 89.9, 0.0, 0),
        (5, "Polar", "unknown", 89.9, 180.0, 0),
        (6, "Nowhere", "", NAN, 0.0, 0),
        (7, "Beyond", "Aland", 10.0, 180.1, 0),
        (9, "Unheard", "Aland", None, None, 60),
    ]


def _make_bands() -> list[tuple]:
    """Build identical AQI bands to force ties between pollutants; the last pollutant has none."""
    breakpoints = [(0.0, 15.0, 0.0, 50.0), (15.0, 45.0, 60.0, 100.0)]
    bands = [
        (pollutant, *bounds) for pollutant in POLLUTANTS[:-1] for bounds in breakpoints
    ]
    return [(band_id, *band) for band_id, band in enumerate(bands)]


def _make_measure_values(
    rng: Random, measures: tuple[str, ...], invalid_values: tuple = ()
) -> dict:
    concentrations = [
        None,
        -999.0,
        -0.0,
        0.0,
        1.005,
        7.5,
        15.0,
        15.0,
        30.0,
        45.0,
        80.25,
        *invalid_values,
    ]
    aqi_values = [
        None,
        -1.0,
        0.0,
        50.0,
        50.04,
        50.05,
        100.0,
        150.0,
        150.1,
        201.0,
        500.0,
        501.0,
        *invalid_values,
    ]
    return {
        name: rng.choice(aqi_values if "aqi" in name else concentrations)
        for name in measures
    }


def _make_readings(rng: Random) -> list[dict]:
    rows = []
    for city, stations in _CITY_STATIONS.items():
        for station, step in (
            (station, step) for station in stations for step in range(80)
        ):
            if rng.random() < 0.15 or step in range(
                20 + station, 26 + station + station % 2
            ):
                continue
            observed_at = datetime.fromisoformat(_FEED_STARTS[city]) + timedelta(
                hours=step
            )
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                delay_hours = rng.choice([0, 0, 0, 2, 6, 7, 240])
                ingested_at = datetime(2025, 3, 9) + timedelta(
                    hours=step // 2 * 2 + delay_hours
                )
                row = reading(
                    observed_at.isoformat()[:16],
                    ingested_at.isoformat(),
                    **_make_measure_values(rng, MEASURES),
                )
                partition_date = rng.choice(
                    [observed_at.date(), observed_at.date(), None, date(2025, 3, 3)]
                )
                row.update(
                    city_id=city,
                    station_id=station,
                    date=partition_date,
                    hour=observed_at.hour,
                )
                rows.append(
                    row | {"pm2_5": -1.0} if station in (2, 3) and step < 20 else row
                )
    rows += [rows[0]] * 300
    # Two cities: in one, station 23 reads double from day 7; in the other, all stations agree.
    for station, day in product((21, 22, 23, 31, 32, 33), range(1, 13)):
        value = day * (2 if station == 23 and day >= 7 else 1)
        ids = {"city_id": station // 10 * 10, "station_id": station}
        rows.append(reading(f"2025-03-{day:02}T00:00", pm2_5=value, **ids))
    rows += [
        reading(text, us_aqi=999.0)
        for text in [None, *BAD_WALL_TIMES, *LOOSE_WALL_TIMES]
    ]
    rows += [
        reading("0000-01-01T00:00"),
        reading("2025-03-20T00:00", city_id=8, station_id=12),
    ]
    return [
        *rows,
        reading(
            "2025-03-09T03:00", "2025-03-17T00:00:00.000001", date=date(2020, 1, 1)
        ),
    ]


def _make_archive_days(rng: Random) -> list[dict]:
    rows = []
    for city, year in product((1, 2, 3, -4, 5, 6, 7, 8), (2021, 2023, 2024)):
        for step in range(45):
            day = str(date(year, 2, 1) + timedelta(days=step))
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                values = _make_measure_values(rng, ARCHIVE_MEASURES, (NAN, INF, -INF))
                if city in (6, 8):
                    values["us_aqi"] = 400.0 if (year, step) == (2024, 3) else 70.1
                rows.append(archive_day(day, city_id=city, **values))
    rows += [
        archive_day("2025-03-09", **_make_measure_values(rng, ARCHIVE_MEASURES))
        for _ in range(3)
    ]
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2024-2-1",
        "2024-02-01 ",
        "2024-02-01T00:00",
        "01-02-24",
    ]
    return rows + [archive_day(text, us_aqi=999.0) for text in invalid_dates]


def _make_archive_lines(rng: Random) -> list[dict]:
    valid_dates = [f"{day:02}-02-24" for day in range(20, 30)] + [
        "09-03-25",
        "31-12-99",
        "01-01-00",
    ]
    invalid_dates = [
        None,
        "1-8-22",
        "15-08-2022",
        "29-02-23",
        "15/08/22",
        " 15-08-22",
        "15-08-22\n",
        "#",
    ]
    edge_cases = [
        "1e999",
        "12\n",
        "\t12",
        '"12"',
        "1\r\n2",
        "3\r",
        "12\\",
        'a,"b"',
        " ",
        "",
    ]
    raw_values = [*NUMERIC_STRINGS, *NON_NUMERIC_STRINGS, *edge_cases, None]
    lines = [
        {
            "city_id": rng.choice([1, 2, 8]),
            "date": rng.choice(valid_dates + invalid_dates),
            **{
                name: rng.choice(raw_values)
                for name in rng.sample(ARCHIVE_MEASURES, num_measures)
            },
        }
        for num_measures in [0, 1, 2, 11] * 60
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _make_record(rng: Random, time_key: str) -> dict:
    timestamps = [
        f"2025-03-{day}T0{hour}:00" for day in ("09", "25") for hour in range(1, 5)
    ]
    raw_values = [
        12,
        12.5,
        -3,
        1e-7,
        0,
        None,
        True,
        [1],
        {"us_aqi": 1},
        *NUMERIC_STRINGS,
        *NON_NUMERIC_STRINGS,
    ]
    fields = rng.sample([*MEASURES, "latitude", "longitude", "US_AQI", "remark"], 10)
    timestamp = rng.choice([*timestamps * 4, *BAD_WALL_TIMES, *LOOSE_WALL_TIMES, None])
    return {time_key: timestamp, **{field: rng.choice(raw_values) for field in fields}}


def _make_uploads(rng: Random) -> list[dict]:
    runs = ["2025-03-08T23", "2025-03-09T00", "2025-03-09T02", "2025-03-09T07"]
    reserved_keys_body = {
        "us_aqi": 5,
        "file_id": "x",
        "station_id": 77,
        "broken_upload": "x",
        "broken_file": 1,
    }
    bodies = [(rng.choice(runs), _make_record(rng, "observed_at")) for _ in range(200)]
    bodies += [
        (runs[0], body)
        for body in ["{}", " { }\n", reserved_keys_body, *NON_OBJECT_BODIES]
    ]
    bodies += [
        (runs[1], '{"us_aqi": 12.0, "pm10": 1e2, "a.b": "}", "": 0, "\\u00e9": []}\r\n')
    ]
    bodies += [("2025-03-09T03", body) for body in NON_OBJECT_BODIES]
    bodies += [
        (
            "2025-03-09T04",
            {"observed_at": "2025-03-30T00:00", "us_aqi": "n/a", "pm10": 1},
        )
    ]
    return [
        make_upload(file_id, run, body, station_id=rng.choice([1, 2, 50]))
        for file_id, (run, body) in enumerate(bodies)
    ]


def _make_fetches(rng: Random) -> list[dict]:
    start_times = [
        "2024-11-03T05:10",
        "2024-11-03T06:10",
        "2024-11-03T06:59:59.999999",
        "2025-03-09T02:00",
    ]
    responses = [
        {
            "latitude": rng.choice([1.5, "2", None, "n/a"]),
            "current": _make_record(rng, "time"),
        }
        for _ in range(150)
    ]
    for response, offset in zip(responses, cycle([0, 3600, "-1800", "n/a", None])):
        response["utc_offset_seconds"] = offset
    invalid_current = [
        {"current": value} for value in (None, 5, "{}", "", [], [{"us_aqi": 1}])
    ]
    responses += [
        *invalid_current,
        {"Current": {}},
        {"error": True},
        *[{"current": {}}] * 5,
    ]
    rows = [
        make_fetch(
            fetch_id, rng.choice(start_times), body, station_id=rng.randrange(30)
        )
        for fetch_id, body in enumerate(
            [*map(json.dumps, responses), *NON_OBJECT_BODIES]
        )
    ]
    return [
        *rows,
        make_fetch(-1, "2025-03-09T23:30", {"current": {"time": "2025-03-10T00:00"}}),
    ]
