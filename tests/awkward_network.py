"""Synthetic test data for a small station network, covering as many edge cases as possible.

The data is skewed: a third of the trips share one station, and a third have a single or null bike ID. Timestamps
include ties, nulls and values in the DST gap. All malformed text is intentional.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import make_station

HUB_STATION_ID = 1
DST_START = datetime(2025, 3, 9)
BUSY_PERIODS = [
    datetime(2024, 12, 31, 21),
    datetime(2025, 3, 7, 14),
    DST_START,
    datetime(2025, 3, 31, 21),
]


def generate_tables(seed=7):
    rng = random.Random(seed)
    existing_trips = [_make_trip(rng, 2**40 + i) for i in range(600)]
    incoming_trips = [
        _make_trip(
            rng, _or_null(rng, 2**40 + rng.choice([700, rng.randrange(560, 900)]))
        )
        for _ in range(400)
    ]
    incoming_trips += existing_trips[:5] + [
        (*row[:7], "MEMBER", None) for row in existing_trips[5:10]
    ]
    staged_trips = [
        (*row, rng.choice(["a/x.csv", "b/x.csv", "B.csv", "é.csv"]), line_no)
        for line_no, row in enumerate(incoming_trips)
    ]
    staged_trips += staged_trips[:10] + [
        (
            9,
            None,
            HUB_STATION_ID,
            None,
            77,
            None,
            None,
            None,
            None,
            "no durations.csv",
            2,
        )
    ]
    return {
        "fact_trips": existing_trips,
        "dim_stations": _make_stations(),
        "dim_weather": _make_weather(rng),
        "fact_forecasts": _make_forecasts(rng),
        "holiday_calendar": [
            (date(2025, 1, 1), "Day off"),
            (date(2025, 3, 9), "Day off"),
        ],
        "staged_trips": staged_trips,
        "ledger_lines": _make_ledger_lines(rng, incoming_trips),
        "station_feed": _make_station_feed(rng),
        "weather_files": _make_weather_files(),
        "station_status": _make_station_status(rng),
        "truck_depots": _make_truck_depots(),
    }


def _or_null(rng, value, null_probability=0.05):
    return None if rng.random() < null_probability else value


def _make_trip(rng, trip_id):
    start = rng.choice(BUSY_PERIODS) + timedelta(minutes=5 * rng.randrange(60))
    seconds = rng.choice(
        [
            300,
            300,
            600,
            600,
            900,
            1200,
            rng.choice([-300, 0, 59, 60, 3600, 86_400, 200_000]),
        ]
    )
    values = (
        seconds + rng.choice([0, 0, 0, 60, 61]),
        rng.choice([HUB_STATION_ID, rng.randrange(1, 14), rng.randrange(1, 14)]),
        rng.choice([HUB_STATION_ID, HUB_STATION_ID, rng.randrange(1, 15)]),
        rng.choice([5, None, *rng.sample(range(6, 40), 4)]),
    )
    duration, start_station_id, end_station_id, bike_id = (
        _or_null(rng, value) for value in values
    )
    user_type = rng.choice(
        ["Member", " member ", "ABONNÉ", "abonne", 'Day, "pass"', "", " ", None]
    )
    start_time = _or_null(rng, start)
    end_time = _or_null(rng, start + timedelta(seconds=seconds))
    bike_model = rng.choice(["Cargo", "cargo", None])
    return (
        trip_id,
        duration,
        start_station_id,
        start_time,
        end_station_id,
        end_time,
        bike_id,
        user_type,
        bike_model,
    )


def _make_stations():
    return [
        make_station(HUB_STATION_ID, 10, 20, 15, ' Hub, "central"\n東口 '),
        make_station(2, 10, 20, 3),
        make_station(3, 10.002698, 20, 2),
        make_station(4, 10.005404, 20, -1),
        make_station(5, 10.01, 20.01, None, "Dock 4"),
        make_station(6, 10, 20, 0, "Archived Historical Station"),
        make_station(7, 91, 20),
        (8, None, Decimal("10.001"), Decimal("20.001"), 4),
        (9, "", None, Decimal("20"), 30),
        make_station(10, 0, 179.9995),
        make_station(11, 0, -179.9995),
        make_station(50, -10, -160),
    ]


def _make_weather(rng):
    timestamps = [
        start + timedelta(hours=hours)
        for start in BUSY_PERIODS
        for hours in range(-2, 7)
        if rng.random() < 0.7
    ]
    return [
        (
            ts,
            _or_null(
                rng,
                Decimal(rng.choice(["-10", "-0.1", "0", "9.99", "10", "21.5"])),
                0.2,
            ),
            _or_null(
                rng, Decimal(rng.choice(["0", "0", "0.01", "2.5", "2.51", "-1"])), 0.2
            ),
            _or_null(rng, rng.randrange(30), 0.2),
            _or_null(rng, Decimal("99.81")),
        )
        for ts in [
            *timestamps,
            DST_START + timedelta(minutes=150),
            DST_START + timedelta(hours=9, microseconds=1),
        ]
    ]


def _make_forecasts(rng):
    timestamps = [
        DST_START + timedelta(hours=hours)
        for hours in (-1, 0, 1, 2, 2.5, 3, 4, 23, 46, 47, 71)
    ]
    values = ["-30.01", "-10", "-10", "-9.99", "-0.01", "0", "9.99", "10", "10", "12.5"]
    return [
        (ts, station_id, _or_null(rng, Decimal(rng.choice(values))))
        for ts in timestamps
        for station_id in range(1, 14)
    ]


def _make_ledger_lines(rng, trips):
    def format_csv_field(value):
        if isinstance(value, datetime):
            short_timestamp = (
                f" {value.month}/{value.day}/{value.year} {value.hour}:{value:%M} "
            )
            return rng.choice(
                [
                    str(value),
                    f"{value:%m/%d/%Y %H:%M}",
                    short_timestamp,
                    short_timestamp,
                    "02/30/2025 10:00",
                    "noon",
                ]
            )
        if isinstance(value, int):
            return rng.choice(
                [
                    *[f"{value}", f"{value}.0", f" {value} ", f'"{value}"'] * 8,
                    f"{value}.5",
                    "NULL",
                ]
            )
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    common_header = (
        "Start Station Id,Start Time,End Station Id,End Time,Bike Id,User Type"
    )
    layouts = {
        "2025/q1/rides.csv": (
            f'ï»¿"Trip Id",Trip  Duration,{common_header},Bike Model',
            range(9),
        ),
        "2025/q2/rides.csv": (
            f"\N{BYTE ORDER MARK} TRIP ID ,Duration,{common_header},Model,,Model",
            range(9),
        ),
        "Resent/été 100%.csv": (
            "End_Station_Id,duration,trip_duration,trip_id,start_station_id",
            [4, 1, 6, 0, 2],
        ),
        "no duration.csv": ("trip_id,start_station_id,end_station_id", [0, 2, 4]),
        "notes.CSV": ("trip_id", [0]),
    }
    lines_by_file = {name: [header] for name, (header, _) in layouts.items()}
    for row in trips:
        name = rng.choices(list(layouts), [5, 5, 3, 1, 1])[0]
        lines_by_file[name].append(
            ",".join(format_csv_field(row[col_index]) for col_index in layouts[name][1])
        )
    q1_lines = lines_by_file["2025/q1/rides.csv"]
    q1_lines += [
        "",
        " ",
        q1_lines[0],
        q1_lines[1],
        "1,300",
        f"2,99999999999,1,,88,,{'9' * 30},{'x' * 5000},a,surplus",
    ]
    lines_by_file["header only.csv"] = ["Trip Id"]
    return [
        (name, 10 * i - 3, line)
        for name, lines in lines_by_file.items()
        for i, line in enumerate(lines)
    ]


def _make_station_feed(rng):
    def make_entry(station_id):
        fields = {
            "station_id": rng.choice(
                [station_id, station_id, str(station_id), "pop-up", None]
            ),
            "name": rng.choice(
                [
                    "Dock",
                    "Dock",
                    [{"text": ' Quai "Nord", 東 '}, {"text": "other"}],
                    [],
                    "",
                    7,
                    "[]",
                ]
            ),
            "lat": rng.choice([10.0000005, 10.0000005, "-10.0000005", 1234.5, "north"]),
            "lon": 20,
            "capacity": rng.choice([20, 20, "20", 20.0, 20.5, -1, 2**31]),
        }
        return {name: value for name, value in fields.items() if rng.random() > 0.05}

    def make_document():
        return json.dumps(
            {
                "data": {
                    "stations": [make_entry(rng.randrange(1, 9) * 2) for _ in range(10)]
                    + [None, 3]
                }
            }
        )

    responses = [
        (rng.randrange(3), rng.randrange(8), 200, make_document()) for _ in range(20)
    ]
    responses += [
        (0, 9, 503, make_document()),
        (1, 9, 200, make_document()[:-2]),
        (2, 9, 200, make_document() + " and more"),
        (3, 9, 200, None),
        (3, 9, 200, '{"data": {"stations": {}}}'),
        (4, 1, 200, make_document()),
        (4, 2, 200, '{"data": {"stations": []}}'),
    ]
    return [
        (feed_id, district, DST_START + timedelta(hours=hour), status, body)
        for feed_id, (district, hour, status, body) in enumerate(responses)
    ]


def _make_weather_files():
    march_lines = [
        '\N{BYTE ORDER MARK}" DATE/TIME (LST)",Date/Time (UTC),Site,Temp (°C),Precip. Amount (mm),Wind Spd (km/h)',
        '2025-03-09 02:00,2025-03-09 07:00,"Mast, north",-1.005,,10.5',
        "2025-03-09 02:00:00,,,3,4,5",
        "2025-03-07 16:00,,,1000,T,-0.5",
        "2025-03-07 17:00",
        "",
        "2025-02-30 10:00,,,1,1,1",
        "2026-01-01 00:00,,,1,1,1",
    ]
    january_lines = [
        "Stn Press (kPa),Precip. Amount (mm),Date/Time",
        "99.995,2.6,2025-01-01 00:00",
        "1,1,2025-03-07 17:00",
    ]
    return [
        ("2025-01.csv", 200, "\n".join(january_lines)),
        ("2025-02.csv", 503, "Date/Time\n2025-02-01 00:00"),
        ("2025-03.csv", 200, "\r\n".join(march_lines) + "\r\n"),
        ("2025-04.csv", 200, None),
        ("2025-05.csv", 200, "Temp (°C)\n4"),
    ]


def _make_station_status(rng):
    timestamps = [
        start + timedelta(hours=hours)
        for start in BUSY_PERIODS
        for hours in range(-1, 7)
    ]
    readings = [
        (
            station_id,
            ts + timedelta(minutes=rng.choice([0] * 6 + [5])),
            *rng.choices([0, 0, 0, 3, 4, -1, None], k=2),
        )
        for ts in timestamps
        for station_id in (HUB_STATION_ID, 2, 3, 99)
        if rng.random() < 0.9
    ]
    return readings + readings[::7]


def _make_truck_depots():
    near_hub_coords = (Decimal("10.001"), Decimal(20))
    return [
        (2**40, "Yard", Decimal(10), Decimal(20), 0, 40, 50_000),
        (2**40 + 1, "Yard", *near_hub_coords, 2, 20, 1000),
        (2**40 + 2, None, *near_hub_coords, 1, 30, 2000),
        (2**40 + 3, "Date line", Decimal(0), Decimal(180), 3, 10, 200),
    ]
