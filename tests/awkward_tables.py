"""Edge-case data generators for the lake's seven tables.

Values are sampled from small domains so that ties, duplicates and boundary cases are common. All data is synthetic,
including the corrupted text. A third of the rows share one hot key.
"""

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from aerostrata.schema import DELAY_CAUSES, FLIGHT_FIELDS, FLIGHT_KEY, NUMERIC_FIELDS
from tests.support import make_arrow_table, raw_flight, silver_flight

NAN, INF = float("nan"), float("inf")
START = datetime(2023, 6, 30, 20, tzinfo=UTC)

AIRLINES = [
    "Alder Air",
    "ALDER AIR",
    "Alder Air ",
    'Aéro, "Sud"',
    'Aéro, "Sud"',
    "Ａir",
    "\U0001d400ir",
]
AIRPORTS = ["AAA", "AAA", "AAA", "BBB", "BBB", "CCC", "DDD", "EEE", "aaa", "NA"]
WORKFLOWS = ["main", "main", "Main", "side"]
STATUSES = ["RUNNING", "SUCCEEDED", "FAILED", "failed"]
FLIGHT_DAYS = [
    date(2022, 1, 31),
    *(date(2022, 12, day) for day in (4, 25, 31)),
    date(2023, 1, 1),
    date(2023, 1, 2),
]

NUMERIC_STRINGS = [
    "0",
    "1",
    "12",
    "012",
    "12.0",
    " 12 ",
    "1.2e+01",
    "+7",
    "-3.5",
    ".5",
    "5.",
    "-0",
    "45",
    "1E2",
]
INVALID_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    *"NA NaN Infinity -inf 1,204 12f 1d 0x1p3 1e50".split(),
    "\t12",
    "1 2",
    "e",
]
BAD_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-1-1",
    "01/02/2023",
    " 2023-01-01",
    "2023-01-01 00:00:00",
    "0000-01-01",
]
REMARKS = [
    None,
    None,
    "",
    " padded ",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "#hash",
    "é" * 3,
    'long, "x" ' * 2000,
]
ERRORS = [
    None,
    "",
    "plain text",
    '{"Error": "Cut.Off", "Cause": "role',
    '{"Error": "Trailing"} and more',
    '{"Error": "Trailing"}]',
    '{"Error": "Trailing"}, "more": 1',
    '{"Error": "Twice"}{"Error": "Twice"}',
    "{'Error': 'Single.Quotes'}",
    '[{"Error": "In.Array"}]',
    '{"Error": 7, "Cause": {"JobName": "not_text"}}',
    '{"error": "Lower.Case", "Cause": "{\\"JobName\\": 5}"}',
    ' {"Cause": "{\\"JobName\\": \\"cut_off\\"", "Error": ""} ',
    json.dumps(
        {
            "Error": "Task.Failed",
            "Cause": json.dumps({"JobName": "bronze_to_silver", "Attempt": 2}),
        }
    ),
    json.dumps({"Error": None, "Cause": json.dumps({"JobName": "silver_to_gold"})}),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    for make_rows in (
        bronze_flights,
        silver_flights,
        csv_drops,
        upload_events,
        run_audit,
        job_attempts,
        lake_objects,
    ):
        rng = Random(seed)
        rows = make_rows(rng)
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(make_rows.__name__, rows),
            output_dir / f"{make_rows.__name__}.parquet",
        )


def _random_raw_record(rng: Random) -> dict:
    record = {
        name: rng.choice(NUMERIC_STRINGS * 2 + INVALID_NUMERIC_STRINGS)
        for name in NUMERIC_FIELDS
    }
    if rng.random() < 0.5:
        record = dict.fromkeys(NUMERIC_FIELDS, "12") | {
            "arr_delay": rng.choice(["12", "13", None])
        }
    key = {
        "fl_date": rng.choice(
            [day.isoformat() for day in FLIGHT_DAYS[3:]] * 12
            + ["2023-05-01"] * 8
            + BAD_DATES
        ),
        "airline": rng.choice(AIRLINES * 3 + [None, "", " "]),
        "fl_number": rng.choice(
            ["1", "01", "1.0", "2", " 2 "] * 6 + INVALID_NUMERIC_STRINGS[:5]
        ),
        "origin": rng.choice(AIRPORTS[:5] * 4 + [None, ""]),
        "dest": rng.choice(AIRPORTS[:6] * 4 + [None, ""]),
    }
    if rng.random() < 1 / 3:
        key = {name: raw_flight()[name] for name in FLIGHT_KEY}
    other_fields = {
        "airline_code": rng.choice(["A1", "A1", "a1", "B2", "", None]),
        "origin_city": "Alder Falls, ZZ",
        "cancelled": rng.choice(["0", "1", "1.0", "false", None]),
        "distance": rng.choice(["100", "0", "NA", None]) if key["airline"] else "-1",
        "remarks": rng.choices(REMARKS, weights=[20] * (len(REMARKS) - 1) + [1])[0],
    }
    return record | key | other_fields


def bronze_flights(rng: Random) -> list[dict]:
    ingest_dates = [
        date(2022, 12, 30),
        date(2023, 1, 8),
        date(2023, 1, 9),
        date(2023, 5, 2),
        date(2023, 5, 9),
    ]
    rows = [
        _random_raw_record(rng) | {"ingest_date": rng.choice(ingest_dates)}
        for _ in range(1500)
    ]
    # Add a negative distance that is corrected months later, and a value with embedded line breaks.
    rows.append(raw_flight(fl_number="9", distance="-5", ingest_date=ingest_dates[1]))
    rows.append(
        raw_flight(
            fl_number="9",
            remarks="one\ntwo\r\nthree\rfour",
            ingest_date=ingest_dates[3],
        )
    )
    row_ids = rng.sample(range(10 * len(rows)), len(rows))
    return [
        row | {"row_id": row_id, "upload_id": rng.randrange(40)}
        for row, row_id in zip(rows, row_ids)
    ]


def silver_flights(rng: Random) -> list[dict]:
    missing_values = [None, NAN, INF, -INF]
    hhmm_times = [
        hour * 100 + minute for hour in range(24) for minute in (0, 15, 29, 30, 31, 45)
    ]
    flights = {}
    for _ in range(2500):
        dep_index = rng.randrange(len(hhmm_times))
        flight = silver_flight(
            fl_date=rng.choice(FLIGHT_DAYS),
            airline=rng.choice(AIRLINES + AIRLINES[:1] * 3),
            airline_code=rng.choice(["A1", "A1", "a1", "B2", "", None]),
            fl_number=rng.randint(1, 4),
            origin=rng.choice(AIRPORTS),
            dest=rng.choice(AIRPORTS),
            crs_dep_time=rng.choice(
                [hhmm_times[dep_index]] * 60 + [2400, 1275, 900.5, -5, *missing_values]
            ),
            crs_arr_time=rng.choice(
                [hhmm_times[(dep_index + rng.randrange(12)) % len(hhmm_times)]] * 30
                + [2400, None]
            ),
            cancelled=rng.choice([0] * 20 + [1, 1, 2, INF]),
            diverted=rng.choice([0] * 20 + [1]),
            distance=rng.choice([-1, 100, 499.5, 500, 1499, 1500, *missing_values]),
            **{
                name: rng.choice(
                    [-90, -15, 0, 0, 1, 14, 14.5, 15, 16, 30, 45, 200] * 2
                    + missing_values
                )
                for name in (
                    "dep_delay",
                    "arr_delay",
                    "elapsed_time",
                    "crs_elapsed_time",
                )
            },
            **{
                name: rng.choice([-1, 0, 0, 1, 15, 15] * 3 + missing_values)
                for name in ("taxi_out", "taxi_in", "air_time", *DELAY_CAUSES)
            },
        )
        flights[tuple(flight[name] for name in FLIGHT_KEY)] = flight
    non_reporting_flights = [
        silver_flight(airline="Quiet", fl_number=number, origin="ZZZ")
        for number in range(12)
    ]
    return [*flights.values(), *non_reporting_flights]


def _random_csv_body(rng: Random) -> str:
    columns = list(FLIGHT_FIELDS)
    if rng.random() < 0.3:
        rng.shuffle(columns)
    if rng.random() < 0.3:
        columns.remove(rng.choice(columns))
    if rng.random() < 0.3:
        columns.insert(
            rng.randrange(len(columns)), rng.choice(["gate", "gate, old", "origin", ""])
        )
    records = [
        _random_raw_record(rng) | {"gate": "B7"}
        for _ in range(rng.choice([0, 1, 1, 3, 12]))
    ]
    if records and rng.random() < 0.2:
        rng.choice(records)["distance"] = "-7"
    lines = [[rng.choice([name, name.upper(), f" {name} "]) for name in columns]]
    for record in records:
        fields = [record.get(name) for name in columns]
        lines.append(
            rng.choice(
                [fields] * 12 + [fields[:9], [*fields, "surplus"], [], [" "], columns]
            )
        )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    ).writerows(lines)
    return rng.choice(["", "﻿"]) + rng.choice(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )


def csv_drops(rng: Random) -> list[dict]:
    prefixes = [
        "year=2023/month=06/day=30",
        "year=2023/month=7/day=1",
        "year=2023/month=02/day=30",
        "manual",
    ]
    bodies = [
        "",
        "﻿",
        "\n",
        "\r\nonly,a,record\n",
        *(_random_csv_body(rng) for _ in range(120)),
    ]
    return [
        {
            "upload_id": upload_id,
            "object_key": f"bronze/flights/{rng.choice(prefixes)}/legs {upload_id}.csv",
            "uploaded_at": START + timedelta(hours=rng.randrange(8)),
            "body": body,
        }
        for upload_id, body in enumerate(bodies, start=30)
    ]


def _random_timestamp(rng: Random, steps: int = 100) -> datetime:
    """Return a random timestamp on a five-minute grid, occasionally offset by one microsecond."""
    return START + timedelta(
        minutes=5 * rng.randrange(steps), microseconds=rng.choice([0, 0, 0, 1])
    )


def upload_events(rng: Random) -> list[dict]:
    object_keys = ["bronze/a.csv"] * 8 + [
        "bronze/a.CSV",
        "bronze/a.csv.tmp",
        "exports/a.csv",
        "bronze/",
        None,
    ]
    events = []
    for event_id in range(260):
        detail = {
            "object_key": rng.choice(object_keys),
            "size_bytes": rng.choice([1, 50, 50, 700, 0, None]),
        }
        events.append(
            {
                "event_id": event_id,
                "event_time": _random_timestamp(rng, 120),
                "workflow_name": rng.choice([*WORKFLOWS, "idle"]),
                "upload_id": rng.choice([None, rng.randrange(200), rng.randrange(200)]),
                "detail": rng.choice([detail] * 15 + [None]),
            }
        )
    return events + rng.choices(events, k=60)


def run_audit(rng: Random) -> list[dict]:
    def format_noisy_timestamp(timestamp: datetime) -> str:
        formatted = timestamp.isoformat().replace("+00:00", "Z")
        malformed = [
            formatted[:-1],
            f"{formatted}\n",
            "2023-06-31T10:00:00Z",
            "2023-06-30T10:00:00.1234567Z",
        ]
        return rng.choice([formatted] * 50 + malformed)

    entries = []
    for run in [*range(200), *[0] * 80]:
        start = _random_timestamp(rng)
        for status in rng.choices(STATUSES, [5, 5, 5, 1], k=rng.randint(1, 3)):
            end = start + timedelta(minutes=rng.choice([-5, 0, 5, 10, 30, 60, 65, 200]))
            entries.append(
                {
                    "event_time": start if status == "RUNNING" else end,
                    "workflow_name": WORKFLOWS[run % len(WORKFLOWS)],
                    "run_id": f"run-{run // 2}",
                    "status": status,
                    "start_time": format_noisy_timestamp(start),
                    "end_time": rng.choice([format_noisy_timestamp(end)] * 9 + [None]),
                    "input_path": "bronze",
                    "output_path": rng.choice(["gold", "gold", "gold/"]),
                    "error_message": rng.choice(ERRORS),
                }
            )
    failure_fields = {"status": "FAILED", "workflow_name": "side"}
    entries += [
        entries[0] | failure_fields | {"run_id": f"error-{n}", "error_message": error}
        for n, error in enumerate(ERRORS)
    ]
    rng.shuffle(entries)
    entries_with_ids = [
        entry | {"entry_id": entry_id} for entry_id, entry in enumerate(entries)
    ]
    return entries_with_ids + rng.choices(entries_with_ids, k=60)


def job_attempts(rng: Random) -> list[dict]:
    attempts = []
    for attempt_id in range(600):
        start = _random_timestamp(rng)
        attempts.append(
            {
                "attempt_id": attempt_id,
                "workflow_name": rng.choice(WORKFLOWS),
                "run_id": rng.choice([f"run-{rng.randrange(100)}"] * 9 + [None]),
                "job_name": rng.choice(
                    ["bronze_to_silver", "silver_to_gold"] * 100 + ["by_hand"]
                ),
                "attempt_no": rng.choice([1, 1, 2]),
                "job_state": rng.choice(
                    ["SUCCEEDED"] * 5 + ["FAILED", "TIMEOUT", "STOPPED", "RUNNING"]
                ),
                "started_at": start,
                "ended_at": rng.choice(
                    [None, start, start + timedelta(seconds=rng.uniform(-60, 600))]
                ),
                "script_bytes": rng.choice([0, 900, 900, None]),
                "metrics": rng.choice(
                    [None, *({"rows_written": row_count} for row_count in (0, 5, None))]
                ),
            }
        )
    return attempts


def lake_objects(rng: Random) -> list[dict]:
    prefixes = ["silver/flights"] * 8 + [
        "silver/flights/_temporary/0",
        "Silver/flights",
        "gold/flights",
    ]
    name_templates = ["part-{}.parquet"] * 8 + [
        ".{}.parquet",
        "_{}.parquet",
        "{}.parquet.crc",
        "{}/x.parquet",
        "{}.parquet\n",
    ]
    objects = []
    for index in range(400):
        workflow = rng.choice([*WORKFLOWS, "hollow"])
        partition = f"year=2023/month={rng.choice(['7', '07', '13', '00007'])}/day={rng.choice(['1', '01', '2'])}"
        prefix = rng.choice(prefixes)
        name = rng.choice(name_templates).format(index)
        objects.append(
            {
                "object_path": f"lake://{workflow}/{prefix}/{partition}/{name}",
                "workflow_name": workflow,
                "size_bytes": (
                    0
                    if workflow == "hollow"
                    else rng.choice([0, 38_000, 2**20 - 1, 2**20, 2**27])
                ),
                "modified_at": START,
            }
        )
    return objects
