"""Small test tables. All codes, names and corrupted values are synthetic."""

import json
import math
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airlag.schema import (
    CAUSE_COUNTS,
    MEASURES,
    MODEL_FEATURES,
    NUMERIC_FIELDS,
    REPORT_TYPES,
    TOP_FEATURES,
)

FLIGHT_TYPES = {
    "row_id": "bigint",
    "id": "string",
    **REPORT_TYPES,
    "ingestion_timestamp": "timestamp",
}
MESSAGE_SCHEMA = "shard int, shard_offset bigint, sent_at timestamp, payload binary"
REQUEST_SCHEMA = "request_id string, carrier string, airport string, year int, month int, requested_at timestamp"

# The last two sort differently by code point and by UTF-16 code unit.
CARRIERS = ["Q7X"] * 5 + ["AA", "AA", "aa", " AA", "", "\uff21", "\U0001f600"]
AIRPORTS = ["HUB"] * 4 + ["AAA", "BBB", "CCC", "DDD", "hub", "HUB ", "", "Émi"]
NUMBER_CELLS = [
    *[
        "12",
        "40",
        "92.00",
        "7.9",
        ".5",
        "5.",
        "+3",
        "2e1",
        " 7 ",
        "\u00a08\u2003",
        "0",
        "-0",
        "-4",
    ]
    * 5,
    *[
        "",
        None,
        "NA",
        "nan",
        "1,204",
        "1d",
        "2f",
        "0x1p3",
        "1_0",
        "1.2.3",
        ".",
        "\u0663",
        "\x005",
        "1e12",
    ]
    * 2,
    *["inf", "-Infinity", "1e999"],
]


def at(minutes: float = 0) -> datetime:
    return datetime(2026, 1, 24, 23, tzinfo=UTC) + timedelta(minutes=minutes)


def make_df(spark: SparkSession, rows: Sequence, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(2)


def flights(spark: SparkSession, reports: Sequence[dict]) -> DataFrame:
    """Build a DataFrame of ingested reports, defaulting to valid values and increasing ingestion timestamps."""
    defaults = {
        "year": 2020,
        "month": 1,
        "carrier": "AA",
        "airport": "HUB",
        "arr_flights": 100,
        "arr_del15": 10,
    }
    rows = [
        {"row_id": n, "id": "", "ingestion_timestamp": at(n), **defaults, **row}
        for n, row in enumerate(reports)
    ]
    return make_df(
        spark,
        rows,
        ", ".join(f"{name} {dtype}" for name, dtype in FLIGHT_TYPES.items()),
    )


def generate_seasonal_reports(years: range, seed: int = 7) -> list[dict]:
    """Generate monthly reports for 36 routes, with noisy delay rates that depend on route and season."""
    rng = random.Random(seed)
    reports = []
    for carrier, airport in product(range(4), range(9)):
        base_rate = 0.10 + 0.02 * carrier + 0.018 * airport
        volume = rng.choice([30, 400])
        for year, month in product(years, range(1, 13)):
            rate = (
                base_rate
                + 0.05 * (month in (6, 7, 8))
                + rng.gauss(0, 0.3 / math.sqrt(volume))
            )
            counts = {"arr_flights": volume, "arr_del15": max(0, round(rate * volume))}
            reports.append(
                {
                    "year": year,
                    "month": month,
                    "carrier": f"C{carrier}",
                    "airport": f"A{airport}",
                    **counts,
                }
            )
    return reports


class EdgeCaseTables:
    """Generate rows from small pools of edge-case values, so nulls, ties, duplicates and hot keys are common."""

    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)

    def pick(self, *values):
        return self.chance.choice(values)

    def route_month(self) -> dict:
        return {
            "carrier": self.pick(*CARRIERS, None),
            "airport": self.pick(*AIRPORTS, None),
            "year": self.pick(
                2017, 2018, 2019, 2022, 2024, 2025, 2025, 2025, 2026, 2002, 0, None
            ),
            "month": self.pick(1, 2, 3, 7, 7, 11, 12, 12, 12, 0, 13, None),
        }

    def flights(self) -> list[dict]:
        return [
            {
                "row_id": row_id,
                "id": "",
                **self.route_month(),
                **{
                    name: self.pick("One", "Two", "", None)
                    for name in ("carrier_name", "airport_name")
                },
                **{name: self.pick(0, 0, 0, 1, 3, 50, None) for name in MEASURES},
                **{name: self.pick(0.0, 0.5, 7.25, None) for name in CAUSE_COUNTS},
                "arr_flights": self.pick(0, 5, 10, 37, 200, 4_294_967_295, None),
                "arr_del15": self.pick(0, 1, 2, 9, 40, None),
                "weather_ct": self.pick(1.5, 2.5, math.inf),
                "ingestion_timestamp": at(self.pick(0, 30, 90)),
            }
            for row_id in self.chance.sample(range(-500, 5000), 1500)
        ]

    def cells(self) -> dict:
        key = {
            name: None if value is None else str(value)
            for name, value in self.route_month().items()
        }
        names = {
            name: self.pick("\tOne\u00a0", 'A, "B"\nC', "", None)
            for name in ("carrier_name", "airport_name")
        }
        return {
            **{name: self.pick(*NUMBER_CELLS) for name in NUMERIC_FIELDS},
            **key,
            **names,
        }

    def history_csv(self) -> list[dict]:
        rows = [self.cells() for _ in range(300)]
        return [*rows, *rows[:30], {**rows[0], "year": "70000", "month": "300"}]

    def csv_uploads(self) -> list[dict]:
        headers = [
            "year,month,carrier,airport,arr_flights,arr_del15",
            '\ufeff"arr_del15",ARR_FLIGHTS,origin_airport,AIRPORT,CARRIER,month,year,year,nas_ct,"a,b"',
            "YEAR,year,MONTH,carrier,origin_airport,airport,arr_flights,ARR_DEL15,arr_delay,arr_delay",
            "year;month;carrier;airport;arr_flights;arr_del15",
            "Year, month,carrier,airport,arr_flights,",
            "",
            None,
        ]
        cells = [
            *(cell for cell in NUMBER_CELLS if cell is not None),
            '"1,5"',
            '"say ""hi"""',
            '""',
            "3000000000",
        ]
        lines = []
        for upload_id, header in enumerate(headers):
            texts = [
                header,
                *(
                    ",".join(self.chance.choices(cells, k=self.pick(0, 3, 8, 12)))
                    for _ in range(60)
                ),
            ]
            numbered = (
                (line_no, text)
                for line_no, text in enumerate(texts, 1)
                if text is not None
            )
            lines += [
                {
                    "upload_id": upload_id,
                    "file_name": "a",
                    "line_no": n,
                    "line_text": text,
                }
                for n, text in numbered
            ]
        return lines

    def payload(self) -> bytes | None:
        record = {
            **self.cells(),
            **self.route_month(),
            "id": self.pick("given", "", 17, None),
        }
        record["arr_delay"] = self.pick(15, 2.75, -3, 10**12, True, [1], {"a": 1})
        lines = (
            f" {json.dumps(name)} : {json.dumps(value)}"
            for name, value in record.items()
        )
        fragments = [{self.pick("{", " } "): line} for line in lines]
        encoded = json.dumps(record).encode()
        mangled = json.dumps(
            [
                *fragments,
                "a:b",
                3,
                {"{": {"a": "b"}},
                {"x": "a:b"},
                {"{": ":b"},
                fragments[0],
            ]
        ).encode()
        invalid = [
            None,
            b"",
            b"\xff{}",
            b"[]",
            b"{}",
            b'[{"{": "}"}]',
            b"42",
            b"null",
            encoded[:-9],
            encoded + b" x",
        ]
        return self.pick(
            *[encoded] * 20, encoded[:-1] + b', "month": 5}', *[mangled] * 8, *invalid
        )

    def delay_messages(self) -> list[dict]:
        timestamps = [at(1.3 * step) for step in range(70)]
        rows = [
            {
                "shard": shard,
                "shard_offset": offset,
                "payload": self.payload(),
                "sent_at": self.pick(*timestamps),
            }
            for shard, offset in product(
                range(3), [*range(120), 32_767, 32_768, 32_769, 2**40]
            )
        ]
        return rows + self.chance.choices(rows[:20], k=150)

    def airports_csv(self) -> list[dict]:
        parseable = ["1.5", " -2 ", "+3e1", "\u00a0200"]
        invalid_by_file = {1: None, 2: "1e999", 3: "4d"}
        return [
            {
                "airport_code": self.pick(*AIRPORTS[:7], None),
                "city": self.pick("Town", "", None),
                "state": self.pick("Unknown", "unknown", "", None, *"ABCDEFGHIJK"),
                "latitude": self.pick(*parseable),
                "longitude": (
                    invalid_by_file[file]
                    if file in invalid_by_file and line == 4
                    else self.pick(*parseable)
                ),
                "source_file": f"airports_{file}.csv",
            }
            for file, line in product(range(8), range(12))
        ]

    def daily_flights(self) -> list[dict]:
        days = [
            date(2020, 1, 1),
            date(2020, 1, 31),
            date(2020, 2, 29),
            date(2021, 1, 31),
            None,
        ]
        return [
            {
                **self.route_month(),
                "flight_date": self.pick(*days),
                **{
                    name: self.pick(0, 4, None) for name in ("arr_flights", "arr_del15")
                },
            }
            for _ in range(400)
        ]

    def ml_predictions(self) -> list[dict]:
        boundary_values = [0.0, 0.1999, 0.2, 0.47, 0.4995, 0.5, 0.7, 0.8495, 1.0]
        return [
            {
                "carrier": self.pick(*CARRIERS),
                "origin_airport": self.pick(*AIRPORTS),
                "year": self.pick(2019, 2025, 2026, 2026, 2030),
                "month": self.pick(1, 7, 12),
                **{
                    name: self.pick(*boundary_values)
                    for name in ("predicted_delay_rate", "risk_score", "confidence")
                },
                **{
                    name: self.pick(0.1, 0.9)
                    for name in ("prediction_lower", "prediction_upper")
                },
                "risk_category": self.pick(
                    "low", "medium", "high", "critical", "HIGH", "", "all"
                ),
                "arr_flights": self.pick(0, 80),
                **{name: self.pick("pair_lag1", "month", "") for name in TOP_FEATURES},
                **{f"{name}_importance": self.chance.random() for name in TOP_FEATURES},
                **{
                    name: self.pick("v1", "v2")
                    for name in ("model_version", "model_type")
                },
                **{
                    name: at(self.pick(0, 5))
                    for name in ("prediction_date", "created_at")
                },
            }
            for _ in range(1200)
        ]

    def model_scores(self) -> list[dict]:
        def sample_probability() -> float | None:
            threshold = self.chance.randrange(101) / 100
            return self.pick(
                threshold,
                threshold,
                math.nextafter(threshold, 1),
                self.chance.random(),
                math.nan,
                -0.1,
                None,
            )

        run_ids = ["1_2_big"] * 3 + ["1_3_two_words", "plain", "3_4_"]
        splits = ["train", "val", "val", "test"]
        labels = [0, 0, 1, 1, 2, None]
        rows = [
            (
                self.pick(*run_ids),
                self.pick(*splits),
                self.pick(*labels),
                sample_probability(),
            )
            for _ in range(3000)
        ]
        rows += [
            ("one_class", "val", 1, 0.005),
            ("one_class", "val", 1, 0.005),
            ("unusable", "test", None, 0.5),
        ]
        return [
            dict(zip(("run_id", "split", "label", "probability"), row)) for row in rows
        ]

    def prediction_requests(self) -> list[dict]:
        batches = (
            ["large"] * 101
            + ["full"] * 100
            + [None] * 120
            + [f"b{n % 40}" for n in range(80)]
        )
        return [
            {
                "request_id": f"r{n}",
                "batch_id": batch,
                "item_index": n % 7,
                **self.route_month(),
                "requested_at": at(n),
            }
            for n, batch in enumerate(batches)
        ]

    def prediction_log(self) -> list[dict]:
        return [
            {
                "request_id": f"t{n}",
                **self.route_month(),
                "year": self.pick(2026, 2026, 2026, None),
                "prediction": self.pick(0.75, None),
                "risk_category": self.pick("critical", "critical", "Critical", None),
                "logged_at": self.pick(at(0), at(0), at(120), None),
                "features_used": self.pick(
                    {name: self.pick(1.5, 2.0, None) for name in MODEL_FEATURES}, None
                ),
            }
            for n in range(400)
        ]

    def alerts(self) -> list[dict]:
        return [
            {
                "id": f"t{n}",
                "alert_type": self.pick("route", "system"),
                "severity": self.pick("low", "high", "HIGH"),
                "status": self.pick(
                    "active", "active", "acknowledged", "resolved", "muted"
                ),
                "title": "",
                "message": "",
                **self.route_month(),
                "created_at": at(self.pick(0, 0, 120)),
                "acknowledged_at": self.pick(at(50), None),
            }
            for n in range(300)
        ]

    def api_calls(self) -> list[dict]:
        rows = [
            {
                "call_id": call_id,
                "call_type": self.pick(
                    "get_prediction",
                    "delete_prediction",
                    "acknowledge_alert",
                    "resolve_alert",
                ),
                "target_id": self.pick(
                    "t1",
                    f"t{self.chance.randrange(40)}",
                    f"t{self.chance.randrange(500)}",
                    None,
                ),
                "called_at": at(self.pick(-10, 20, 20, 70)),
            }
            for call_id in range(600)
        ]
        return rows + rows[:100]


TABLES = [
    "flights",
    "history_csv",
    "csv_uploads",
    "delay_messages",
    "airports_csv",
    "daily_flights",
    "ml_predictions",
    "model_scores",
    "prediction_requests",
    "prediction_log",
    "alerts",
    "api_calls",
]


def write_tables(
    folder: Path, reference_dir: str, generator: EdgeCaseTables | None
) -> str:
    """Write every table using its schema from `reference_dir`. The tables are empty if `generator` is None."""
    for name in TABLES:
        rows = getattr(generator, name)() if generator else []
        schema = pq.ParquetDataset(f"{reference_dir}/{name}.parquet").schema
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
