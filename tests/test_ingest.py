"""Tests for the ingestion loaders. All files and messages, including the corrupted ones, are synthetic."""

import math

import pytest

from airlag import portable_sql
from airlag.plans.ingest.airports import accepted_airports, load_airports
from airlag.plans.ingest.daily import export_monthly_totals
from airlag.plans.ingest.history import coerce_history, load_history
from airlag.plans.ingest.landing import landing_table
from airlag.plans.ingest.messages import parse_messages, recover_malformed_fields
from airlag.plans.ingest.uploads import load_uploads
from airlag.plans.medallion.bootstrap import StageFailedError, build_platform
from airlag.plans.models.alerting import read_history
from airlag.schema import TRAINING_COLUMNS
from airlag.sources.csv_files import read_csv
from airlag.sources.datasets import read_path, read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import MESSAGE_SCHEMA, EdgeCaseTables, at, make_df, write_tables

HISTORY_CSV = """\
arr_del15,year,month,carrier,airport,airport_name,arr_flights,nas_ct
5,2020,1, AA ,HUB,"Hub, ""Old""
Field",92.00,inf
-1,2021.9,300,AA,HUB,,1e12,nan
1,2020,2,AA,HUB,,-inf,1
7,2020,3,AA
"""
AIRPORT_HEADER = (
    "airport_code,airport_full_name,city,state,country_code,latitude,longitude\n"
)


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "history.csv").write_text(HISTORY_CSV)
    (tmp_path / "airports").mkdir()
    (tmp_path / "airports/good.csv").write_text(
        f"{AIRPORT_HEADER}HUB,Hub,Town,,XA, 1.5 ,-2e1\nAAA,A,Bay,S,XA,0,0\n"
    )
    (tmp_path / "airports/bad.csv").write_text(
        f"{AIRPORT_HEADER}BBB,B,Cove,S,XA,1,1\nCCC,C,Dale,S,XA,1,north\n"
    )
    return tmp_path


def messages(spark, *payloads):
    return make_df(
        spark,
        [(0, offset, at(), payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def test_load_history_coerces_types_counts_rows_and_is_idempotent(spark, raw):
    result = load_history(spark, f"{raw}/history.csv", f"{raw}/landing")
    assert (result.processed, result.loaded, result.skipped) == (4, 3, 1)
    assert (result.before["rows"], result.after) == (
        0,
        {"rows": 3, "min_year": 2020, "max_year": 2021},
    )
    landing_df = landing_table(spark, f"{raw}/landing").read()
    assert_same_rows(
        landing_df.select("id", "airport_name", "arr_flights", "arr_del15", "nas_ct"),
        [
            ("202001AAHUB", 'Hub, "Old"\nField', 92, 5, math.inf),
            ("2021255AAHUB", "", 4_294_967_295, 0, 0.0),
            ("202003AA", "", 0, 7, 0.0),
        ],
    )
    assert (
        load_history(spark, f"{raw}/history.csv", f"{raw}/landing").after["rows"] == 3
    )
    assert (
        load_history(
            spark, f"{raw}/history.csv", f"{raw}/landing", delivery="resent"
        ).after["rows"]
        == 6
    )


def test_new_file_in_ingested_folder_loads_once_with_higher_row_id(spark, tmp_path):
    (source := tmp_path / "inbox").mkdir()
    loaded = []
    for month in (1, 2):
        (source / f"{month}.csv").write_text(
            f"{','.join(TRAINING_COLUMNS)}\n2020,{month},AA,HUB,10,1\n"
        )
        loaded += [
            load_history(spark, path, f"{tmp_path}/landing").loaded
            for path in (str(source), f"file:{source}/")
        ]
    assert loaded == [1, 0, 1, 0]
    january, february = (
        landing_table(spark, f"{tmp_path}/landing").read().orderBy("month").collect()
    )
    assert january.row_id < february.row_id


def test_load_airports_rejects_entire_file_with_invalid_row(spark, raw):
    for _ in range(2):
        result = load_airports(spark, f"{raw}/airports", f"{raw}/table")
    assert [airport["airport_code"] for airport in result.first_airports] == [
        "AAA",
        "HUB",
    ]
    assert (
        result.rows,
        result.refused_files,
        result.first_refusals[0]["bad_value"],
    ) == (2, 1, "north")
    assert result.first_refusals[0]["source_file"].endswith("bad.csv")
    assert_same_rows(
        read_path(spark, f"{raw}/table").select("state", "longitude"),
        [("", -20.0), ("S", 0.0)],
    )


def test_failed_build_reports_stage_and_can_be_resumed(spark, raw):
    with pytest.raises(StageFailedError, match="load airports"):
        build_platform(spark, f"{raw}/history.csv", f"{raw}/nowhere", f"{raw}/platform")
    assert not (raw / "platform/bronze").exists()
    summary_df = build_platform(
        spark, f"{raw}/history.csv", f"{raw}/airports", f"{raw}/platform"
    )
    expected = {
        "landing": 3,
        "bronze": 3,
        "airports": 2,
        "silver": 1,
        "gold_bi": 1,
        "gold_ml": 1,
        "feature_store": 1,
    }
    assert dict(summary_df.select("table_name", "row_count").collect()) == expected


def test_invalid_payloads_are_tagged_with_rejection_reason(spark):
    payloads_by_reason = {
        "no_payload": [None],
        "bad_encoding": [b'{"a": "\xff"}', b'"\xed\xa0\x80"'],
        "bad_json": [
            b"",
            b"{} {}",
            b'{"a": 1,}',
            b"{'a': 1}",
            b'{"a": NaN}',
            b"-Infinity",
            b"[" * 100_000,
        ],
        "not_a_record": [b"null", b'"text"', b"42"],
        "empty_array": [b" [ ] "],
        "no_fields": [b'[{"{": "}"}]', b'["a:b", {"{": {"a": "b"}}, {"{": " : b"}]'],
        "infinite_number": [
            b'{"year": "-INF"}',
            b'{"arr_delay": 1e999}',
            b'{"month": -1%s}' % (b"0" * 5000),
        ],
        None: [b"{}", b'{"nas_ct": 1e999}', b'{"carrier": "\\ud800"}'],
    }
    cases = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    parsed = (
        parse_messages(messages(spark, *(payload for payload, _ in cases)))
        .orderBy("shard_offset")
        .collect()
    )
    assert [row.reason for row in parsed] == [reason for _, reason in cases]
    assert [row.payload for row in parsed] == [
        payload if reason else None for payload, reason in cases
    ]


def test_message_fields_are_coerced(spark):
    payload = b"""{"year": 1, "year": " 2024.9 ", "month": 7, "carrier": 12, "airport": " x", "id": null,
        "carrier_name": true, "airport_name": [1, "a"], "arr_flights": true, "arr_del15": -4, "nas_ct": "2.5"}"""
    row = parse_messages(messages(spark, payload)).first()
    assert (row.id, row.carrier_name, row.airport_name) == (
        "20240712 x",
        "true",
        '[1,"a"]',
    )
    assert (row.arr_flights, row.arr_del15, row.nas_ct, row.weather_ct) == (
        0,
        0,
        2.5,
        0.0,
    )


def test_nested_numbers_preserve_original_formatting(spark):
    row = parse_messages(
        messages(spark, b'{"carrier_name": [1.50, 1e2, {"a": [1e999, null]}]}')
    ).first()
    assert row.carrier_name == '[1.50,1e2,{"a":[1e999,null]}]'


def test_malformed_array_recovery_splits_on_first_colon_and_keeps_last_value(spark):
    payload = rb' [{"{": "\"year\" : 1"}, 5, {" } ": " \"\"at\" : \" 06:00 \""}, {"{": "year:2"}, {"{": "x:"}]'
    assert_same_rows(
        recover_malformed_fields(messages(spark, payload, b'{"a": "b:c"}')).select(
            "field_name", "field_value"
        ),
        [("year", "2"), ("at", "06:00"), ("x", "")],
    )


def test_rejected_uploads_are_listed_with_missing_columns(spark, tmp_path):
    lines = [
        (1, 1, "ARR_DEL15,origin_airport,year,month,carrier,arr_flights"),
        (1, 2, '3,"H,B",2020,1.5, AA,0.5'),
        (2, 1, "month,carrier,arr_flights,arr_del15"),
        (2, 2, "1,AA,2,3"),
    ]
    make_df(
        spark, lines, "upload_id bigint, line_no int, line_text string"
    ).write.parquet(f"{tmp_path}/lines")
    typed_df = load_uploads(spark, f"{tmp_path}/lines", f"{tmp_path}/typed")
    assert_same_rows(typed_df, [(1, 2, 2020, None, " AA", "H,B", 0.5, 3.0, 3.0)])
    assert_same_rows(
        read_path(spark, f"{tmp_path}/typed/refused"), [(2, ["airport", "year"])]
    )


def test_monthly_totals_are_exported_as_training_csv(spark, sample_dir, tmp_path):
    monthly_df = export_monthly_totals(
        spark, f"{sample_dir}/daily_flights.parquet", f"{tmp_path}/monthly"
    )
    exported_df = read_csv(spark, f"{tmp_path}/monthly", TRAINING_COLUMNS).drop(
        "source_file"
    )
    assert (exported_df.columns, exported_df.count()) == (
        TRAINING_COLUMNS,
        monthly_df.count(),
    )


def test_string_coercion_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_dir = write_tables(tmp_path, sample_dir, EdgeCaseTables(seed=4))
    results = {
        "coerced_history": coerce_history(
            read_table(spark, edge_case_dir, "history_csv")
        ),
        "accepted_airports": accepted_airports(
            read_table(spark, edge_case_dir, "airports_csv")
        ),
        "alert_history": read_history(
            spark, f"{edge_case_dir}/history_csv.parquet", 2003, 2025
        ),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, portable_sql.load(name), edge_case_dir)
