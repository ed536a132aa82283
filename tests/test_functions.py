import math
import random
import sys

import pytest
from pyspark.sql import functions as F

from airlag.functions.arithmetic import reconcile_rounded_parts
from airlag.functions.calendar import calendar_features, month_name
from airlag.functions.coercion import (
    WHITE_SPACE,
    exact_int,
    parse_number,
    clamp_to_bigint,
)
from airlag.functions.csv_records import split_csv_record, unquote_csv_cell
from airlag.functions.model_inputs import code_id, sample_weight
from airlag.functions.risk import alert_level, percent_risk_score, risk_category
from airlag.schema import SchemaError, check_target_leakage, require_columns
from tests.conftest import configured
from tests.made_up import make_df

VALUE_COLUMN = "value"


def evaluate(spark, column_fn, values, data_type):
    df = make_df(spark, [(value,) for value in values], f"{VALUE_COLUMN} {data_type}")
    return [row[0] for row in df.select(column_fn(F.col(VALUE_COLUMN))).collect()]


def test_whitespace_matches_python_except_separator_controls():
    python_whitespace = {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_decimals_and_infinity(spark, ansi):
    numbers = {
        "92.00": 92,
        "\xa0-.5\t": -0.5,
        "5.": 5,
        "+2E1": 20,
        "1e999": math.inf,
        "-INFINITY": -math.inf,
    }
    invalid = [
        None,
        "",
        ".",
        "1.2.3",
        "nan",
        "1,204",
        "1d",
        "2f",
        "0x1p3",
        "1_0",
        "1 2",
        "\x005",
        "\u0663",
        "infinit",
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_number, numbers, "string") == list(
            numbers.values()
        )
        assert evaluate(spark, parse_number, invalid, "string") == [None] * len(invalid)
        assert evaluate(
            spark, exact_int, [3.0, -3.0, 3.5, 2.0**31, math.inf], "double"
        ) == [3, -3, None, None, None]


def test_clamp_to_bigint_truncates_and_clamps(spark):
    assert evaluate(
        spark,
        lambda value: clamp_to_bigint(value, 255),
        [7.9, -1.0, 1e30, None],
        "double",
    ) == [7, 0, 255, 0]


def test_csv_parsing_preserves_quoted_commas_and_empty_cells(spark):
    def parse_cells(line):
        return F.transform(split_csv_record(line), unquote_csv_cell)

    actual = evaluate(
        spark, parse_cells, ['a,"b,""c""", d,,""', ",x,", f'"{"y" * 50_000}"'], "string"
    )
    assert actual == [["a", 'b,"c"', " d", "", ""], ["", "x", ""], ["y" * 50_000]]


def test_reconciled_parts_sum_to_total_and_adjust_leftmost_first(spark):
    rng = random.Random(3)
    cases = [
        [10, 1, 5, 6],
        [10, 2, 3, 4],
        [0, 1, 1, 1],
        *([rng.randrange(9) for _ in range(4)] for _ in range(200)),
    ]
    actual = evaluate(
        spark,
        lambda v: F.array(*reconcile_rounded_parts(v[0], [v[1], v[2], v[3]])),
        cases,
        "array<int>",
    )
    assert actual[:3] == [[0, 4, 6], [3, 3, 4], [0, 0, 0]]
    assert all(
        sum(parts) == case[0] and min(parts) >= 0 for parts, case in zip(actual, cases)
    )


def test_calendar_features_and_month_names(spark):
    july, december = evaluate(
        spark,
        lambda month: F.struct(*calendar_features(month).values()),
        [7, 12],
        "int",
    )
    assert tuple(july) == (-0.5, -0.866025, 1, 0, 0)
    assert tuple(december) == (0.0, 1.0, 0, 1, 1)
    assert evaluate(spark, month_name, [0, 1, 12, 13], "int") == [
        "0",
        "Jan",
        "Dec",
        "13",
    ]


def test_value_at_threshold_maps_to_higher_level(spark):
    assert evaluate(spark, risk_category, [0.2999, 0.3, 0.5, 0.7], "double") == [
        "low",
        "medium",
        "high",
        "critical",
    ]
    levels = evaluate(
        spark,
        lambda p: alert_level(percent_risk_score(p)),
        [0.4994, 0.4996, 0.7, 0.85],
        "double",
    )
    assert levels == ["low", "medium", "high", "critical"]


def test_code_ids_are_stable(spark):
    assert evaluate(spark, code_id, ["AA"], "string") == [75295]


@pytest.mark.parametrize(
    "weighting, weight", [("none", 1), ("flights", 9), ("sqrt_flights", 3)]
)
def test_sample_weights_are_at_least_one(spark, weighting, weight):
    assert evaluate(
        spark, lambda flights: sample_weight(flights, weighting), [9, 0, None], "bigint"
    ) == [weight, 1, 1]


def test_schema_errors_list_columns_in_sorted_order():
    with pytest.raises(
        SchemaError, match="upload lacks required columns: airport, year"
    ):
        require_columns(["month"], ["year", "month", "airport"], "upload")
    with pytest.raises(SchemaError, match="arr_del15, nas_ct"):
        check_target_leakage(["nas_ct", "arr_flights", "arr_del15"])
