import gzip
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airlag.schema import SchemaError
from airlag.sources import files
from airlag.sources.csv_files import read_csv, write_csv
from airlag.sources.message_log import from_kafka_records, kafka_options
from airlag.sources.tables import (
    BUCKETS_SETTING,
    AppendTable,
    VersionedTable,
    filter_new_rows,
)
from airlag.sources.workspace import get_shared_folder
from tests.comparison import assert_same_rows
from tests.conftest import configured
from tests.made_up import at, make_df

SCHEMA = "key string, version int, year int"
STORED_ROWS = [("a", 1, 2020), ("b", 5, 2020), ("c", 1, 2021), ("d", 1, None)]


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by="year")
    table.replace(make_df(spark, STORED_ROWS, SCHEMA))
    return table


def inject_task_failure(df):
    return df.withColumn("version", F.raise_error("the task fails").cast("int"))


def test_upsert_rewrites_only_affected_partitions(spark, table):
    previous_df = table.read()
    table.upsert(
        make_df(spark, [("a", 2, 2020), ("b", 4, 2020), ("e", 1, None)], SCHEMA),
        ["key"],
        ["version"],
    )
    assert_same_rows(table.read(), [("a", 2, 2020), *STORED_ROWS[1:], ("e", 1, None)])
    assert_same_rows(previous_df, STORED_ROWS)
    assert [
        "year=2021" in path
        for path in set(previous_df.inputFiles()) & set(table.read().inputFiles())
    ] == [True]
    assert len(table.obsolete_folders()) == 2


def test_single_key_upsert_rewrites_one_bucket(spark, tmp_path):
    rows = [(f"k{i}", 1, 2020 + i % 2) for i in range(100)] + [(None, 1, 2020)]
    table = VersionedTable(spark, str(tmp_path), partition_by="year", bucket_by=["key"])
    with configured(spark, {BUCKETS_SETTING: "4"}):
        old_files = set(table.replace(make_df(spark, rows, SCHEMA)).inputFiles())
    table.upsert(make_df(spark, [(None, 2, 2020)], SCHEMA), ["key"], ["version"])
    assert (
        len(old_files),
        len(old_files - set(table.read().inputFiles())),
        len(table.obsolete_folders()),
    ) == (8, 1, 1)
    with pytest.raises(Exception, match="the task fails"):
        table.upsert(inject_task_failure(table.read()), ["key"], ["version"])
    assert_same_rows(table.read(), [*rows[:-1], (None, 2, 2020)])
    assert table.read_partitions([2021]).count() == 50


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="the task fails"):
        table.replace(inject_task_failure(table.read()))
    assert_same_rows(table.read(), STORED_ROWS)
    assert table.version() == 1


def test_partitions_and_tables_can_be_truncated(table):
    table.replace_partitions(table.read().limit(0), [2020, None])
    assert_same_rows(table.read(), [("c", 1, 2021)])
    empty_df = table.replace(table.read().limit(0))
    assert (empty_df.columns, empty_df.count(), table.version()) == (
        ["key", "version", "year"],
        0,
        3,
    )


def test_appending_only_new_rows_is_idempotent(spark, table):
    for _ in range(2):
        table.append(
            filter_new_rows(
                make_df(spark, [STORED_ROWS[0], ("e", 1, 2020)], SCHEMA),
                table,
                ["key"],
                "version",
            )
        )
    assert_same_rows(table.read(), [*STORED_ROWS, ("e", 1, 2020)])
    assert table.version() == 2


def test_failed_partition_write_is_not_committed(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by="year")
    df = make_df(spark, STORED_ROWS, SCHEMA).drop("year")
    with pytest.raises(Exception, match="the task fails"):
        table.add_partition(inject_task_failure(df), "2020")
    assert not table.has_partition("2020") and table.read().count() == 0
    table.add_partition(df, "2020")
    assert table.read().count() == len(STORED_ROWS)


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_json(spark, f"{tmp_path}/a.json", {"name": "Émi"})
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{tmp_path}/a.json", {})
    assert files.read_json(spark, f"{tmp_path}/a.json") == {"name": "Émi"}


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('É ,"\\#\t\r\n\0\ufeff', repeat=length)
    ]
    rows = [(None, None), ("text", "other"), *zip(values, reversed(values))]
    write_csv(make_df(spark, rows, "text string, other string"), f"{tmp_path}/out")
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/out", ["text"]).drop("source_file"), rows
    )


# Synthetic CSV test cases: (header, body, expected rows).
CSV_FILES = {
    "plain": (
        "code,city,note\n",
        'a,"b,c"\n\n,\nshort\n',
        [("a", "b,c", None), (None,) * 3, ("short", None, None)],
    ),
    "blank line first": (
        "\ncode,city,note\n",
        'a,"one\ntwo",b\nc,d,e\n',
        [("a", "one\ntwo", "b"), ("c", "d", "e")],
    ),
    "stray quotes": (
        "code,city,note\n",
        '5" p,"one\ntwo",6" q\n',
        [('5" p', "one\ntwo", '6" q')],
    ),
    "carriage returns": (
        "code,city,note\r",
        'a,"one\ntwo",b\rc,d,e\r',
        [("a", "one\ntwo", "b"), ("c", "d", "e")],
    ),
    "windows": (
        "code,city,note\r\n",
        'a,"x\r\ny","""z"""\r\n\r\n',
        [("a", "x\ny", '"z"')],
    ),
}


@pytest.mark.parametrize("copies", [1, 200])
@pytest.mark.parametrize("name", CSV_FILES)
def test_read_csv_returns_same_rows_regardless_of_file_and_split_size(
    spark, tmp_path, name, copies
):
    header, body, rows = CSV_FILES[name]
    (tmp_path / "cells.csv").write_text(header + body * copies, newline="")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "701"}):
        assert_same_rows(
            read_csv(spark, str(tmp_path), ["code"]).drop("source_file"), rows * copies
        )


def test_csv_without_multiline_cells_is_split_across_partitions(spark, tmp_path):
    header, body, rows = CSV_FILES["plain"]
    (tmp_path / "cells.csv").write_text(header + body * 200, newline="")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "701"}):
        df = read_csv(spark, str(tmp_path), ["code"], line_breaks=False).drop(
            "source_file"
        )
        assert_same_rows(df, rows * 200)
        assert df.rdd.getNumPartitions() > 1


def test_header_detection_reads_only_start_of_file(spark, tmp_path):
    # The gzip file is deliberately truncated, so a full read would fail.
    lines = "".join(f"{i},{i**2}\n" for i in range(500_000))
    (tmp_path / "cells.csv.gz").write_bytes(
        gzip.compress(f"code,city\n{lines}".encode(), 1)[:-1000]
    )
    assert read_csv(spark, str(tmp_path), ["code"]).columns == [
        "code",
        "city",
        "source_file",
    ]


def test_csv_columns_are_matched_by_name_in_each_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text("\ufeffcode,city\r\nA,code town\r\n", newline="")
    (tmp_path / "two [b].csv").write_text("note,city,code\nnew,Bay,B\n")
    df = read_csv(spark, str(tmp_path), ["code"])
    assert_same_rows(df.select("code", "city"), [("A", "code town"), ("B", "Bay")])
    (tmp_path / "three.csv").write_text("city\nCove\n")
    with pytest.raises(SchemaError, match="three.csv lacks required columns: code"):
        read_csv(spark, str(tmp_path), ["code"])


def test_kafka_records_are_converted_to_messages(spark):
    options = kafka_options("kafka://one:9092,two:9092/delays")
    assert list(options.values()) == ["one:9092,two:9092", "delays", "earliest"]
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_df = make_df(spark, [(b"k", b"{}", 2, 7, at())], schema)
    assert_same_rows(from_kafka_records(kafka_df), [(2, 7, "k", b"{}", at())])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
