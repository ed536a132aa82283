import pytest
from pyspark.sql import functions as F

from airlag.sources.retention import RETENTION_SETTING, RetentionTracker
from airlag.sources.tables import VersionedTable
from airlag.streaming.runner import LiveView
from tests.comparison import assert_same_rows
from tests.conftest import configured
from tests.made_up import make_df

SCHEMA = "key string, year int"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), partition_by="year")


@pytest.fixture
def at_once(spark):
    with configured(spark, {RETENTION_SETTING: "0"}):
        yield RetentionTracker(spark)


def versions_on_disk(folder) -> list[str]:
    return sorted(
        path.name.removeprefix("write=").partition("-")[0]
        for path in folder.glob("write=*")
    )


def test_cleanup_removes_only_obsolete_versions_from_current_run(
    spark, table, at_once, tmp_path
):
    table.replace(make_df(spark, [("earlier run", 2020)], SCHEMA))
    with at_once.watching():
        table.replace(make_df(spark, [("a", 2020), ("b", 2021)], SCHEMA))
        table.replace_partitions(make_df(spark, [("c", 2021)], SCHEMA), [2021])
        table.replace_partitions(make_df(spark, [("d", 2021)], SCHEMA), [2021])
        table.append(table.read().limit(0))
    assert versions_on_disk(tmp_path) == ["v1", "v2", "v4"]
    assert_same_rows(table.read(), [("a", 2020), ("d", 2021)])


def test_replaced_version_is_readable_during_retention_period(spark, table):
    with RetentionTracker(spark).watching():
        previous_df = table.replace(make_df(spark, [("a", 2020)], SCHEMA))
        table.replace(make_df(spark, [("b", 2020)], SCHEMA))
    assert_same_rows(previous_df, [("a", 2020)])


def test_failed_write_does_not_expire_current_version(spark, table, at_once):
    with at_once.watching():
        df = table.replace(make_df(spark, [("a", 2020)], SCHEMA))
        with pytest.raises(Exception, match="the task fails"):
            table.replace(
                df.withColumn("key", F.raise_error("the task fails").cast("string"))
            )
    assert_same_rows(table.read(), [("a", 2020)])


def test_streaming_query_cleans_up_obsolete_versions(spark, at_once, tmp_path):
    source = str(tmp_path / "source")
    target = tmp_path / "figures"
    spark.range(0, 6, numPartitions=3).write.parquet(source)
    stream_df = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(source)
    )
    LiveView(lambda df: df.agg(F.sum("id").alias("total"))).start(
        stream_df, str(target)
    ).awaitTermination()
    assert versions_on_disk(target) == ["v3"]
    assert_same_rows(VersionedTable(spark, str(target)).read(), [(15,)])
