"""Test helper that runs a streaming job through a clean stop, a crash and a micro-batch replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter


def run_with_crash_and_restart(table_path: str, source_dir: Path, start_query) -> None:
    """Copy the table to `source_dir` in two parts. Crash the query after it writes the second, then restart it."""
    table = pq.read_table(table_path)
    shuffled_indices = random.Random(4).sample(range(len(table)), len(table))
    source_dir.mkdir()
    pq.write_table(table.take(shuffled_indices[::2]), source_dir / "first.parquet")
    start_query().awaitTermination()
    pq.write_table(table.take(shuffled_indices[1::2]), source_dir / "second.parquet")

    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_foreach_batch(writer, sink):
        def write_and_crash(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise RuntimeError("lost before the commit")

        return original_foreach_batch(writer, write_and_crash)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before the commit"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)
        start_query().awaitTermination()
    start_query().awaitTermination()
