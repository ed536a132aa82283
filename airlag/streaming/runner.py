"""Start streaming queries and materialize streaming aggregates to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airlag.sources.retention import RetentionTracker
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import new_scratch_path


def start_stream(
    rows: DataFrame,
    sink: Callable[[DataFrame, int], object],
    target: str,
    interval: float | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `sink` with a micro-batch and its ID every `interval` seconds, or use an `availableNow` trigger if None.

    The checkpoint is stored in `<target>/_checkpoint` to keep it with its output. A batch is
    replayed with the same ID if the job stops before `sink` returns. Table versions that `sink`
    writes and later supersedes are deleted after the retention period; see `RetentionTracker`.
    """
    retention = RetentionTracker(rows.sparkSession)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with retention.watching():
            sink(batch, batch_id)

    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval} seconds"}
    )
    writer = rows.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{target}/_checkpoint"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


@dataclass(frozen=True)
class LiveView:
    """A streaming materialized view: `aggregate` maintains the state and the optional `present` derives the result.

    Set `keys` when the state grows with the data. Each batch then emits only the changed rows and
    upserts them into a table that is partitioned by `partition_by` if set, or else bucketed by key.
    """

    aggregate: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] | None = None
    keys: Sequence[str] = ()
    partition_by: str | None = None

    def _figures(self, state: DataFrame) -> DataFrame:
        return self.present(state) if self.present else state

    def of_batch(self, rows: DataFrame) -> DataFrame:
        """Compute the view over a static DataFrame."""
        return self._figures(self.aggregate(rows))

    def start(
        self, stream: DataFrame, target: str, interval: float | None = None
    ) -> StreamingQuery:
        """Start a streaming query that materializes the view to the table at `target`."""
        result_table = VersionedTable(stream.sparkSession, target)
        state_path = f"{target}/state" if self.present else target
        bucket_by = () if self.partition_by else self.keys
        state_table = VersionedTable(
            stream.sparkSession, state_path, self.partition_by, bucket_by
        )

        def overwrite_result(batch: DataFrame, _: int) -> None:
            result_table.replace(self._figures(batch))

        def upsert_changes(batch: DataFrame, _: int) -> None:
            state_table.upsert(batch, self.keys)
            if self.present:
                result_table.replace(self.present(state_table.read()))

        sink, mode = (
            (upsert_changes, "update") if self.keys else (overwrite_result, "complete")
        )
        return start_stream(self.aggregate(stream), sink, target, interval, mode)

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data from the start of the stream and return the final result."""
        table = VersionedTable(
            stream.sparkSession, new_scratch_path(stream.sparkSession, "live-view")
        )
        self.start(stream, table.path).awaitTermination()
        return table.read()
