"""Expire the table versions that a long-running job has written and later superseded."""

import time
from collections import defaultdict, deque
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from airlag.sources import files

RETENTION_SETTING = "spark.airlag.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 6 * 3600


class RetentionTracker:
    """Deletes folders written and superseded in the same run, after a retention period that lets readers finish.

    Only writes recorded by this tracker are eligible, so folders from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._seconds = float(
            spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
        )
        self._in_use: dict[str, set[str]] = defaultdict(set)
        self._expiring: deque[tuple[float, str]] = deque()

    @contextmanager
    def watching(self) -> Iterator[None]:
        """Track this thread's commits within the block, then delete expired folders if the block succeeds."""
        token = _active_tracker.set(self)
        try:
            yield
        finally:
            _active_tracker.reset(token)
        while self._expiring and self._expiring[0][0] <= time.monotonic():
            files.remove_owned_folder(self._spark, self._expiring.popleft()[1])

    def note(self, table: str, new_folder: str, referenced: set[str]) -> None:
        owned = self._in_use[table] | {new_folder}
        self._in_use[table] = owned & referenced
        self._expiring.extend(
            (time.monotonic() + self._seconds, f"{table}/{name}")
            for name in owned - referenced
        )


_active_tracker: ContextVar[RetentionTracker | None] = ContextVar(
    "retention", default=None
)


def record_commit(table: str, new_folder: str, referenced: set[str]) -> None:
    """Notify the active tracker, if any, of a `new_folder` in `table` and the folders now `referenced` by the table."""
    if tracker := _active_tracker.get():
        tracker.note(table, new_folder, referenced)
