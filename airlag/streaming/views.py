"""Registry of live views that can be run by name as streaming jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from airlag.sources.datasets import stream_path
from airlag.sources.message_log import stream_messages
from airlag.streaming import dashboard, model_quality, traffic

VIEWS = {
    "headline": (dashboard.HEADLINE_KPIS, stream_path),
    "monthly-volume": (dashboard.MONTHLY_VOLUME, stream_path),
    "busiest-carriers": (dashboard.BUSIEST_CARRIERS, stream_path),
    "yearly-coverage": (dashboard.YEARLY_COVERAGE, stream_path),
    "ranking-quality": (model_quality.RANKING_QUALITY, stream_path),
    "throughput": (traffic.THROUGHPUT, stream_messages),
    "last-hour": (traffic.LAST_HOUR, stream_messages),
    "health": (traffic.HEALTH, stream_messages),
}


def publish_view(
    spark: SparkSession,
    view: str,
    source: str,
    target: str,
    interval: float | None = None,
) -> StreamingQuery:
    """Start a streaming query that keeps a view's metrics table up to date.

    Landing table views: headline, monthly-volume, busiest-carriers, yearly-coverage.
    Scored example views: ranking-quality. Message log views: throughput, last-hour, health.
    """
    if view not in VIEWS:
        raise ValueError(f"view must be one of {', '.join(VIEWS)}, not {view!r}")
    live_view, read_stream = VIEWS[view]
    return live_view.start(read_stream(spark, source), target, interval)
