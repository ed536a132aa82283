"""Live dashboard metrics: streaming aggregates over all landed reports, without cleaning or deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import divide_with_min_denominator, safe_divide, total
from airlag.functions.calendar import month_name
from airlag.functions.coercion import null_to_empty, null_to_zero
from airlag.functions.risk import TRAFFIC_LIGHTS, band
from airlag.operators.ranking import top_n
from airlag.schema import ROUTE, ROUTE_MONTH
from airlag.sources.datasets import stream_table
from airlag.streaming.runner import LiveView

# Delay rate thresholds for amber and red: inclusive for the overall status, exclusive for a carrier's.
OVERALL_STATUS_THRESHOLDS = (0.15, 0.25)
CARRIER_STATUS_THRESHOLDS = (0.15, 0.20)
TOP_CARRIERS = 10
# HyperLogLog sketches with 2^14 buckets use at most 16 KiB each and have a standard error below 1 percent.
SKETCH_BITS = 14


def _volume_aggregates() -> list[Column]:
    return [
        total("arr_flights").alias("total_flights"),
        total("arr_del15").alias("delayed_flights"),
    ]


def _aggregate_volume_by_code(flights: DataFrame) -> DataFrame:
    """Aggregate to one state row per carrier and per airport, since streaming doesn't support exact distinct counts."""
    codes = flights.unpivot(["arr_flights", "arr_del15"], ROUTE, "kind", "code")
    return codes.groupBy("kind", "code").agg(
        F.count("*").alias("records"), *_volume_aggregates()
    )


def _compute_headline_kpis(codes: DataFrame) -> DataFrame:
    def col_for_kind(kind: str, name: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(name))

    totals = {
        name: total(col_for_kind("carrier", name))
        for name in ("records", "total_flights", "delayed_flights")
    }
    delay_rate = safe_divide(totals["delayed_flights"], totals["total_flights"])
    return codes.agg(
        *(value.alias(name) for name, value in totals.items()),
        delay_rate.alias("delay_rate"),
        *(F.count(col_for_kind(kind, "code")).alias(f"{kind}s") for kind in ROUTE),
        band(delay_rate, OVERALL_STATUS_THRESHOLDS, TRAFFIC_LIGHTS).alias("band"),
    )


def _aggregate_volume_by_month(flights: DataFrame) -> DataFrame:
    monthly_totals = flights.groupBy(null_to_zero("month").alias("month")).agg(
        *_volume_aggregates()
    )
    return monthly_totals.select(
        "month",
        month_name(F.col("month")).alias("month_name"),
        "total_flights",
        "delayed_flights",
        (F.col("total_flights") - F.col("delayed_flights")).alias("on_time_flights"),
    )


def _aggregate_volume_by_carrier(flights: DataFrame) -> DataFrame:
    return flights.groupBy(null_to_empty("carrier").alias("carrier")).agg(
        *_volume_aggregates()
    )


def _rank_busiest_carriers(carriers: DataFrame) -> DataFrame:
    rates = carriers.withColumn(
        "delay_rate",
        divide_with_min_denominator(F.col("delayed_flights"), F.col("total_flights")),
    )
    busiest = top_n(
        rates, [F.desc("total_flights"), "carrier"], TOP_CARRIERS, place="volume_place"
    )
    ranked = top_n(busiest, ["delay_rate", "carrier"], TOP_CARRIERS, place="rate_place")
    return ranked.withColumn(
        "band",
        band(
            F.col("delay_rate"), CARRIER_STATUS_THRESHOLDS, TRAFFIC_LIGHTS, strict=True
        ),
    )


def _estimate_distinct_count(columns: list[str]) -> Column:
    sketch = F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
    # Union the sketch with itself to make the estimate independent of input order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _estimate_yearly_coverage(flights: DataFrame) -> DataFrame:
    keys = {
        "carriers": ["carrier"],
        "airports": ["airport"],
        "routes": ROUTE,
        "route_months": [*ROUTE, "month"],
    }
    estimates = (
        _estimate_distinct_count(columns).alias(name) for name, columns in keys.items()
    )
    return (
        flights.dropna(subset=ROUTE_MONTH)
        .groupBy("year")
        .agg(F.count("*").alias("records"), *estimates)
    )


HEADLINE_KPIS = LiveView(
    _aggregate_volume_by_code, _compute_headline_kpis, keys=["kind", "code"]
)
MONTHLY_VOLUME = LiveView(_aggregate_volume_by_month)
BUSIEST_CARRIERS = LiveView(
    _aggregate_volume_by_carrier, _rank_busiest_carriers, keys=["carrier"]
)
YEARLY_COVERAGE = LiveView(_estimate_yearly_coverage)


def live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: volumes, delay rate, status band, and exact carrier and airport counts."""
    return HEADLINE_KPIS.drain(stream_table(spark, data_dir, "flights"))


def live_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and delayed arrival counts per calendar month."""
    return MONTHLY_VOLUME.drain(stream_table(spark, data_dir, "flights"))


def live_top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest carriers, ranked by volume and by delay rate."""
    return BUSIEST_CARRIERS.drain(stream_table(spark, data_dir, "flights"))


def live_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of carriers, airports, routes and route-months per year, in constant memory."""
    return YEARLY_COVERAGE.drain(stream_table(spark, data_dir, "flights"))
