"""Operating cost estimates for flight delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import safe_divide, total
from airlag.operators.ranking import top_per_group
from airlag.plans.ingest.audit import group_by_carrier_and_airport
from airlag.sources.datasets import read_table

# An airline's operating cost for one minute of delay, in US dollars.
COST_PER_MINUTE = 100.76

_SUM_COLUMNS = {
    "delay_minutes": "arr_delay",
    "delayed_flights": "arr_del15",
    "total_flights": "arr_flights",
}


def delay_costs(
    flights: DataFrame, cost_per_minute: float = COST_PER_MINUTE, count: int = 10
) -> DataFrame:
    """Compute the cost of records with delay minutes, overall and for the `count` costliest carriers and airports."""
    totals_df = group_by_carrier_and_airport(
        flights.filter(F.col("arr_delay") > 0)
    ).agg(*(total(source_col).alias(name) for name, source_col in _SUM_COLUMNS.items()))
    costliest_df = top_per_group(
        totals_df, ["kind"], [F.desc("delay_minutes"), "code", "name"], count
    )
    # Each record belongs to exactly one carrier, so the carrier totals sum to the grand total.
    overall_df = totals_df.agg(
        *(
            F.lit(value).alias(name)
            for name, value in {
                "kind": "all",
                "place": 1,
                "code": "",
                "name": "",
            }.items()
        ),
        *(
            total(F.when(F.col("kind") == "carrier", F.col(name))).alias(name)
            for name in _SUM_COLUMNS
        ),
    )
    return overall_df.unionByName(costliest_df).withColumns(
        {
            "delay_cost": F.col("delay_minutes") * cost_per_minute,
            "avg_minutes_per_delayed": safe_divide("delay_minutes", "delayed_flights"),
        }
    )


def delay_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay costs overall and for the ten costliest carriers and airports."""
    return delay_costs(read_table(spark, data_dir, "flights"))
