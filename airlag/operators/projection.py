"""Projections that the Catalyst optimizer does not inline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions downstream.

    The optimizer inlines a projected expression into every filter that references it, which would
    parse a document once per condition. A generator acts as an optimization barrier.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )


def stack_variants(
    label_col: str, variants: dict[str | int, dict[str, Column]]
) -> Column:
    """Return a generator column that emits one row per variant: its name in `label_col`, then its columns."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(variant).alias(label_col),
                    *(column.alias(name) for name, column in columns.items())
                )
                for variant, columns in variants.items()
            )
        )
    )
