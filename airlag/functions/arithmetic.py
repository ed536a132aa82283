"""Arithmetic helpers that handle zero denominators and empty groups."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlag.functions.coercion import null_to_zero


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def divide_with_min_denominator(numerator: Column, denominator: Column) -> Column:
    """Divide with the denominator clamped to at least 1, returning null if either operand is null."""
    return numerator / F.when(denominator < 1, 1).otherwise(denominator)


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded half up to two decimals, or null if `whole` is 0."""
    return F.round(F.try_divide(100.0 * part, whole), 2)


def clamp(number: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))


def round_half_up(number: Column) -> Column:
    """Round to the nearest integer, with ties rounded toward positive infinity."""
    return F.floor(number + 0.5)


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for an empty or all-null group."""
    return null_to_zero(F.sum(number))


def row_sum(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null `values`, or null if all are null."""
    non_null_count = row_sum(value.isNotNull().cast("int") for value in values)
    return F.try_divide(
        row_sum(null_to_zero(value) for value in values), non_null_count
    )


def reconcile_rounded_parts(
    target_total: Column, parts: Sequence[Column]
) -> list[Column]:
    """Adjust rounded `parts` so that they sum to exactly `target_total`.

    Later parts take priority, so any excess is subtracted from the earliest parts. The first
    part is set to the remainder and therefore absorbs any shortfall.
    """
    remaining = [
        F.greatest(target_total - row_sum([F.lit(0), *parts[i + 1 :]]), F.lit(0))
        for i in range(len(parts))
    ]
    return [remaining[0], *map(F.least, parts[1:], remaining[1:])]
