"""Combine conditions into predicates and labels."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def matching(**wanted: object) -> Column:
    """Build a predicate requiring each named column to equal its given value. None values are ignored."""
    return all_of(
        F.col(name) == value for name, value in wanted.items() if value is not None
    )


def first_matching_condition(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def all_matching_conditions(conditions: dict[str, Column]) -> Column:
    """Return the names of all true conditions as an array, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
