"""Row-level model inputs that must be computed identically in training and serving."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_ID_RANGE = 100_000


def code_id(code: Column | str) -> Column:
    """Hash `code` to a deterministic id in 0..99999 that is reproducible in any SQL engine."""
    return (
        F.conv(F.substring(F.md5(code), 1, 8), 16, 10).cast("bigint") % CODE_ID_RANGE
    ).cast("int")


def log_volume(flights: Column | str) -> Column:
    return F.log1p(F.greatest(flights, F.lit(0)))


def sample_weight(flights: Column | str, weighting: str) -> Column:
    """Return a route-month's training weight. `weighting` is `none`, `flights` or `sqrt_flights`."""
    volume = F.greatest(flights, F.lit(1.0))
    weights = {"none": F.lit(1.0), "flights": volume, "sqrt_flights": F.sqrt(volume)}
    if weighting not in weights:
        raise ValueError(
            f"weighting must be one of {', '.join(weights)}, not {weighting!r}"
        )
    return weights[weighting]
