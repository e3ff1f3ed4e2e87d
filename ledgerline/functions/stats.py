"""Statistical expressions evaluated by Spark on aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_sf(statistic: Column | str, dof: Column | str) -> Column:
    """Upper-tail probability of the chi-square distribution.

    Uses the regularized upper incomplete gamma function Q(dof / 2, statistic / 2)
    from the Commons Math library that ships with Spark. ``dof = 0`` gives 1.
    Apply it to aggregated rows only: the call is evaluated per row, outside codegen.
    """
    statistic = F.col(statistic) if isinstance(statistic, str) else statistic
    dof = F.col(dof) if isinstance(dof, str) else dof
    q = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (dof.cast("double") / 2),
        (statistic.cast("double") / 2),
    ).cast("double")
    return F.when(dof <= 0, F.lit(1.0)).when(statistic <= 0, F.lit(1.0)).otherwise(q)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator, null when the denominator is 0 or null."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))
