"""Upper-tail probabilities of the chi-square, F and Student's t distributions.

They call the special functions of Apache Commons Math, which ships with
Spark, through ``try_reflect``; the work stays on the executors and a failed
evaluation gives NULL.  Every argument is cast to double, as the Java
signatures require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("try_reflect", F.lit(cls), F.lit(method),
                           *[a.cast("double") for a in args]).cast("double")


def chi2_sf(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees."""
    return _reflect(_GAMMA, "regularizedGammaQ", dof / 2.0, statistic / 2.0)


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """P(X >= f) for an F variable with (d1, d2) degrees."""
    return _reflect(_BETA, "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|X| >= |t|) for Student's t with ``df`` degrees."""
    return _reflect(_BETA, "regularizedBeta", df / (df + t * t), df / 2.0, F.lit(0.5))
