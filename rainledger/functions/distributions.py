"""Gamma and normal distribution functions as column expressions.

The two special functions that Spark SQL lacks come from Apache Commons Math, which ships with
Spark, so evaluation stays in the JVM.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, log1p, reflect, sequence

# Each fixed-point iteration adds almost one decimal digit of precision to the shape estimate.
_SHAPE_STEPS = 24
# Coefficients of x^-2, x^-4, ... in the asymptotic series of ln(x) - digamma(x) - 1/(2x).
_DIGAMMA_SERIES = (1 / 12, -1 / 120, 1 / 252, -1 / 240, 1 / 132)
_DIGAMMA_SHIFT = 10


def _call_commons_math(class_name: str, method: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return reflect(java_class, lit(method), *args).cast("double")


def gamma_cdf(value: Column, shape: Column, scale: Column) -> Column:
    """Evaluate the gamma distribution's CDF at ``value``. Arguments must not be null."""
    return _call_commons_math("Gamma", "regularizedGammaP", shape, value / scale)


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile, infinite at 0 and 1. The argument must not be null."""
    return math.sqrt(2) * _call_commons_math("Erf", "erfInv", 2 * probability - 1)


def _log_minus_digamma(x: Column) -> Column:
    """Approximate ln(x) - digamma(x) using the asymptotic series at a shifted argument."""
    shifted = x + _DIGAMMA_SHIFT
    series = (
        coeff / F.pow(shifted, 2 * n)
        for n, coeff in enumerate(_DIGAMMA_SERIES, start=1)
    )
    recurrence = (1 / (x + k) for k in range(_DIGAMMA_SHIFT))
    return (
        reduce(add, recurrence)
        - log1p(_DIGAMMA_SHIFT / x)
        + reduce(add, series, 0.5 / shifted)
    )


def gamma_shape(log_spread: Column) -> Column:
    """Estimate the gamma shape by maximum likelihood from ``log_spread`` = ln(mean) - mean(ln)."""
    return aggregate(
        sequence(lit(1), lit(_SHAPE_STEPS)),
        0.5 / log_spread,
        lambda shape, _: shape * _log_minus_digamma(shape) / log_spread,
    )
