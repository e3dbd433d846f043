"""Closed-form approximations of the standard normal CDF and its inverse, which Spark SQL does not provide."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, log, signum, sqrt, when

from sparehouse.functions.text import evaluate_once

# Upper-tail polynomial coefficients, highest power first (Abramowitz and Stegun, formula 26.2.17).
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (
    1.330274429,
    -1.821255978,
    1.781477937,
    -0.356563782,
    0.319381530,
    0.0,
)
# Numerator and denominator coefficients of the initial quantile estimate (Abramowitz and Stegun, formula 26.2.23).
INITIAL_GUESS_COEFFICIENTS = (0.010328, 0.802853, 2.515517), (
    0.001308,
    0.189269,
    1.432788,
    1.0,
)


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF at `z` to within 1e-7."""
    return evaluate_once(
        z,
        lambda value: when(value < 0, _normal_upper_tail(-value)).otherwise(
            1 - _normal_upper_tail(value)
        ),
    )


def normal_quantile(probability: Column) -> Column:
    """Approximate the inverse standard normal CDF to within 0.0001 for probabilities from 0.0001 to 0.9999.

    Uses a rational approximation refined by one step of Newton's method. Returns null for 0 and 1.
    """

    def invert_upper_tail(tail_prob: Column) -> Column:
        t = sqrt(-2 * log(tail_prob))
        initial_guess = F.abs(
            t
            - _evaluate_polynomial(INITIAL_GUESS_COEFFICIENTS[0], t)
            / _evaluate_polynomial(INITIAL_GUESS_COEFFICIENTS[1], t)
        )
        return evaluate_once(
            initial_guess,
            lambda z: z + (_normal_upper_tail(z) - tail_prob) / _normal_pdf(z),
        )

    return signum(probability - 0.5) * evaluate_once(
        least(probability, 1 - probability), invert_upper_tail
    )


def _normal_pdf(z: Column) -> Column:
    return exp(-z * z / 2) / math.sqrt(2 * math.pi)


def _normal_upper_tail(z: Column) -> Column:
    return _normal_pdf(z) * _evaluate_polynomial(
        TAIL_COEFFICIENTS, 1 / (1 + TAIL_SCALE * z)
    )


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        lit(coefficients[0]),
    )
