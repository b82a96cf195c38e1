"""Log-gamma and digamma functions, which Spark lacks. Valid for positive inputs and accurate to about 1e-13."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, ln

# The Bernoulli numbers B2 to B10, for Stirling's series.
_BERNOULLI_NUMBERS = {2: 1 / 6, 4: -1 / 30, 6: 1 / 42, 8: -1 / 30, 10: 5 / 66}

# The series is only accurate for large arguments, so shift x up by this amount and correct with the recurrence relation.
_RECURRENCE_STEPS = 10


def log_gamma(x: Column) -> Column:
    z = x + _RECURRENCE_STEPS
    series = z * _inverse_square_series(
        z,
        [
            bernoulli / (order * (order - 1))
            for order, bernoulli in _BERNOULLI_NUMBERS.items()
        ],
    )
    stirling = (z - 0.5) * ln(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - ln(
        math.prod((x + step for step in range(1, _RECURRENCE_STEPS)), start=x)
    )


def digamma(x: Column) -> Column:
    z = x + _RECURRENCE_STEPS
    series = _inverse_square_series(
        z, [bernoulli / order for order, bernoulli in _BERNOULLI_NUMBERS.items()]
    )
    return (
        ln(z)
        - 0.5 / z
        - series
        - sum(1 / (x + step) for step in range(_RECURRENCE_STEPS))
    )


def _inverse_square_series(z: Column, coefficients: list[float]) -> Column:
    """Evaluate ``coefficients[0] / z**2 + coefficients[1] / z**4 + ...`` using Horner's method."""
    total = lit(0.0)
    for coefficient in reversed(coefficients):
        total = (total + coefficient) / (z * z)
    return total
