"""Inverse CDF of the standard normal distribution, which Spark does not provide."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numerator and denominator coefficients, highest degree first, of the rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        7.745450142783414e-4,
        2.2723844989269184e-2,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-9,
        5.475938084995345e-4,
        1.5198666563616457e-2,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881e-7,
        2.7115555687434876e-5,
        1.2426609473880784e-3,
        2.6532189526576124e-2,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-7,
        1.8463183175100548e-5,
        7.868691311456133e-4,
        1.4875361290850615e-2,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)


def _polynomial_sql(coefficients: Sequence[float]) -> str:
    return reduce(
        lambda acc, c: f"({acc} * _x + {c})", (f"{c!r}D" for c in coefficients)
    )


def add_normal_quantile(
    df: DataFrame, probability: Column, name: str = "normal_quantile"
) -> DataFrame:
    """Add the standard normal quantile of a probability strictly between 0 and 1, accurate to about 15 digits.

    Intermediate results go in temporary columns so that each is evaluated once rather than once per term.
    """
    is_central = "abs(_p - 0.5D) <= 0.425D"
    is_near_tail = "_depth <= 5"
    central_sql, near_tail_sql, far_tail_sql = (
        " / ".join(map(_polynomial_sql, coefficients))
        for coefficients in (
            _CENTRAL_COEFFICIENTS,
            _NEAR_TAIL_COEFFICIENTS,
            _FAR_TAIL_COEFFICIENTS,
        )
    )
    x_sql = f"if({is_central}, 0.180625D - (_p - 0.5D) * (_p - 0.5D), _depth - if({is_near_tail}, 1.6D, 5D))"
    tail_sql = (
        f"signum(_p - 0.5D) * if({is_near_tail}, {near_tail_sql}, {far_tail_sql})"
    )
    return (
        df.withColumn("_p", probability)
        .withColumn("_depth", F.expr("sqrt(-ln(least(_p, 1 - _p)))"))
        .withColumn("_x", F.expr(f"coalesce({x_sql}, 0D)"))
        .withColumn(
            name, F.expr(f"if({is_central}, (_p - 0.5D) * {central_sql}, {tail_sql})")
        )
        .drop("_p", "_depth", "_x")
    )
