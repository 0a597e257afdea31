"""Numeric expressions and aggregates that return null when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from panelspark.functions.text import quoted


def finite_or_null(value: str) -> Column:
    """Evaluate a SQL expression, replacing NaN and infinite values with null."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def product(a: str, b: str) -> Column:
    """Return the product of two columns."""
    return finite_or_null(f"{quoted(a)} * {quoted(b)}")


def smoothed_ratio(a: str, b: str, epsilon: float) -> Column:
    """Return ``a / (b + epsilon)`` for two columns, so that a zero ``b`` gives a large finite value."""
    return finite_or_null(f"try_divide({quoted(a)}, {quoted(b)} + {epsilon!r}D)")


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def is_non_constant(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Check for at least two distinct values. Uses min and max, as merged moments carry too much rounding error."""
    return _apply_window(F.min(value), window) < _apply_window(F.max(value), window)


def mean(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the mean over a group or window."""
    return _apply_window(F.avg(value), window)


def greatest(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the maximum over a group or window."""
    return _apply_window(F.max(value), window)


def sample_std(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation over a group or window.

    The result is null for fewer than two values and exactly 0 when all values are equal.
    """
    return _apply_window(F.stddev_samp(value), window) * is_non_constant(
        value, window
    ).cast("double")
