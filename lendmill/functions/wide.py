"""Exact arithmetic on raw amounts whose sums overflow the 38-digit precision of a Spark decimal.

A *wide* number is a struct of two decimals representing ``high * 10^27 + low``. Each part can be summed by a regular
aggregate in any order, so totals do not depend on partitioning, and equal amounts cancel to exactly 0. Up to 10^11
amounts of any size can be summed without overflow. Arguments are column names or SQL expressions.

Spark's unary minus and ``abs`` round a decimal to 34 digits. To negate a raw amount, multiply it by ``-1BD``.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_BASE = f"{10**27}BD"
_INVERSE_BASE = "1e-27BD"
_MAX_HIGH = 10**11 - 1


def _make_wide_struct(high: str, low: str) -> Column:
    return F.expr(
        f"named_struct('high', cast({high} as decimal(38, 0)), 'low', cast({low} as decimal(38, 0)))"
    )


def _split(raw: str) -> tuple[str, str]:
    """Return SQL for the high and low parts of a raw amount. The high part is null for magnitudes below the base.

    Multiplies by the inverse of the base, since dividing high-precision decimals is over ten times slower.
    """
    is_large = f"({raw}) >= {_BASE} or ({raw}) <= -{_BASE}"
    high = f"cast(bigint(greatest(least(({raw}) * {_INVERSE_BASE}, {_MAX_HIGH}), -{_MAX_HIGH})) as decimal(28, 0))"
    return (
        f"if({is_large}, {high}, null)",
        f"if({is_large}, ({raw}) - {high} * {_BASE}, {raw})",
    )


def _sum_parts_sql(raw: str) -> tuple[str, str]:
    high, low = _split(raw)
    return f"zeroifnull(sum({high}))", f"sum({low})"


def _to_double_sql(high: str, low: str) -> str:
    exact = f"try_add(try_multiply({high}, {_BASE}), {low})"
    return (
        f"coalesce(double({exact}), double({high}) * double({_BASE}) + double({low}))"
    )


def from_parts(high: str, low: str) -> Column:
    """Combine high and low parts into a normalized wide number, which compares and sorts in numeric order."""
    remainder = f"pmod({low}, {_BASE})"
    return _make_wide_struct(
        f"{high} + bigint(({low} - {remainder}) * {_INVERSE_BASE})", remainder
    )


def exact_sum(raw: str) -> Column:
    """Aggregate: sum raw amounts exactly, then round to a double. Returns null if all inputs are null."""
    return F.expr(_to_double_sql(*_sum_parts_sql(raw)))


def exact_mean(raw: str) -> Column:
    """Aggregate: return the mean of the non-null raw amounts as a double."""
    return F.expr(f"try_divide({_to_double_sql(*_sum_parts_sql(raw))}, count({raw}))")


def sum_as_wide(raw: str) -> Column:
    """Aggregate: sum raw amounts into a wide number for further aggregation."""
    high, low = _sum_parts_sql(raw)
    return F.expr(f"named_struct('high', {high}, 'low', {low})")


def sum_wide(wide: str) -> Column:
    """Aggregate: sum wide numbers."""
    return _make_wide_struct(f"sum(({wide}).high)", f"sum(({wide}).low)")


def running_total(wide: str, window: WindowSpec) -> Column:
    """Sum a wide column over a window."""
    return F.struct(
        *(
            F.expr(f"sum({wide}.{part})").over(window).alias(part)
            for part in ("high", "low")
        )
    )


def widen(raw: str) -> Column:
    """Convert a raw amount to a normalized wide number."""
    high, low = _split(raw)
    return from_parts(f"zeroifnull({high})", low)


def add(left: str, right: str) -> Column:
    """Return the normalized sum of two wide numbers."""
    return from_parts(f"{left}.high + {right}.high", f"({left}.low + {right}.low)")


def subtract(left: str, right: str, times: int = 1) -> Column:
    """Return ``left - times * right`` as a normalized wide number."""
    return from_parts(
        f"{left}.high - {times} * {right}.high", f"({left}.low - {times} * {right}.low)"
    )


def to_double(wide: str) -> Column:
    return F.expr(_to_double_sql(f"{wide}.high", f"{wide}.low"))


def to_raw(wide: str) -> Column:
    """Convert a wide number to ``decimal(38, 0)``. The value must fit in 38 digits."""
    return F.expr(f"cast({wide}.high * {_BASE} + {wide}.low as decimal(38, 0))")
