"""Expressions for converting raw on-chain integers to token and USD amounts."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_DIGITS = 38
MANTISSA_DECIMALS = 18
VTOKEN_DECIMALS = 8

MANTISSA = 10.0**MANTISSA_DECIMALS
RAW_PER_VTOKEN = 10.0**VTOKEN_DECIMALS

# Powers of two at which deterministic_sum splits each value. A double can sum 2^27 slices of 26 bits exactly.
_SLICE_UNITS = (2.0**52, 2.0**26, 1.0, 2.0**-26)


def scale_fixed_point(raw: str, decimals: str | int) -> Column:
    """Return ``raw / 10^decimals`` as a double. Decimal division would keep only six decimal places."""
    return F.expr(f"cast({raw} as double) / power(10, {decimals})")


def scale_exchange_rate(raw: str, decimals: str) -> Column:
    """Convert an exchange rate mantissa in raw units to whole underlying tokens per whole receipt token."""
    return scale_fixed_point(raw, f"{decimals} + {MANTISSA_DECIMALS - VTOKEN_DECIMALS}")


def round_usd(value: str) -> Column:
    """Round a double to a tenth of a cent, with ties rounded away from zero.

    The built-in ``round`` converts each double to a string first, which would dominate the cost of the largest table.
    ``rint`` is a single instruction but rounds half to even, so the factor is slightly above 1000 to break ties.
    """
    return F.expr(f"rint(({value}) * 1000.0000000000005D) / 1000 + 0D")


def deterministic_sum(value: str) -> Column:
    """Aggregate: sum doubles independently of row order, even when large values cancel.

    Each value is split at fixed bit positions, and slices at the same position sum without rounding error (Demmel and
    Nguyen, 2013). Only digits below about 1e-20 and totals above 1e31 are nondeterministic.
    """
    return F.expr(
        " + ".join(f"sum({slice_sql})" for slice_sql in deterministic_sum_slices(value))
    )


def deterministic_sum_slices(value: str) -> list[str]:
    """Return SQL for the ``deterministic_sum`` slices, most significant first. Each can be summed in stages."""
    rounded = [
        "0D",
        *(f"rint(({value}) / {unit}D) * {unit}D" for unit in _SLICE_UNITS),
        f"({value})",
    ]
    return [f"{finer} - {coarser}" for coarser, finer in itertools.pairwise(rounded)]


def is_wide(text: Column) -> Column:
    """Check whether an integer string has more digits than a raw amount can represent exactly."""
    return F.length(F.ltrim(text, F.lit("-0"))) > RAW_DIGITS


def parse_raw(text: Column, allow_wide: bool = False) -> Column:
    """Parse an integer string as a double. Invalid input fails the job, as do wide values unless ``allow_wide``."""
    validation = F.when(
        ~text.rlike(r"^-?[0-9]+\z"),
        F.raise_error(F.concat(F.lit("Not an integer: "), text)),
    )
    if not allow_wide:
        validation = validation.when(
            is_wide(text),
            F.raise_error(F.concat(F.lit(f"Wider than {RAW_DIGITS} digits: "), text)),
        )
    return validation.otherwise(text.cast("double"))
