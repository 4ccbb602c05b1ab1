"""Numeric expressions: finiteness checks, strict parsing and two half-up rounding modes."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, when

_DECIMAL_NUMBER = r"\A *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"

# Multiplying by this splits a double into two halves of at most 26 bits (Dekker, 1971).
_VELTKAMP_SPLITTER = 2.0**27 + 1
_MAX_EXACT_INTEGER = 2.0**53
_MAX_BINARY_DIGITS = 11
_BINS_PER_E_FOLD = 2_000


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), col(value) if isinstance(value, str) else value)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(add, columns)


def magnitude_bin(value: Column) -> Column:
    """Map a finite value to a non-decreasing, log-scale bin index; bins are about 0.05% wide."""
    return floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_E_FOLD)


def parse_number(text: Column, value_type: str = "double") -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces; null if invalid.

    A plain cast would also accept ``nan``, ``inf``, hexadecimal forms and suffixes such as ``1d``.
    """
    return when(text.rlike(_DECIMAL_NUMBER), finite(text.try_cast(value_type)))


def round_decimal(value: Column, digits: int = 2) -> Column:
    """Round the shortest decimal representation, with ties away from zero: 2.675 gives 2.68."""
    return F.round(value, digits)


def round_binary(value: Column, digits: int = 2) -> Column:
    """Round a double's exact binary value, with ties away from zero: 2.675 gives 2.67.

    The fraction is split into high and low parts whose products with the power of ten are exact,
    so the midpoint comparison is also exact in plain double arithmetic. Non-finite values and
    values too large to have that many decimal places are returned unchanged.
    """
    if not 0 <= digits <= _MAX_BINARY_DIGITS:
        raise ValueError(
            f"digits must lie between 0 and {_MAX_BINARY_DIGITS}, not {digits}"
        )
    scale = 10.0**digits
    magnitude = F.abs(value)
    integer_part = floor(magnitude)
    fraction = magnitude - integer_part
    high = fraction * _VELTKAMP_SPLITTER - (fraction * _VELTKAMP_SPLITTER - fraction)
    scaled_floor = floor(fraction * scale)
    midpoint_delta = (high * scale - (scaled_floor + 0.5)) + (fraction - high) * scale
    scaled_result = (
        integer_part * scale + scaled_floor + (midpoint_delta >= 0).cast("int")
    )
    rounded = signum(value) * scaled_result / scale
    return when(magnitude < _MAX_EXACT_INTEGER / scale, rounded).otherwise(value)


ROUNDING = {"binary": round_binary, "decimal": round_decimal}
