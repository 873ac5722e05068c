"""Conversions between byte strings and integer arrays, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bytes_from_ints(values: Column) -> Column:
    """``array<int>`` with values 0-255 -> ``binary``, one byte per element."""
    hexed = F.transform(values, lambda v: F.lpad(F.hex(v.bitwiseAND(F.lit(255))), 2, "0"))
    return F.unhex(F.array_join(hexed, ""))


def ints_from_bytes(data: Column) -> Column:
    """``binary`` -> ``array<int>`` of unsigned byte values."""
    idx = F.sequence(F.lit(0), F.length(data) - 1)
    return F.when(F.length(data) == 0, F.array().cast("array<int>")).otherwise(
        F.transform(idx, lambda i: F.conv(F.hex(F.substring(data, i + 1, F.lit(1))), 16, 10).cast("int")))
