"""Encode doubles as scaled integers so their sums can be subtracted without rounding error."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

# Binary exponents per band. Doubles in a band share a scale factor and fit in 64-bit integers.
BAND_BITS = 8
PRECISION_BITS = 53


class Part(NamedTuple):
    """SQL for one band: ``amount`` encodes a value and ``worth`` decodes the sum in ``name``."""

    name: str
    amount: str
    worth: str


def split_by_magnitude(df: DataFrame, column: str) -> list[Part]:
    """Return one part per magnitude band present in the column (always fewer than 300).

    Positive infinity, negative infinity and NaN each get their own band and are only counted.
    """
    is_finite = f"abs({column}) < double('inf')"
    band_sql = (
        f"IF({is_finite}, floor(log2(abs({column})) / {BAND_BITS}), double({column}))"
    )
    bands = [
        band
        for (band,) in df.selectExpr(band_sql).distinct().collect()
        if band is not None
    ]
    parts = []
    for index, band in enumerate(
        sorted(bands, key=lambda band: (math.isnan(band), band))
    ):
        name = f"part{index}"
        if math.isfinite(band):
            # Scale in two steps because the full factor may be outside the range of a double.
            half_exp = int(band) * BAND_BITS // 2
            encode_sql = f"CAST({column} * pow(2, {-half_exp}) * pow(2, {PRECISION_BITS - half_exp}) AS bigint)"
            decode_sql = f"double({name}) * pow(2, {half_exp - PRECISION_BITS}) * pow(2, {half_exp})"
        else:
            encode_sql = "1"
            decode_sql = f"IF({name} > 0, double('{band}'), 0)"
        band_value_sql = f"IF({band_sql} = double('{band}'), {encode_sql}, NULL)"
        parts.append(Part(name, f"CAST({band_value_sql} AS decimal(22,0))", decode_sql))
    return parts
