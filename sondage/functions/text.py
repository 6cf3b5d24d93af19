"""Rendering cell values as text, with Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_number_text(x: Column) -> Column:
    """A double as the shortest decimal that reads back as it, without exponent.

    Spark prints doubles outside [1e-3, 1e7) in scientific notation ('1.0E7'); this shifts the
    decimal point of that text instead, so 1e7 becomes '10000000.0' and 1e-4 '0.0001'. At least
    one digit always follows the point. NaN and infinities keep Spark's spelling.
    """
    s = x.cast("string")
    sign = F.regexp_extract(s, _SCIENTIFIC, 1)
    digits = F.concat(F.regexp_extract(s, _SCIENTIFIC, 2), F.regexp_extract(s, _SCIENTIFIC, 3))
    exp = F.regexp_extract(s, _SCIENTIFIC, 4).try_cast("int")
    significant = F.regexp_replace(digits, "0+$", "")
    int_len = exp + F.lit(1)
    int_part = F.when(F.length(digits) <= int_len, F.rpad(digits, int_len, "0")).otherwise(
        F.substring(digits, F.lit(1), int_len)
    )
    frac_rest = F.regexp_replace(F.substr(digits, int_len + F.lit(1)), "0+$", "")
    frac_part = F.when(F.length(digits) <= int_len, F.lit("0")).otherwise(
        F.when(frac_rest == F.lit(""), F.lit("0")).otherwise(frac_rest)
    )
    positive_exp = F.concat(sign, int_part, F.lit("."), frac_part)
    negative_exp = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), significant)
    return F.when(~s.rlike(_SCIENTIFIC), s).when(exp >= 0, positive_exp).otherwise(negative_exp)


def marked_text(c: Column, dtype: DataType) -> Column:
    """A cell as text that tells its length, so that no other row of cells gives the same joined text; NULL stays NULL."""
    if isinstance(dtype, (DoubleType, FloatType)):
        c = c + F.lit(0.0)  # -0.0 is the same number as 0.0
    text = c.cast("string")
    return F.concat(F.length(text).cast("string"), F.lit(":"), text)


def value_text(c: Column, dtype: DataType) -> Column:
    """A cell as text: strings as stored, integers in digits, doubles as plain decimals.

    NaN is not a value and gives NULL, like NULL itself.
    """
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), plain_number_text(c.cast("double")))
    return c.cast("string")
