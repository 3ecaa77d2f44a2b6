"""Text forms of values, as the sync service receives them.

Payloads carry every value as text. Integers are plain decimals, doubles the
shortest decimal that reads back to the same value (always with a fraction digit,
never in exponent form), timestamps ``yyyy-MM-dd HH:mm:ss.f`` with trailing
fraction zeros removed but at least one digit kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# yyyy-MM-dd HH:mm:ss with an optional fraction of one to nine digits.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def _strip_fraction_zeros(frac: Column) -> Column:
    trimmed = F.regexp_replace(frac, "0+$", "")
    return F.when(trimmed == "", F.lit("0")).otherwise(trimmed)


def _plain_from_exponent(parts: Column) -> Column:
    """``[mantissa, exponent]`` of Java's exponent form to plain notation."""
    mantissa, exp = parts[0], parts[1].cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mantissa, "[-.]", "")
    padded = F.rpad(digits, F.greatest(exp + 1, F.length(digits)), "0")
    big = F.concat(
        sign,
        F.substring(padded, F.lit(1), exp + 1),
        F.lit("."),
        _strip_fraction_zeros(F.substring(padded, exp + 2, F.lit(400))),
    )
    small = F.concat(sign, F.lit("0."), _strip_fraction_zeros(F.concat(F.repeat(F.lit("0"), -exp - 1), digits)))
    return F.when(exp >= 0, big).otherwise(small)


def double_text(c: Column) -> Column:
    """Shortest round-trip decimal of a double in plain notation (``2.87``, ``1.0``).

    Java writes values from 1e7 up and below 1e-3 in exponent form; only those
    take the longer path, which binds the split parts once through a lambda."""
    s = c.cast("string")
    plain = F.transform(F.array(F.split(s, "E")), _plain_from_exponent)[0]
    return F.when(s.contains("E") & ~s.contains("Infinity"), plain).otherwise(s)


def timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` without trailing fraction zeros, at least one digit."""
    s = c.cast("timestamp_ntz").cast("string")
    return F.when(s.contains("."), s).otherwise(F.concat(s, F.lit(".0")))


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a column of any non-binary type."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BinaryType):
        return F.try_validate_utf8(F.decode(c, "UTF-8"))
    return c.cast("string")


def parse_strict_timestamp(s: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` text; anything else gives NULL."""
    return F.when(s.rlike(_TIMESTAMP_TEXT), s.try_cast("timestamp_ntz")).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )


def is_timestamp_text(s: Column) -> Column:
    """True when ``s`` is a valid ``yyyy-MM-dd HH:mm:ss[.fraction]`` time."""
    return s.rlike(_TIMESTAMP_TEXT) & s.try_cast("timestamp_ntz").isNotNull()


def is_integer_text(s: Column) -> Column:
    """True when ``s`` is an optional minus sign and digits that fit an int."""
    return s.rlike(r"^-?[0-9]+$") & s.try_cast("int").isNotNull()


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ (or DATE, for a ``date``) literal, independent of time zones."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    if isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast("date")
    return F.lit(str(value)).cast("timestamp_ntz")
