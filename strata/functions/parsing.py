"""Strict text-to-number parsing and the access-log line pattern.

Spark's own casts are lenient in ways the jobs must not be: ``'1.5'`` casts to the
integer 1 and ``'1d'`` to the double 1.0. The helpers below accept a value only when
the whole text has the expected shape, then cast with ``try_cast`` so that values out of
range become null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer, nothing else (\z: end of input, no newline).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# A decimal number with optional sign, point and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Common Log Format with numeric bytes, as the request parser accepts it:
# host, ' - - [', time, ' ', zone offset, '] "', upper-case method, path, HTTP/d.d,
# status digits and byte digits, over the whole untrimmed line.
LOG_LINE_PATTERN = (
    r'^(\S+) - - \[(\S+) [+-][0-9]+\] "([A-Z]+) (\S+) HTTP/[0-9]\.[0-9]" ([0-9]+) ([0-9]+)\z'
)

# Wall-clock time of a log line; the zone offset is ignored.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column | str) -> Column:
    """``text`` as a bigint if it is an optionally signed integer fitting 64 bits, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def strict_double(text: Column | str) -> Column:
    """``text`` as a finite double if it is a decimal number, else null."""
    t = _col(text)
    d = t.try_cast("double")
    return F.when(
        t.rlike(DECIMAL_TEXT) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d
    )


def wall_clock(text: Column | str, fmt: str = LOG_TIME_FORMAT) -> Column:
    """Parse ``text`` as a zone-less timestamp; null when it names no real date or time.

    ``try_to_timestamp`` guards the ANSI-strict ``to_timestamp_ntz`` so that an
    impossible date (31 June) yields null; the value itself comes from the zone-less
    parser, so daylight-saving gaps of the session zone cannot shift it.
    """
    t = _col(text)
    return F.when(
        F.try_to_timestamp(t, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(t, F.lit(fmt))
    )


def require(usable: Column | str, what: str) -> Column:
    """A condition that is true for usable rows and fails the job on the first other.

    Used by the parsers' ``strict`` mode: ``df.where(require("_usable", "log line"))``.
    """
    u = F.col(usable) if isinstance(usable, str) else usable
    return F.assert_true(u, F.lit(f"unusable {what}")).isNull()
