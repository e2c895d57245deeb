"""Parsing of raw reading text: timestamps and numeric values.

The loggers write instants in two spellings, both UTC with millisecond
precision.  Both are normalised to one ISO form carrying an explicit zone, so
parsing never depends on the session time zone, and the strict parser rejects
impossible dates such as month 13 or February 30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted timestamp spellings are YYYY-MM-DDTHH:MM:SS.fffZ and
# YYYY-MM-DD HH:MM:SS.fff (both UTC); the second is rewritten into the first.
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


# Whitespace stripped from both ends of raw text before parsing.
BLANKS = " \t\n\r\f\u000b"


def trim_blanks(c: Column) -> Column:
    """Strip leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(BLANKS))


def _iso_z_shape(t: Column) -> Column:
    return (F.length(t) == 24) & (F.substring(t, 11, 1) == "T") & t.endswith("Z")


def _space_shape(t: Column) -> Column:
    return (F.length(t) == 23) & (F.substring(t, 11, 1) == " ")


def _parse_trimmed(t: Column) -> Column:
    # The strict parser checks every digit field; the shape checks pin the
    # separators and the exact length (three fraction digits, nothing after).
    iso = (F.when(_iso_z_shape(t), t)
           .when(_space_shape(t), F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z"))))
    return F.try_to_timestamp(iso, F.lit(_ISO_FORMAT))


def parse_reading_timestamp(text: Column) -> Column:
    """Instant of a raw timestamp, or NULL when it is missing or invalid."""
    return _parse_trimmed(trim_blanks(text))


def timestamp_form(text: Column) -> Column:
    """Which spelling a raw timestamp uses: iso_z, space_utc, null or bad."""
    t = trim_blanks(text)
    parsed = _parse_trimmed(t)
    return (F.when(text.isNull() | (t == ""), F.lit("null"))
            .when(parsed.isNull(), F.lit("bad"))
            .when(_iso_z_shape(t), F.lit("iso_z"))
            .otherwise(F.lit("space_utc")))


def _is_decimal_text(t: Column) -> Column:
    """Optional sign, digits, optional fraction, optional exponent.

    Checked without a regular expression: only sign, digit, point and
    exponent characters, a digit first (after the sign), and a successful
    cast -- which rejects misplaced signs, points and exponents.
    """
    first = F.substring(t, 1, 1)
    lead = F.when(first.isin("+", "-"), F.substring(t, 2, 1)).otherwise(first)
    return ((F.translate(t, "0123456789+-.eE", "") == "")
            & (lead >= "0") & (lead <= "9"))


def parse_finite_double(text: Column) -> Column:
    """Trimmed decimal text as a finite double; anything else is NULL.

    NULL, empty text, NaN, inf, comma decimals and words all give NULL, as do
    numbers too large for a double.
    """
    t = trim_blanks(text)
    v = F.when(_is_decimal_text(t), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def is_junk_value(text: Column) -> Column:
    """Non-NULL value text that is not a finite decimal number."""
    return text.isNotNull() & parse_finite_double(text).isNull()


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, at microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
