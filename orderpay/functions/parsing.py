"""Text-to-type rules for the landed feeds, as native Spark expressions.

The rules are stricter than Spark's casts: a value that does not have the
expected shape becomes NULL instead of being read leniently (``1,5`` is not a
price, ``14/03/2025 10:22`` and a bare date are not times).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal with an optional sign and a '.' point.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A whole number with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# ISO date and time, ' ' or 'T' between them, optional fraction, optional zone.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# A noncharacter, which no text may contain, stands for separators outside quotes.
BETWEEN_FIELDS = "\uffff"

MONEY = "decimal(12,2)"


def without_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def parse_money_text(text: Column) -> Column:
    """Decimal text rounded half-up to cents; other text or 10^10 and above give NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(MONEY))


def parse_integer_text(text: Column) -> Column:
    """Whole-number text as BIGINT; anything else (or overflow) gives NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_timestamp_text(text: Column) -> Column:
    """ISO date-time text as an instant; without a zone it is read as UTC.

    Once the text has the ISO shape, it carries a zone exactly when it ends in
    'Z' or its sixth character from the end is a sign ('±hh:mm'); a missing
    zone gets an explicit 'Z', which makes the result independent of the
    session time zone.
    """
    sign = F.substring(text, -6, 1)
    has_zone = F.endswith(text, F.lit("Z")) | (sign == F.lit("+")) | (sign == F.lit("-"))
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_TEXT), zoned.try_cast("timestamp"))


def money_from_number(value: Column) -> Column:
    """A JSON number (read as DOUBLE) as cents, rounded half-up on its shortest decimal form.

    NaN, infinities and magnitudes of 10^10 or more give NULL.
    """
    return value.try_cast(MONEY)


def split_outside_quotes(text: Column, sep: str = ";") -> Column:
    """Fields of a ``sep``-separated line, splitting only outside double quotes, quotes removed."""
    if len(sep) != 1 or sep == '"':
        raise ValueError("the separator must be one character other than a double quote")
    plain = F.split(text, re.escape(sep), -1)
    # Every second piece between double quotes lies inside them; a last quote without a partner opens one more.
    pieces = F.transform(
        F.split(text, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, sep, BETWEEN_FIELDS)).otherwise(piece)
    )
    return F.when(F.instr(text, '"') == 0, plain).otherwise(F.split(F.array_join(pieces, ""), BETWEEN_FIELDS, -1))


def evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns`` so that each is computed once per row, even under later filters.

    The columns come out of a one-element generator: Spark does not push a
    filter that refers to a generator's output below it, so a filter on a
    value derived from them (such as a line's quarantine reason) does not
    re-run the parse inside the filter.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))
