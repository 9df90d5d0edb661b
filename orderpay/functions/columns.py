"""Column expressions for order value, payment outcome and calendar fields.

All are native Spark expressions, so they stay inside whole-stage code
generation and can be pushed to the scan where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_total(price: str = "valor_unitario", quantity: str = "quantidade") -> Column:
    """Exact order-row value: unit price times quantity.

    With a DECIMAL(12,2) price and a BIGINT quantity the result is
    DECIMAL(33,2), so no rounding happens. NULL when either factor is NULL.
    """
    return F.col(price) * F.col(quantity)


def fraud_flag(struct: str = "avaliacao_fraude") -> Column:
    """The anti-fraud flag lifted out of its struct; NULL when the struct is NULL."""
    return F.col(struct).getField("status_fraude")


def fraud_score(struct: str = "avaliacao_fraude") -> Column:
    """The anti-fraud score lifted out of its struct; NULL when the struct is NULL."""
    return F.col(struct).getField("score_fraude")


def declined(status: str = "status") -> Column:
    """True for a declined attempt. A NULL status yields NULL, so a filter drops it."""
    return F.col(status) == F.lit(False)


def not_flagged(flag: Column | None = None) -> Column:
    """True unless the anti-fraud check flagged the payment.

    A false flag, a NULL flag and a NULL assessment all qualify. Written as a
    disjunction rather than coalesce so that Parquet scans can push it down.
    """
    flag = fraud_flag() if flag is None else flag
    return flag.isNull() | (flag == F.lit(False))


def year_bounds(year: int | Column, tz: str | None = "UTC") -> tuple[Column, Column]:
    """Instants that open the given calendar year and the next one, in ``tz``.

    ``tz=None`` uses the session time zone. With a literal year both bounds
    fold to timestamp literals, which the Parquet reader uses to skip row groups.
    """
    y = F.lit(year) if isinstance(year, int) else year
    zero = F.lit(0)
    one = F.lit(1)
    args = [] if tz is None else [F.lit(tz)]
    start = F.make_timestamp(y, one, one, zero, zero, zero, *args)
    end = F.make_timestamp(y + one, one, one, zero, zero, zero, *args)
    return start, end


def year_range(ts: str, year: int | None = None, tz: str | None = "UTC") -> Column:
    """``ts`` falls in the calendar year ``year`` (half-open range); NULL never does.

    ``year=None`` takes the calendar year of the query's start time in ``tz``
    (or the session zone when ``tz`` is None); Spark evaluates the start time
    once per query, so every row sees the same year.
    """
    if year is None:
        now = F.current_timestamp()
        current = F.year(now) if tz is None else F.year(wall_clock_expr(now, tz))
        start, end = year_bounds(current, tz)
    else:
        start, end = year_bounds(int(year), tz)
    col = F.col(ts)
    return (col >= start) & (col < end)


def wall_clock_expr(ts: Column, tz: str) -> Column:
    """Local date-time of the instant ``ts`` in zone ``tz``, as TIMESTAMP_NTZ.

    Independent of the session time zone, so calendar fields derived from it
    are stable wherever the job runs.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))


def wall_clock(ts: str, tz: str = "UTC") -> Column:
    """Local date-time of the timestamp column ``ts`` in zone ``tz``."""
    return wall_clock_expr(F.col(ts), tz)


def calendar_year(ts: str, tz: str = "UTC") -> Column:
    """Calendar year of the instant in zone ``tz``, as INT."""
    return F.year(wall_clock(ts, tz))


def calendar_date(ts: str, tz: str = "UTC") -> Column:
    """Calendar date of the instant in zone ``tz``."""
    return F.to_date(wall_clock(ts, tz))


def month_start(ts: str, tz: str = "UTC") -> Column:
    """First day of the calendar month of the instant in zone ``tz``, as DATE."""
    return F.trunc(calendar_date(ts, tz), "month")


def normalized_id(col: str) -> Column:
    """Order id without surrounding white space and in lower case."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


# Accented upper-case letters of Portuguese and the letters they fold to.
ACCENTED = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
FOLDED = "AAAAEEIOOOUUC"


def method_key(col: str = "forma_pagamento") -> Column:
    """Canonical payment method: trimmed, upper case, Portuguese accents folded.

    ``' pix'``, ``'Pix'`` and ``'PIX '`` become ``PIX``; ``'CARTÃO_CRÉDITO'``
    becomes ``CARTAO_CREDITO``. NULL stays NULL.
    """
    return F.translate(F.upper(F.trim(F.col(col))), ACCENTED, FOLDED)
