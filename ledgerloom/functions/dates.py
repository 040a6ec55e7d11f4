"""Time, period and recency expressions.

Times are zone-less wall-clock values (``timestamp_ntz``). Periods are ``YYYYMM`` month
codes or ``YYYY00`` for a whole year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_blank

# Arabic time-of-day marks used by store APIs: U+0645 (meem) is PM, U+0635 (sad) is AM.
ARABIC_PM = "م"
ARABIC_AM = "ص"

_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})(?::(\d{2}))?(?: ?([AP]M))?$"
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?(?: ?([AP]M))?$"


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def month_code(ts: Column) -> Column:
    """``YYYYMM`` of a timestamp; NULL stays NULL."""
    return F.date_format(ts, "yyyyMM")


def _wall_clock_text(raw: Column) -> Column:
    s = F.regexp_replace(raw, ARABIC_PM, " PM")
    s = F.regexp_replace(s, ARABIC_AM, " AM")
    s = F.regexp_replace(s, r"\|", " ")
    s = F.regexp_replace(s, "T", " ")
    # zone: Z or +hh:mm / -hhmm / +hh right after the time, before any AM/PM mark
    s = F.regexp_replace(s, r"(\d{1,2}:\d{2}(?::\d{2})?(?:\.\d+)?)\s*(?:Z|[+-]\d{2}(?::?\d{2})?)", "$1")
    s = F.regexp_replace(s, r"(\d{1,2}:\d{2}:\d{2})\.\d+", "$1")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.upper(F.trim(s))


def _from_parts(text: Column, pattern: str, y: int, mo: int, d: int) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    hour = part(4).cast("int")
    mark = part(7)
    hour24 = (F.when(mark == "", hour)
              .when((hour < 1) | (hour > 12), F.lit(None).cast("int"))
              .when(mark == "AM", F.when(hour == 12, F.lit(0)).otherwise(hour))
              .otherwise(F.when(hour == 12, F.lit(12)).otherwise(hour + 12)))
    second = F.when(part(6) == "", F.lit(0)).otherwise(part(6).cast("int"))
    stamp = F.try_make_timestamp_ntz(part(y).cast("int"), part(mo).cast("int"), part(d).cast("int"),
                                     hour24, part(5).cast("int"), second)
    return F.when(text.rlike(pattern), stamp)


def parse_wall_clock(raw: Column) -> Column:
    """Parse store time text into a zone-less wall-clock timestamp, or NULL.

    Offsets and fractions are dropped, not converted; ``T`` becomes a space; Arabic
    marks become AM/PM (12 AM is hour 0). Accepted: ``YYYY-MM-DD HH:MM[:SS]`` and
    ``DD/MM/YYYY HH:MM[:SS]``, each with an optional AM/PM.
    """
    text = _wall_clock_text(raw)
    return F.coalesce(_from_parts(text, _ISO, 1, 2, 3), _from_parts(text, _DAY_FIRST, 3, 2, 1))


def wall_clock_ok(raw: Column, parsed: Column) -> Column:
    """True when the value was blank or parsed."""
    return is_blank(raw) | parsed.isNotNull()


def period_year(period: Column) -> Column:
    return F.when(F.length(period) == 6, F.substring(period, 1, 4))


def period_month(period: Column) -> Column:
    return F.when(F.length(period) == 6, F.substring(period, 5, 2))


def period_bounds(period: Column) -> tuple[Column, Column]:
    """Half-open ``[start, end)`` dates of a month or whole-year period code."""
    year = period_year(period)
    month = period_month(period)
    yearly = month == "00"
    start = F.try_to_date(F.concat_ws("-", year, F.when(yearly, F.lit("01")).otherwise(month), F.lit("01")),
                          "yyyy-MM-dd")
    end = F.add_months(start, F.when(yearly, F.lit(12)).otherwise(F.lit(1)))
    return start, end


def recency_priority(latest: Column, as_of: Column) -> Column:
    """'high' within 30 days of ``as_of``, 'medium' within 90 (both inclusive), else 'low'."""
    return (F.when(latest >= as_of - F.expr("INTERVAL 30 DAYS"), F.lit("high"))
            .when(latest >= as_of - F.expr("INTERVAL 90 DAYS"), F.lit("medium"))
            .otherwise(F.lit("low")))


_YMD = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_DMY = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$"


def normalize_dates(raw: Column) -> Column:
    """Parse date text, or NULL: ``YYYY-MM-DD`` (year first is always year-month-day),
    ``DD/MM/YYYY`` or ``DD-MM-YYYY`` (day first keeps its year), or a time stamp that
    :func:`parse_wall_clock` reads, its time dropped. Other formats are rejected."""
    text = F.trim(raw)

    def parts(pattern: str, y: int, m: int, d: int) -> Column:
        def g(i: int) -> Column:
            return F.regexp_extract(text, pattern, i).cast("int")

        return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(g(y), g(m), g(d), F.lit(0), F.lit(0), F.lit(0)))

    stamp = F.coalesce(parts(_YMD, 1, 2, 3), parts(_DMY, 3, 2, 1), parse_wall_clock(raw))
    return stamp.cast("date")


def written_date(raw: Column) -> Column:
    """The date a value is written with: alone, or before a time that :func:`parse_wall_clock`
    reads. Slashed dates are day first, dashed ones year first; anything else is NULL."""
    text = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    alone = text.rlike(r"^(\d{4}-\d{1,2}-\d{1,2}|\d{1,2}/\d{1,2}/\d{4})$")
    return parse_wall_clock(F.when(alone, F.concat(text, F.lit(" 00:00"))).otherwise(raw)).cast("date")


MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def period_calendar(spark, first_year: int, as_of: dt.date, years_ahead: int = 2):
    """The period dimension: per year from ``first_year`` to ``as_of``'s year plus
    ``years_ahead``, the yearly code ``YYYY00`` labelled ``YYYY-00 (Yearly)`` and the twelve
    month codes labelled like ``YYYY-01 (Jan)``."""
    last = as_of.year + years_ahead
    years = spark.range(first_year, last + 1).select(F.col("id").cast("int").alias("year"))
    months = years.select("year", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("month"))
    labels = F.array(*[F.lit(x) for x in MONTH_LABELS])
    label = F.when(F.col("month") == 0, F.lit("Yearly")).otherwise(F.element_at(labels, F.col("month")))
    return months.select(F.format_string("%04d%02d", "year", "month").alias("period"), "year", "month",
                         F.format_string("%04d-%02d (%s)", F.col("year"), F.col("month"), label).alias("label"))
