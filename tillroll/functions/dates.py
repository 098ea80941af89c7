"""Invoice date cleaning and calendar parts.

Invoice dates arrive as typed text in several layouts. They are parsed with anchored
regular expressions and assembled with ``try_make_timestamp_ntz``, so the session time zone
never shifts a wall-clock value and an impossible date (30 February) becomes null instead of
failing the job or rolling into the next month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layouts, tried in this order; the whole trimmed text must match.
# Month, day and hour take one or two digits; minutes and seconds exactly two.
DATE_FORMS = [
    ("M/D/YY H:MM", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}$"),
    ("M/D/YYYY H:MM", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"),
    ("YYYY-MM-DD H:MM:SS", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"),
]

# Two-digit years below this value are 20xx, the others 19xx (so 70..99 mean 1970..1999).
CENTURY_PIVOT = 70


# Characters removed from both ends of a date text before matching.
OUTER_SPACE = " \t\n\r\f\u000b"


def _strip_outer_space(text: Column) -> Column:
    return F.trim(text, F.lit(OUTER_SPACE))


def _first_match(text: Column, values: list) -> Column:
    s = _strip_outer_space(text)
    expr = None
    for value, (_, pattern) in zip(values, DATE_FORMS):
        cond = s.rlike(pattern)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def date_form(text: Column) -> Column:
    """Index (1, 2 or 3) of the first layout the trimmed text matches, else null."""
    return _first_match(text, [1, 2, 3])


def date_form_name(text: Column) -> Column:
    """Name of the first layout the trimmed text matches, else null."""
    return _first_match(text, [name for name, _ in DATE_FORMS])


def normalize_timestamps(text: Column) -> Column:
    """Parse a mixed-layout invoice date into ``timestamp_ntz``; null when it names no time.

    The layout (at most three anchored matches) and the split into numeric parts are computed
    once per row and bound to a lambda variable, so every use below reads them instead of
    re-running the regular expressions. That matters where Spark does not eliminate common
    subexpressions, as in a null filter pushed below the projection or a grouping key.
    """
    packed = F.array(
        F.struct(date_form(text).alias("form"), F.split(_strip_outer_space(text), r"[/ :-]").alias("parts"))
    )

    def build(row: Column) -> Column:
        form, parts = row["form"], row["parts"]

        def part(i: int) -> Column:
            return F.try_element_at(parts, F.lit(i)).try_cast("int")

        two_digit = part(3)
        year = (
            F.when(form == 1, F.when(two_digit < CENTURY_PIVOT, two_digit + 2000).otherwise(two_digit + 1900))
            .when(form == 2, part(3))
            .when(form == 3, part(1))
        )
        month = F.when(form == 3, part(2)).otherwise(part(1))
        day = F.when(form == 3, part(3)).otherwise(part(2))
        hour = part(4)
        minute = part(5)
        second = F.when(form == 3, part(6)).otherwise(F.lit(0))
        in_range = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
        return F.when(
            form.isNotNull() & in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
        )

    return F.try_element_at(F.transform(packed, build), F.lit(1)).cast("timestamp_ntz")


def date_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day of month, hour and minute of a timestamp, as bigint."""
    return {
        "year": F.year(ts).cast("bigint"),
        "month": F.month(ts).cast("bigint"),
        "day": F.dayofmonth(ts).cast("bigint"),
        "hour": F.hour(ts).cast("bigint"),
        "minute": F.minute(ts).cast("bigint"),
    }


def weekday_number(ts: Column) -> Column:
    """Day of the week counted from Sunday as 0 to Saturday as 6."""
    return (F.dayofweek(ts) - 1).cast("bigint")


def local_time(value: datetime) -> Column:
    """A parameter without time zone as a literal that no session zone shifts."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def lookback(as_of: Column, hours: int | Column) -> Column:
    """``as_of`` moved back by a number of hours."""
    h = hours if isinstance(hours, Column) else F.lit(int(hours))
    return F.timestamp_add("HOUR", -h, as_of)
