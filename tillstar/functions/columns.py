"""Column expressions shared by the builders.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time arithmetic works on wall-clock parts of
``timestamp_ntz`` values and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_DECIMAL = "decimal(20,0)"


def date_key(ts: Column) -> Column:
    """``yyyyMMdd`` integer of a date or timestamp; NULL stays NULL."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def key_year(key: Column) -> Column:
    return F.floor(key / 10000).cast("int")


def key_month(key: Column) -> Column:
    return (F.floor(key / 100) % 100).cast("int")


def key_year_month(key: Column) -> Column:
    """``yyyy-MM`` of a ``yyyyMMdd`` integer key."""
    return F.format_string("%04d-%02d", key_year(key), key_month(key))


def year_month(ts: Column) -> Column:
    """``yyyy-MM`` of a date or wall-clock timestamp, without any time-zone conversion."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def minute_number(ts: Column) -> Column:
    """Wall-clock minute count since 1970-01-01 00:00.

    The difference of two minute numbers counts the minute boundaries crossed
    between them (10:00:50 to 10:01:10 is one minute), which is how the
    durations of the star are defined.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 1440 + F.hour(ts).cast("long") * 60 + F.minute(ts).cast("long")
    )


def second_number(ts: Column) -> Column:
    """Wall-clock second count since 1970-01-01 00:00:00."""
    return minute_number(ts) * 60 + F.second(ts).cast("long")


def exact_div(num: Column, den: Column, num_type: str = COUNT_DECIMAL, den_type: str = COUNT_DECIMAL) -> Column:
    """Exact decimal quotient, NULL when the denominator is zero or NULL.

    Inputs are cast to narrow decimals (counts to ``decimal(20,0)``, money to
    ``decimal(22,2)``) so that Spark keeps 18 fractional digits; rounding the
    result half away from zero then matches rounding the true rational value.
    """
    return F.try_divide(num.cast(num_type), den.cast(den_type))


MONEY_SUM = "decimal(22,2)"
TENTHS_SUM = "decimal(21,1)"


def double_ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as IEEE double division (NULL when ``den`` is 0 or NULL)."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def rounded(x: Column, digits: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(x, digits).cast("double")


def ratio(num: Column, den: Column, digits: int, num_type: str = COUNT_DECIMAL, den_type: str = COUNT_DECIMAL) -> Column:
    """``num / den`` rounded half away from zero to ``digits``, as double."""
    return rounded(exact_div(num, den, num_type, den_type), digits)


def is_blank(text: Column) -> Column:
    """True when text is NULL or only white space, no-break spaces included."""
    return text.isNull() | text.rlike(WHITE_ONLY)


# Only white space: ASCII blanks and line breaks plus Unicode separators such
# as the no-break space.
WHITE_ONLY = r"^[\s\p{Z}]*$"
WHITE_RUN = r"[\s\p{Z}]+"
#: Blanks, tabs, line breaks and no-break spaces at either end.
OUTER_WHITE = r"^[\s\x{A0}\x{2007}\x{202F}]+|[\s\x{A0}\x{2007}\x{202F}]+$"


def normalize_text(text: Column) -> Column:
    """Lower-case text with white space runs collapsed and ends trimmed."""
    return F.lower(F.trim(F.regexp_replace(text, WHITE_RUN, " ")))


def is_set(text: Column) -> Column:
    """A text value counts as set when it is neither NULL nor empty."""
    return text.isNotNull() & (text != F.lit(""))


def key_text(c: Column) -> Column:
    """Decimal text of an id, the form offending keys are reported in."""
    return c.cast("string")


def key_in_months(key: Column, months) -> Column:
    """``yyyyMMdd`` key falls in one of the ``yyyy-MM`` months, as key ranges a scan can use."""
    cond = None
    for m in months:
        y, mo = int(m[:4]), int(m[5:7])
        c = key.between(y * 10000 + mo * 100 + 1, y * 10000 + mo * 100 + 31)
        cond = c if cond is None else cond | c
    return cond


def key_in_years_months(key: Column, years, first_month: int, last_month: int) -> Column:
    """Key in months ``first_month``..``last_month`` of any of ``years``, as key ranges."""
    cond = None
    for y in years:
        c = key.between(y * 10000 + first_month * 100 + 1, y * 10000 + last_month * 100 + 31)
        cond = c if cond is None else cond | c
    return cond
