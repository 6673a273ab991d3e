"""Decoding of client birth numbers and date arithmetic for ages and tenures.

A birth number is ``YYMMDD``; women have 50 added to the month. The century
is not stored: a two-digit year above the pivot (25) is read as 19YY and
otherwise as 20YY. Stray blanks are trimmed and a five-digit number is taken
to have lost its leading zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years above this value belong to the 1900s.
CENTURY_PIVOT = 25

# Age bands: (lowest age in the band, label). Ages below 18, negative ones
# included, are "Under 18".
AGE_BANDS = (
    (65, "65+"),
    (55, "55-64"),
    (45, "45-54"),
    (35, "35-44"),
    (25, "25-34"),
    (18, "18-24"),
)
YOUNGEST_BAND = "Under 18"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded_birth_number(birth_number: Column | str = "birth_number") -> Column:
    """Trimmed birth number, with a leading zero restored on five digits."""
    bn = F.trim(_col(birth_number))
    return F.when(bn.rlike(r"^[0-9]{5}$"), F.concat(F.lit("0"), bn)).otherwise(bn)


def birth_date(birth_number: Column | str = "birth_number",
               pivot: int = CENTURY_PIVOT) -> Column:
    """Birth date decoded from a birth number; NULL when it is not a real date."""
    p = padded_birth_number(birth_number)
    yy = F.substring(p, 1, 2).try_cast("int")
    mm = F.substring(p, 3, 2).try_cast("int")
    dd = F.substring(p, 5, 2).try_cast("int")
    year = F.when(yy > pivot, yy + 1900).otherwise(yy + 2000)
    month = F.when(mm > 50, mm - 50).otherwise(mm)
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), dd.cast("string"))
    return F.when(p.rlike(r"^[0-9]{6}$"), F.try_to_date(text, "y-M-d"))


def gender(birth_number: Column | str = "birth_number") -> Column:
    """``female`` when the month field reads as 50 or more, else ``male``."""
    mm = F.substring(padded_birth_number(birth_number), 3, 2).try_cast("int")
    return F.when(mm >= 50, "female").otherwise("male")


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Whole years from ``start`` to ``end``, counted like an age.

    A 29 February anniversary completes on 1 March in non-leap years.
    """
    s, e = _col(start), _col(end)
    before_anniversary = ((F.month(e) < F.month(s))
                          | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))))
    return (F.year(e) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def age_bucket(age: Column | str) -> Column:
    """Age band label for an age in completed years; NULL stays NULL."""
    a = _col(age)
    expr = None
    for low, label in AGE_BANDS:
        expr = F.when(a >= low, label) if expr is None else expr.when(a >= low, label)
    return expr.when(a.isNotNull(), YOUNGEST_BAND)


def as_date(value: str | dt.date | Column | None) -> Column:
    """A date literal from an ISO string or date; today's date if ``None``."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_text(date: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(date), "yyyy-MM")


def month_index(date: Column | str) -> Column:
    """Months since year 0 (``12 * year + month - 1``), for calendar month arithmetic."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d) - 1


def month_name(index: Column | str) -> Column:
    """``yyyy-MM`` text of a :func:`month_index`."""
    i = _col(index)
    return F.date_format(F.make_date(F.floor(i / 12).cast("int"), i % 12 + 1, F.lit(1)), "yyyy-MM")
