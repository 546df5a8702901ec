"""Scalar and aggregate column expressions.

Everything here is composed of ``pyspark.sql.functions`` so that it stays
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, abbreviated and in full, as accepted in report headers.
MONTH_NAMES = (
    ("jan", "january"),
    ("feb", "february"),
    ("mar", "march"),
    ("apr", "april"),
    ("may", "may"),
    ("jun", "june"),
    ("jul", "july"),
    ("aug", "august"),
    ("sep", "september"),
    ("oct", "october"),
    ("nov", "november"),
    ("dec", "december"),
)

_MONTH_LABEL = r"^([A-Za-z]+)-([0-9]{4})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(year: str | Column, month: int | Column) -> Column:
    """First day of ``month`` (1 to 12) of ``year`` as a date."""
    m = F.lit(month) if isinstance(month, int) else month
    return F.make_date(_col(year), m, F.lit(1))


def month_from_label(label: str | Column) -> Column:
    """Date of a header label such as ``Jan-2021``, ``jan-2021`` or ``January-2021``.

    Labels of any other form give NULL. Case and outer white space are ignored.
    """
    text = F.trim(_col(label))
    name = F.lower(F.regexp_extract(text, _MONTH_LABEL, 1))
    year = F.regexp_extract(text, _MONTH_LABEL, 2)
    lookup = F.create_map(
        *[x for j, names in enumerate(MONTH_NAMES, start=1) for n in dict.fromkeys(names) for x in (F.lit(n), F.lit(j))]
    )
    number = F.element_at(lookup, name)
    return F.when(text.rlike(_MONTH_LABEL) & number.isNotNull(), F.make_date(year.cast("int"), number, F.lit(1)))


def four_digit_year(value: str | Column) -> Column:
    """The trimmed value as an int when it is exactly four digits, else NULL."""
    t = F.trim(_col(value))
    return F.when(t.rlike(r"^[0-9]{4}\z"), t.cast("int"))


def filled(value: str | Column) -> Column:
    """True when the text is neither NULL nor empty after trimming."""
    v = _col(value)
    return v.isNotNull() & (F.trim(v) != F.lit(""))


def strict_sum(value: str | Column) -> Column:
    """Sum that is NULL as soon as one summed value is NULL.

    Spark's ``sum`` skips NULLs; a report total with a missing part is unknown.
    """
    v = _col(value)
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(v))


def share(part: str | Column, total: str | Column) -> Column:
    """``part / total`` as a double, NULL when the total is 0 or either is NULL."""
    return F.try_divide(_col(part).cast("double"), F.nullif(_col(total).cast("double"), F.lit(0.0)))


def days_after_year_end(year: str | Column, instant: str | Column) -> Column:
    """Whole days from the first instant (UTC) of the year after ``year`` to ``instant``.

    The count is truncated toward zero, so a file delivered before the year ended
    gives zero or a negative number.
    """
    start = F.make_timestamp(_col(year) + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    micros = F.unix_micros(_col(instant)) - F.unix_micros(start)
    return (micros / F.lit(86_400_000_000)).cast("long").cast("int")
