"""Column expressions for the loosely typed text the sources deliver.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never fail on bad input: a value that does not parse
becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from a delivered class list before splitting it.
CLASS_LIST_PUNCTUATION = r"[\[\]']"
# Separator between codes of a delivered class list: a comma and any spaces.
CLASS_LIST_SEPARATOR = r",\s*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def digits_int(c: Column | str, trim: bool = True) -> Column:
    """An int when the (trimmed) text is only ASCII digits, else NULL."""
    t = strip_ws(c) if trim else _col(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def day_month_year(c: Column | str) -> Column:
    """Date from ``d/M/yyyy`` text (one- or two-digit day and month)."""
    return F.try_to_date(_col(c), "d/M/yyyy")


def strict_day_month_year(c: Column | str) -> Column:
    """Date from ``dd/MM/yyyy`` text."""
    return F.try_to_date(_col(c), "dd/MM/yyyy")


def class_list(c: Column | str) -> Column:
    """Split a delivered class list such as ``['ENER', 'PHYS']``.

    Brackets and single quotes are removed, then the text is split at each
    comma and the spaces after it: ``[]`` gives ``['']`` and a bare code
    gives a one-element list.
    """
    return F.split(F.regexp_replace(_col(c), CLASS_LIST_PUNCTUATION, ""), CLASS_LIST_SEPARATOR)


def class_list_text(c: Column | str) -> Column:
    """Write a class array back as ``['A', 'B']``."""
    return F.concat(F.lit("['"), F.array_join(_col(c), "', '"), F.lit("']"))


def empty_as_blank_class(c: Column | str) -> Column:
    """A native empty class array becomes ``['']``, as ``[]`` does in text."""
    c = _col(c)
    return F.when(F.size(c) == 0, F.array(F.lit(""))).otherwise(c)


def period_label(year: Column | str, quarter: Column | str) -> Column:
    """``2020.1`` style label of a year and quarter."""
    return F.concat_ws(".", _col(year).cast("string"), _col(quarter).cast("string"))


def period_index(year: Column | str, quarter: Column | str) -> Column:
    """Consecutive quarter number, ``year * 4 + quarter - 1``."""
    return _col(year) * 4 + _col(quarter) - 1
