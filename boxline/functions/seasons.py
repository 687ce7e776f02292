"""Season arithmetic: ending years, labels and season years of dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season_label(end_year: Column) -> Column:
    """'YYYY-YY' label of a season from its ending year: 2000 gives '1999-00'."""
    return F.format_string("%04d-%02d", end_year - 1, F.pmod(end_year, F.lit(100)))


def season_year_of_date(date: Column) -> Column:
    """Ending year of the season a date falls in: its year, plus one from October on."""
    return (F.year(date) + (F.month(date) >= 10).cast("int")).cast("int")


def season_end_year(label: Column) -> Column:
    """Ending year of a 'YYYY-YY' label: the first year plus one."""
    return (F.substring(label, 1, 4).cast("int") + 1).cast("int")


def seasons_between(start_year: int, end_year: int) -> Column:
    """Labels of the seasons ending in ``start_year`` .. ``end_year`` inclusive, one row each."""
    if end_year < start_year:
        raise ValueError(f"season range is reversed: {start_year} > {end_year}")
    return F.explode(F.transform(F.sequence(F.lit(start_year), F.lit(end_year)), season_label))
