"""Column expressions shared by the table jobs (all built-in Spark functions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut(s: Column, lead: int, trail: int = 0) -> Column:
    """Drop ``lead`` leading and ``trail`` trailing characters (code points).

    Equals Python's ``s[lead:len(s) - trail]`` and gives the empty string when
    ``s`` is too short; null stays null.
    """
    length = F.greatest(F.length(s) - F.lit(lead + trail), F.lit(0))
    return s.substr(F.lit(lead + 1), length)


def strip_space(s: Column) -> Column:
    """Remove outer Unicode white space (U+00A0 included)."""
    return F.regexp_replace(s, r"(?U)^\s+|\s+\z", "")


def parse_integer(s: Column, pattern: str = r"^[+-]?[0-9]+\z", to: str = "bigint") -> Column:
    """The value of ``s`` when it is an ASCII integer that fits ``to``, else null."""
    return F.when(s.rlike(pattern), s.try_cast(to))


def term(s: Column) -> Column:
    """A search term as compared across crawls: outer white space removed."""
    return strip_space(s)
