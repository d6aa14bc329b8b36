"""Making awkward column names safe to use in SQL and in files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Character map applied to names: comma to dash, percent to "Pct", ampersand to "And", spaces removed.
NAME_MAP = [(",", "-"), ("%", "Pct"), ("&", "And"), (" ", "")]

_NOT_ALNUM = re.compile(r"[^A-Za-z0-9]+")


def name_by_map(name: str) -> str:
    """Apply the character map to one name."""
    for old, new in NAME_MAP:
        name = name.replace(old, new)
    return name


def name_by_regex(name: str) -> str:
    """Keep ASCII letters and digits only; underscores go too."""
    return _NOT_ALNUM.sub("", name)


def checked_names(original: list[str], renamed: list[str]) -> list[str]:
    """Refuse a renaming that leaves a name empty or makes two names collide (case-insensitively,
    as Spark resolves columns)."""
    seen: dict[str, str] = {}
    for old, new in zip(original, renamed):
        if not new:
            raise ValueError(f"column {old!r} has no characters left after renaming")
        key = new.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {old!r} would both be named {new!r}")
        seen[key] = old
    return renamed


def rename_all(df: DataFrame, rule) -> DataFrame:
    """Rename every column by position with ``rule`` (a str -> str function), after checking."""
    return df.toDF(*checked_names(df.columns, [rule(c) for c in df.columns]))


def quoted(name: str) -> str:
    """A column name as a reference that takes dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"
