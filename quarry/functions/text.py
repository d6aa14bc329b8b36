"""Text helpers built from JVM string functions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space (spaces, tabs, no-break spaces, ...) at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all_space(c) -> Column:
    """Remove leading and trailing white space of any kind, not only ASCII spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def same_name(c) -> Column:
    """A form in which names agree that differ only in case and white space (of any kind, at the ends or repeated)."""
    return F.lower(F.regexp_replace(strip_all_space(c), r"(?U)\s+", " "))


def capitalize_first(c) -> Column:
    """Upper-case the first character and lower-case all the others (not every word)."""
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def tidy_text(c, old: str, new: str) -> Column:
    """Replace every non-overlapping ``old`` by ``new`` scanning left to right, strip white
    space of any kind at both ends, then capitalise only the first character."""
    replaced = F.replace(_col(c), F.lit(old), F.lit(new)) if old else _col(c)
    return capitalize_first(strip_all_space(replaced))
