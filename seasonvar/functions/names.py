"""Safe column names for delimited-text headers.

Header names such as ``communes (name)`` cannot be stored in Parquet. Each special character is
replaced by an underscore, one for one: runs are not collapsed and case, accents and dots are
kept, so ``communes (name)`` becomes ``communes__name_`` and ``Température`` is unchanged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that are not allowed in a stored column name: space, comma, semicolon,
# braces, parentheses, newline, tab and equals sign.
SPECIAL_CHARACTERS = " ,;{}()\n\t="
REPLACEMENT = "_"


class ColumnNameCollisionError(ValueError):
    """Two different header names map to the same safe name."""


def safe_name(name: str) -> str:
    """The safe spelling of one column name."""
    return name.translate(str.maketrans(SPECIAL_CHARACTERS, REPLACEMENT * len(SPECIAL_CHARACTERS)))


def safe_names(names: Iterable[str]) -> list[str]:
    """Safe spellings of a header, failing when two of them would be equal."""
    names = list(names)
    result = [safe_name(n) for n in names]
    repeated = sorted(n for n, k in Counter(result).items() if k > 1)
    if repeated:
        sources = [n for n, s in zip(names, result) if s in repeated]
        raise ColumnNameCollisionError(
            f"column names {sources!r} collide after sanitizing as {repeated!r}"
        )
    return result


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its safe spelling in one projection."""
    return df.toDF(*safe_names(df.columns))


def safe_name_expr(c: Column | str) -> Column:
    """The same renaming rule as a Spark expression, for names held as data."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, SPECIAL_CHARACTERS, REPLACEMENT * len(SPECIAL_CHARACTERS))
