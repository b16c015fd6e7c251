"""Text expressions: Unicode trimming and folding."""

from __future__ import annotations

import re
from unicodedata import combining, normalize

import pyarrow as pa
from pyspark.sql import Column, functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def unicode_trim(col: Column | str) -> Column:
    """Trim Unicode white space (tab, newline, NBSP, ...) at both ends.

    Spark's ``trim`` only removes ASCII spaces, so a regular expression is used.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def fold(text: str) -> str:
    """A text in lower case, without accents, each white-space character as a plain space.

    Nothing else is equated: ``1º`` and ``1o`` stay apart.
    """
    marked = normalize("NFD", re.sub(r"\s", " ", text).lower())
    return "".join(c for c in marked if not combining(c))


def unicode_fold(col: Column | str) -> Column:
    """``fold`` for a column. Spark has no expression that removes accents alone, so apply it to distinct values."""

    @F.arrow_udf("string")
    def folded(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else fold(t) for t in texts.to_pylist()], pa.string())

    return folded(F.col(col) if isinstance(col, str) else col)
