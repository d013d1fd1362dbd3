"""Casts for loosely typed landed values.

Landed records pass through tools that write sparse integers as floats
(``1.0``) and flags as text (``'True'``, ``'1.0'``).  These casts never raise:
unparsable values become null, and nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag spellings found in landed customer records.
TRUE_SPELLINGS = ["True", "1.0"]
FALSE_SPELLINGS = ["False", "0.0"]


def to_whole_int(c, kind: str = "bigint") -> Column:
    """Integer from an integer, a float such as ``1609459200.0`` or numeric text.

    Goes through DECIMAL so that text like ``'1.0'`` parses; fractions are truncated.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("decimal(38,6)").try_cast(kind)


def to_flag(c) -> Column:
    """Boolean from text flags: True/1.0 -> true, False/0.0 -> false, anything else -> null."""
    col = (F.col(c) if isinstance(c, str) else c).cast("string")
    return (F.when(col.isin(TRUE_SPELLINGS), F.lit(True))
            .when(col.isin(FALSE_SPELLINGS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))
