"""Column expressions on texts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Blanks between words: space, and tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The text's words in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")
