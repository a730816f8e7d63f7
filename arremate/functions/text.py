"""Text expressions: Unicode white-space trimming and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, non-breaking space and tabs included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Field texts that a feed uses for a missing value; a field equal to one of
# these (or empty) is read as null. These are the default missing-value markers
# of the pandas CSV reader that produced the original feeds.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_or_null(c: Column) -> Column:
    """Trimmed text, null when nothing is left."""
    s = strip_space(c)
    return F.when(s != "", s)


def missing_to_null(c: Column) -> Column:
    """Null for empty fields and the missing-value tokens, else the field."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def nan_word_to_null(c: Column) -> Column:
    """Null for the literal word ``nan`` that older runs stored for missing text."""
    return F.when(c != "nan", c)
