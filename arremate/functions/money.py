"""Brazilian money and percent text to numbers, as native Spark expressions.

Rule: drop every character but digits, ``,``, ``.`` and ``-``. When a comma is
left, dots are thousands marks and the comma is the decimal mark; otherwise the
text is read as it is. The result must be an optional ``-`` and digits with at
most one ``.``; anything else is null. So ``R$ 123.456,78`` is 123456.78,
``1.234`` is 1.234 and ``1.234.567`` is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_money(raw: Column) -> Column:
    kept = F.regexp_replace(raw, r"[^0-9,.\-]", "")
    normalized = F.when(
        kept.contains(","), F.translate(F.regexp_replace(kept, r"\.", ""), ",", ".")
    ).otherwise(kept)
    return F.when(
        raw.isNotNull() & normalized.rlike(_NUMBER), normalized.try_cast("double"))


def parse_percent(raw: Column) -> Column:
    """Percentage points: ``38,27%`` is 38.27, never 0.3827."""
    return parse_money(F.regexp_replace(raw, "%", ""))
