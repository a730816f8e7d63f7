"""Semicolon-separated UTF-8 text export of listings.

The export is a folder of part files (or one file on request). Each file
starts with the column names, the first prefixed by a byte-order mark so that
spreadsheet programs pick UTF-8; fields are separated by ``;``; fields holding
``;``, ``"`` or a line break are quoted with ``"`` doubled; null is an empty
field; numbers are written in plain decimal; leading and trailing spaces are
kept. Reading the folder back with ``read_export`` gives the rows written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arremate import schema as S

BOM = "\ufeff"

_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


def plain_decimal(c: Column) -> Column:
    """A double as plain decimal text without exponent; exact on read-back.

    The point of the shortest text that reads back as the same number is moved
    by its exponent, so no size or number of decimals is out of reach.
    """
    text = c.cast("string")
    shape = r"^(-?)(\d+)\.(\d+)(?:E(-?\d+))?$"
    sign, whole, part, power = (F.regexp_extract(text, shape, i) for i in (1, 2, 3, 4))
    moved = F.coalesce(power.try_cast("int"), F.lit(0))
    digits = F.concat(F.repeat(F.lit("0"), F.greatest(-moved, F.lit(0))), whole, part,
                      F.repeat(F.lit("0"), F.greatest(moved - F.length(part), F.lit(0))))
    point = F.length(whole) + F.greatest(moved, F.lit(0))
    plain = F.concat(sign, F.substring(digits, F.lit(1), point), F.lit("."),
                     F.substring(digits, point + 1, F.length(digits)))
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(F.rlike(text, F.lit(shape)), trimmed)


def export_csv_folder(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as the text export described above into a new folder."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = plain_decimal(c)
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    first = out.columns[0]
    out = out.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str,
                schema: T.StructType = S.SNAPSHOT_SCHEMA) -> DataFrame:
    """Read an export folder back with the same settings and the given schema."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("multiLine", "true").option("enforceSchema", "true").csv(path))
