"""Feed files on disk: a folder of downloaded per-state text files as a manifest.

The ingest jobs read a download manifest with bodies (``feed_files``). When the
downloads are plain files instead, ``read_feed_folder`` builds the same
columns with Spark's ``binaryFile`` source, one row per file, so every ingest
stage applies unchanged. Each file counts as one successful download of its
run; the state comes from the file name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File name of one state's list; the group is the two-letter state code.
FEED_FILE_NAME = r"Lista_imoveis_([A-Z]{2})\.csv$"


def read_feed_folder(spark: SparkSession, folder: str, run_at: dt.datetime,
                     chunk: int = 0, name_pattern: str = FEED_FILE_NAME) -> DataFrame:
    """Manifest rows (``feed_files`` columns) for the files of one run's folder.

    ``run_at`` is the run's start instant (timezone-aware). Files whose name
    does not match ``name_pattern`` are ignored.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.csv").load(folder))
    source = F.regexp_extract(F.col("path"), name_pattern, 1)
    return files.where(source != "").select(
        F.xxhash64("path").alias("fetch_id"),
        F.lit(run_at).cast("timestamp").alias("run_at"),
        source.alias("source"),
        F.lit(chunk).cast("int").alias("chunk"),
        F.lit(1).alias("attempt"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        "path", "length", "content")
