"""arremate: Spark jobs for property-auction listing feeds.

Listings arrive as one messy ``;``-separated text file per state and run.
The package turns them into typed daily snapshots, keeps a change log with one
row per new or changed asset plus a registry of every asset ever seen, and
answers browsing and market questions over both.

Layout:

* ``functions``  column expressions (money text, cp1252 decoding, header rules,
  white-space trimming, run clock) that stay inside Spark's JVM code.
* ``sources``    reading the input tables, picking accepted downloads, the
  versioned snapshot / change-log / registry store and the CSV export.
* ``operators``  ``DataFrame -> DataFrame`` building blocks: ingest, browse,
  history (change capture), lifecycle analytics, data quality, statistics.
* ``plans``      whole jobs and named queries taking ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of the history and ingest jobs.
"""

__all__ = ["schema"]
