"""Ingest: downloaded feed files to typed, deduplicated snapshot rows.

Each file has its own preamble, header line and column order, so one CSV read
cannot parse a run. Headers are treated as data instead: every accepted file
is one row, decoded, split into records and fields with JVM regular
expressions, and its header is mapped to canonical column names; then the
records are exploded to one row each and take their values by position.
Nothing loops on the driver and no Python runs per row.

Record syntax: a record ends at a line break outside double quotes; fields are
separated by ``;``; a field starting with ``"`` is quoted up to the matching
quote (``""`` stands for one quote, ``;`` and line breaks are allowed inside)
and any text after the closing quote is kept. Lines made only of white space
are blank and give no record.

Stages, each available on its own: ``accepted_downloads`` (scan) ->
``file_bodies`` (decode, header search, split, header naming) ->
``feed_records`` (one row per data record) -> ``keyed_records`` (key,
money, percent, state, text, run clock) -> ``first_per_asset`` (dedup).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arremate import schema as S
from arremate.functions.clock import brasilia_wall_clock
from arremate.functions.encoding import decode_text
from arremate.functions.headers import (
    CANONICAL_NAMES, HEADER_SEARCH_LINES, canonical_name, is_header_line)
from arremate.functions.money import parse_money, parse_percent
from arremate.functions.text import missing_to_null, strip_or_null, strip_space

# Bytes of file bodies that one task parses.
TASK_BYTES = 64 << 20
# A download is accepted when it succeeded and is longer than this many bytes.
MIN_ACCEPTED_LENGTH = 200


_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)[^;\r\n]*+'
_PLAIN = r'[^;\r\n]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
# One record: fields separated by ';', line breaks only inside quotes.
RECORD_PATTERN = f"{_FIELD}(?:;{_FIELD})*+"
# One field behind its separator (a ';' is put before each record). An unclosed quote runs to the end.
FIELD_PATTERN = f";({_FIELD})"
_CLOSED_QUOTE = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
# A blank line: only white space, or one quoted field holding only white space.
_BLANK_LINE = r'(?:[^\S\r\n]*+|"[^"\S]*+"[^\S\r\n]*+)(?:\r\n|\n|\r)'
# The header record: the first record after any blank lines.
HEADER_PATTERN = f"^(?:{_BLANK_LINE})*+({RECORD_PATTERN})"
# Split after each line ending (CRLF, LF or CR), keeping the endings.
_LINE_ENDS = r"(?<=\n)|(?<=\r)(?!\n)"

STATUS_FAILED = "failed"
STATUS_NO_KEY = "no_key"
STATUS_DUPLICATE = "duplicate_column"
STATUS_OK = "ok"


# ------------------------------------------------------------ scan

def manifest(feed_files: DataFrame) -> DataFrame:
    """Manifest columns (no bodies), each download once."""
    return feed_files.select(
        "fetch_id", "run_at", "source", F.col("chunk").cast("int").alias("chunk"),
        F.col("attempt").cast("int").alias("attempt"), "fetched_at", "http_status",
        "path", "length",
    ).dropDuplicates(["fetch_id"])


def in_time(feed_files: DataFrame) -> DataFrame:
    """The downloads of each run that were there before the next run started."""
    runs = feed_files.select(F.col("run_at").alias("_run")).distinct()  # one row per run
    following = runs.withColumn("_next", F.lead("_run").over(Window.orderBy("_run")))
    return feed_files.join(following, (F.col("run_at") == F.col("_run")) & (F.col("fetched_at") >= F.col("_next")), "left_anti")


def accepted_downloads(feed_files: DataFrame, sources: DataFrame) -> DataFrame:
    """Per run, source and chunk: the accepted download with the smallest attempt.

    Ties go to the earliest fetch, then the smallest id. A late download
    recorded under its run's ``run_at`` belongs to that run.
    """
    ok = manifest(feed_files).where(
        (F.col("http_status") == 200) & (F.col("length") > MIN_ACCEPTED_LENGTH))
    best = ok.groupBy("run_at", "source", "chunk").agg(
        F.min(F.struct("attempt", "fetched_at", "fetch_id", "path", "length")).alias("_b"))
    src = sources.select("source", "source_ord")
    return best.join(src, "source").select(
        "run_at", "source", "source_ord", "chunk", "_b.fetch_id", "_b.attempt",
        "_b.fetched_at", "_b.path", "_b.length")


def accepted_content(feed_files: DataFrame, accepted: DataFrame,
                     partitions: int | None = None) -> DataFrame:
    """Accepted downloads with their body, one row per file, spread over the cluster.

    Manifest rows stored twice carry the same body; the first stored copy is
    chosen by file position on the small manifest, so deduplication never
    moves bodies: the chosen (id, position) list is broadcast into the scan.
    The bodies are then hash-partitioned by id over ``partitions`` tasks
    (default: see :func:`parse_tasks`) so that files are parsed in parallel,
    however they were packed into the input files.
    """
    position = _row_position(feed_files)
    pos = feed_files.select("fetch_id", *position)
    first = pos.groupBy("fetch_id").agg(F.min(F.struct("_file", "_row")).alias("_p")) \
        .select("fetch_id", "_p._file", "_p._row")
    chosen = first.join(accepted, "fetch_id")
    bodies = feed_files.select("fetch_id", "content", *position)
    picked = bodies.join(chosen, ["fetch_id", "_file", "_row"]).drop("_file", "_row")
    return picked.repartition(partitions or parse_tasks(accepted), "fetch_id")


def parse_tasks(accepted: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Tasks to parse the accepted files in: one per ``task_bytes``, but no core left idle."""
    total = accepted.agg(F.sum("length")).first()[0] or 0
    return max(accepted.sparkSession.sparkContext.defaultParallelism, -(-total // task_bytes))


def _row_position(feed_files: DataFrame) -> list[Column]:
    """(file, row) of each manifest row in its input files.

    Parquet scans expose a row index; sources with one row per file (such as
    ``binaryFile``) do not need one.
    """
    try:
        feed_files.select(F.col("_metadata.row_index"))
        row = F.col("_metadata.row_index")
    except AnalysisException:
        row = F.lit(0).cast("long")
    return [F.col("_metadata.file_path").alias("_file"), row.alias("_row")]


# ------------------------------------------------------- per-file parsing

def unquote(field: Column) -> Column:
    """Field text without its enclosing quotes; ``""`` becomes ``"``."""
    closed = F.regexp_extract(field, _CLOSED_QUOTE, 1)
    tail = F.regexp_extract(field, _CLOSED_QUOTE, 2)
    is_closed = field.rlike(_CLOSED_QUOTE)
    return F.when(~field.startswith('"'), field) \
        .when(is_closed, F.concat(F.replace(closed, F.lit('""'), F.lit('"')), tail)) \
        .otherwise(F.replace(F.substring(field, F.lit(2), F.length(field)), F.lit('""'), F.lit('"')))


def split_fields(record: Column) -> Column:
    """The unquoted fields of one record."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(raw, unquote)


def _is_blank(fields: Column) -> Column:
    return (F.size(fields) == 1) & (strip_space(F.get(fields, 0)) == "")


def _key_value(fields: Column, key_pos: Column) -> Column:
    return strip_or_null(missing_to_null(F.get(fields, key_pos - 1)))


def file_bodies(content: DataFrame, utf8: bool = False) -> DataFrame:
    """Per accepted file: text, header line, header labels, canonical names and records.

    Adds ``body_text``, ``header_line``, ``found``, ``labels``, ``canonical``,
    ``n_fields``, ``rejected``, ``dup_names``, ``has_key``, one ``pos_<name>``
    per canonical column (0 when absent), ``uf_filled`` and ``records``
    (array of (record_no, raw, fields) for the data records). Bodies are read as
    Windows-1252, with ``utf8`` as UTF-8 where they are valid UTF-8.
    """
    text = decode_text(F.col("content"), utf8)
    df = content.withColumn("body_text", text).drop("content")
    pieces = F.split(F.col("body_text"), _LINE_ENDS, HEADER_SEARCH_LINES + 1)
    head = F.slice(pieces, 1, HEADER_SEARCH_LINES)
    flags = F.transform(head, lambda p: is_header_line(F.regexp_replace(p, r"[\r\n]+$", "")))
    hit = F.array_position(flags, True)
    df = df.withColumn("_pieces", pieces).withColumn("_hit", hit).select(
        "*",
        F.when(F.col("_hit") > 0, F.col("_hit") - 1).otherwise(0).cast("int").alias("header_line"),
        (F.col("_hit") > 0).alias("found"))
    skipped = F.aggregate(F.slice(F.col("_pieces"), 1, F.col("header_line")), F.lit(0),
                          lambda acc, p: acc + F.length(p))
    rest = F.substring(F.col("body_text"), skipped + 1, F.length("body_text"))
    recs = F.filter(F.regexp_extract_all(rest, F.lit(RECORD_PATTERN), F.lit(0)),
                    lambda r: r != "")
    parsed = F.filter(
        F.transform(recs, lambda r: F.struct(r.alias("raw"), split_fields(r).alias("fields"))),
        lambda p: ~_is_blank(p["fields"]))
    df = df.withColumn("_parsed", parsed).withColumn(
        "_header", F.regexp_extract(rest, HEADER_PATTERN, 1)).drop("_pieces", "_hit")
    # Labels come from the header record alone, so file-level columns do not
    # depend on splitting every record of the file.
    labels = F.when(F.col("_header") != "", split_fields(F.col("_header"))) \
        .otherwise(F.array().cast("array<string>"))
    df = df.withColumn("labels", labels).drop("_header") \
        .withColumn("canonical", F.transform("labels", canonical_name)) \
        .withColumn("n_fields", F.size("labels"))
    named = F.filter("canonical", lambda c: c.isNotNull())
    df = df.withColumn("dup_names", F.size(F.array_distinct(named)) < F.size(named)) \
        .withColumn("has_key", F.coalesce(F.array_contains("canonical", "numero_imovel"),
                                          F.lit(False))) \
        .withColumn("rejected", F.col("dup_names") | ~F.col("has_key"))
    for name in CANONICAL_NAMES:
        df = df.withColumn(f"pos_{name}", F.array_position("canonical", name).cast("int"))
    data = F.slice(F.col("_parsed"), 2, F.size("_parsed"))
    numbered = F.transform(data, lambda p, i: F.struct(
        (i + 1).alias("record_no"), p["raw"].alias("raw"),
        F.transform(p["fields"], missing_to_null).alias("fields")))
    df = df.withColumn("records", numbered).drop("_parsed")
    uf_seen = F.exists("records", lambda r: (F.size(r["fields"]) <= F.col("n_fields"))
                       & _key_value(r["fields"], F.col("pos_numero_imovel")).isNotNull()
                       & F.get(r["fields"], F.col("pos_uf") - 1).isNotNull())
    return df.withColumn("uf_filled", (F.col("pos_uf") > 0) & uf_seen)


def feed_records(files: DataFrame) -> DataFrame:
    """One row per data record of every accepted file, over-long ones included.

    Keeps the file's columns except the body, labels and record array; adds
    ``record_no``, ``raw``, ``fields`` (padded with nulls to the header's
    field count) and ``too_many`` (more fields than the header).

    The file's columns are emitted by the generator together with each
    record, so later filters on them (``rejected``, ``pos_*``) stay above the
    explode instead of being pushed below it, which would parse every file
    again for each such filter.
    """
    file_cols = [c for c in files.columns
                 if c not in ("records", "body_text", "labels", "canonical")]
    per_record = F.transform("records", lambda r: F.struct(
        *[F.col(c).alias(c) for c in file_cols],
        r["record_no"].alias("record_no"), r["raw"].alias("raw"),
        r["fields"].alias("fields")))
    out = files.select(F.inline(per_record))
    pad = F.greatest(F.col("n_fields") - F.size("fields"), F.lit(0))
    return out.withColumn("too_many", F.size("fields") > F.col("n_fields")) \
        .withColumn("fields", F.concat(
            "fields", F.array_repeat(F.lit(None).cast("string"), pad)))


def _field_of(name: str) -> Column:
    return F.get(F.col("fields"), F.col(f"pos_{name}") - 1)


def keyed_records(records: DataFrame) -> DataFrame:
    """Records of non-rejected files that fit the header and carry a key.

    Adds the typed snapshot columns: trimmed key, parsed money and percent,
    ``uf`` backfilled from the source when the file leaves it empty, trimmed
    text, and the run's ``observed_at`` / ``observed_date``.
    """
    key = _key_value(F.col("fields"), F.col("pos_numero_imovel"))
    kept = records.where(~F.col("rejected") & ~F.col("too_many")) \
        .withColumn("numero_imovel", key).where(F.col("numero_imovel").isNotNull())
    cols = {
        "uf": F.when(F.col("uf_filled"), _field_of("uf")).otherwise(F.col("source")),
        "preco": parse_money(_field_of("preco")),
        "valor_avaliacao": parse_money(_field_of("valor_avaliacao")),
        "desconto": parse_percent(_field_of("desconto")),
        "observed_at": brasilia_wall_clock(F.col("run_at")),
    }
    for c in S.TEXT_COLUMNS:
        cols[c] = strip_or_null(_field_of(c))
    out = kept.withColumns(cols)
    return out.withColumn("observed_date", F.to_date("observed_at"))


def project_snapshot(keyed: DataFrame) -> DataFrame:
    """The 13 snapshot columns in fixed order, with the record's identifiers."""
    return keyed.select("fetch_id", "record_no", *S.SNAPSHOT_COLUMNS)


def union_feeds(keyed: DataFrame) -> DataFrame:
    """All keyed records with the order that decides duplicates."""
    return keyed.select("run_at", "source_ord", "chunk", "fetch_id", "record_no",
                        *S.SNAPSHOT_COLUMNS)


def first_per_asset(union: DataFrame, *prefer: Column) -> DataFrame:
    """One row per asset and run: the first by source order, chunk, record number.

    Columns in ``prefer`` count before that order, smallest value first and nulls
    last: ``-F.col("desconto")`` keeps the highest discount.

    A partial aggregate (``min`` of a struct led by the order) so each task
    keeps one candidate per asset before the shuffle; ``copies`` counts rows.
    """
    rest = [c for c in S.SNAPSHOT_COLUMNS if c not in (S.KEY, "observed_at")]
    agg = union.groupBy(S.KEY, "observed_at").agg(
        F.min(_choice(prefer, rest)).alias("_w"), F.count(F.lit(1)).alias("copies"))
    return agg.select(S.KEY, "observed_at", "copies",
                      *[F.col(f"_w.{c}").alias(c) for c in (*_ORDER, *rest)])


_ORDER = ("source_ord", "chunk", "record_no", "fetch_id")


def _choice(prefer: Sequence[Column], rest: Sequence[str] = ()) -> Column:
    """What the smallest of an asset's records decides which one is kept: preferences, then the order of records."""
    first = [F.struct(p.isNull(), p).alias(f"_prefer{i}") for i, p in enumerate(prefer)]
    return F.struct(*first, *_ORDER, *rest)


def snapshot_rows(first: DataFrame) -> DataFrame:
    return first.select(*S.SNAPSHOT_COLUMNS)


def cross_source_duplicates(union: DataFrame) -> DataFrame:
    """Assets listed more than once in a run, with their sources and the winner."""
    agg = union.groupBy(S.KEY, "observed_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set(F.struct("source_ord", "source"))).alias("_src"),
        F.min(F.struct("source_ord", "chunk", "record_no", "source")).alias("_w"),
        (F.max("desconto") - F.min("desconto")).alias("discount_spread"))
    return agg.where(F.col("copies") > 1).select(
        S.KEY, "observed_at", F.col("copies").cast("bigint"),
        F.transform("_src", lambda s: s["source"]).alias("sources"),
        F.col("_w.source").alias("winner_source"), "discount_spread")


def quarantine(records: DataFrame, union: DataFrame, *prefer: Column) -> DataFrame:
    """Data records of accepted files that give no snapshot row, with the reason.

    ``prefer`` must be what ``first_per_asset`` chose the snapshot rows by.
    """
    key = _key_value(F.col("fields"), F.col("pos_numero_imovel"))
    reason = (F.when(F.col("rejected"), F.lit("file_rejected"))
              .when(F.col("too_many"), F.lit("too_many_fields"))
              .when(key.isNull(), F.lit("no_key")))
    early = records.withColumn("reason", reason)
    # Winners come from a partial aggregate; joining them back (adaptive
    # execution splits a hot asset's partition) never ranks all copies of one
    # asset inside a single task. They are joined by record: a keyed record that
    # is no winner is a duplicate.
    winners = (union.groupBy(S.KEY, "observed_at").agg(F.min(_choice(prefer)).alias("_w"))
               .select("_w.fetch_id", "_w.record_no", F.lit(True).alias("_won")))
    joined = early.join(winners, ["fetch_id", "record_no"], "left")
    duplicate = F.when(F.col("_won").isNull(), F.lit("duplicate"))
    out = joined.withColumn("reason", F.coalesce("reason", duplicate)).where(
        F.col("reason").isNotNull())
    return out.select("run_at", "source", "chunk", "fetch_id", "record_no", "reason", "raw")


def stamp_runs(feed_files: DataFrame) -> DataFrame:
    """Observation time and date of each run."""
    runs = feed_files.select("run_at").distinct()
    return runs.withColumn("observed_at", brasilia_wall_clock(F.col("run_at"))) \
        .withColumn("observed_date", F.to_date("observed_at"))


def ingest_report(feed_files: DataFrame, sources: DataFrame, files: DataFrame) -> DataFrame:
    """Per run, source and chunk: failed, rejected or the number of keyed rows.

    ``records`` counts the data records of the file, whatever became of them. Records are counted
    inside each file's row, so every file is parsed once and nothing but counts is moved.
    """
    man = manifest(feed_files)
    pairs = man.select("run_at", "chunk").distinct()
    listed = sources.select(F.array_sort(F.collect_list(F.struct("source_ord", "source"))))
    grid = pairs.select("run_at", "chunk", F.inline(listed.scalar()))
    attempts = man.groupBy("run_at", "source", "chunk").agg(
        F.countDistinct("attempt").alias("attempts"))
    keyed = F.filter("records", lambda r: (F.size(r["fields"]) <= F.col("n_fields"))
                     & _key_value(r["fields"], F.col("pos_numero_imovel")).isNotNull())
    status_of = files.select(
        "run_at", "source", "chunk", "fetch_id", F.size("records").alias("_records"), F.size(keyed).alias("_kept"),
        F.when(~F.col("has_key"), F.lit(STATUS_NO_KEY))
         .when(F.col("dup_names"), F.lit(STATUS_DUPLICATE))
         .otherwise(F.lit(STATUS_OK)).alias("status"))
    out = (grid.join(attempts, ["run_at", "source", "chunk"], "left")
           .join(status_of, ["run_at", "source", "chunk"], "left"))
    status = F.coalesce(F.col("status"), F.lit(STATUS_FAILED))
    return out.select(
        "run_at", "source", "chunk", status.alias("status"), "fetch_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
        F.when(status == STATUS_OK, F.coalesce(F.col("_kept"), F.lit(0)))
         .otherwise(F.lit(0)).cast("bigint").alias("kept_rows"),
        F.coalesce(F.col("_records"), F.lit(0)).cast("bigint").alias("records"))


def money_values(keyed: DataFrame) -> DataFrame:
    """Each money field that a keyed record's file has: its text and its value."""
    fields = [F.when(F.col(f"pos_{c}") > 0, F.struct(F.lit(c).alias("field"), _field_of(c).alias("raw"), F.col(c).alias("value")))
              for c in S.MONEY_COLUMNS]
    return keyed.select("fetch_id", "record_no", F.inline(F.array_compact(F.array(*fields))))


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Assets whose row of a run differs between two ingests: ``added``, ``removed`` or ``changed``, and in what.

    Values are those of ``new``, nulls where removed. Null equals null; numbers and text compare exactly.
    """
    key = [S.KEY, "observed_at"]
    values = [c for c in S.SNAPSHOT_COLUMNS if c not in (*key, "observed_date")]
    sides = [df.select(*key, F.struct(*values).alias(name)) for df, name in ((old, "_old"), (new, "_new"))]
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in values]))
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    return (sides[0].join(sides[1], key, "full_outer").withColumn("change", change).where(F.col("change").isNotNull())
            .select(*key, "change", F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
                    *[F.col(f"_new.{c}").alias(c) for c in values]))


def header_drift(files: DataFrame) -> DataFrame:
    """Accepted files whose header labels differ from the same source's previous file."""
    w = Window.partitionBy("source", "chunk").orderBy("run_at", "fetch_id")
    seq = files.select("run_at", "source", "chunk", "fetch_id", "labels", "canonical",
                       "rejected", F.lag("labels").over(w).alias("prev_labels"))
    unmapped = F.transform(
        F.filter(F.arrays_zip("labels", "canonical"), lambda z: z["canonical"].isNull()),
        lambda z: z["labels"])
    return seq.where(F.col("prev_labels").isNotNull() & (F.col("labels") != F.col("prev_labels"))) \
        .select("run_at", "source", "chunk", "fetch_id", "labels", "prev_labels",
                unmapped.alias("unmapped"), "rejected")
