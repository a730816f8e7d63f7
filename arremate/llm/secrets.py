"""Secret scans with a random forest that removes false positives.

Wide patterns propose candidates: runs of 16 and more key characters that hold
a digit or mix cases, keys with a known prefix, passwords in connection strings,
and whatever is assigned to or quoted after a credential word. A random forest then judges each one on its
length, character mix and transitions, how much of it ordinary words cover, the
path it was found in and the words around it. Everything runs as DataFrame and ML operations
inside the JVM; only texts that hold a candidate reach the second step.

The forest learns from labelled findings. Where a caller has none,
:func:`planted_findings` makes them: made-up keys and made-up look-alikes are set
between words of a bounded sample of texts and of sentences that are the same for
every corpus, so that a small corpus or one of short texts is judged as well.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arremate.llm.common import apart, stage, table

#: Keys that their first characters give away.
PREFIXED = (r"(?:A(?:KIA|SIA|BIA|CCA|GPA|IDA|ROA)[A-Z0-9]{16}(?![A-Za-z0-9+/_-])"
            r"|(?:gh[pousr]_|github_pat_|glpat-|xox[a-z]-|[sr]k[_-]|AIza|npm_|hf_|pypi-|SG\.|ya29\.|eyJ)"
            r"[A-Za-z0-9+/_-]{12,}+(?:\.[A-Za-z0-9+/_-]++){0,4}+={0,2})")
#: Those, and runs of key characters with a digit or a change from lower to upper case.
KEY_RUN = (rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{{15}}|SG\.|ya29\.)(?:{PREFIXED}|(?=[A-Za-z+/_-]*+[0-9]|[A-Za-z+/_-]*?[a-z][A-Z])"
           r"[A-Za-z0-9+/_-]{16,}+={0,2})")
#: Words that announce a credential, and words that announce something else.
KEY_WORDS = (r"(?=[pstacbPSTACB])(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private).?key|auth(?!ors?\b)"
             r"|credential|bearer)[\w-]{0,40}+")
#: One of these is part of every credential word; texts without them are not searched for any.
KEY_PARTS = ("pass", "pwd", "secret", "token", "key", "auth", "credential", "bearer")
_QUOTE = "[\"'`]"
_NAMED = KEY_WORDS + r"[\"'`\])]{0,2}+\s{0,9}+"  # the name, what closes it, white space
_SIGN = r"(?:(?:[:=>(\[]{1,3}+|(?:is|was)(?=\s))\s{0,9}+(?:[bfruBFRU]{1,2}(?=[\"'`]))?+)?+"
_SCHEME = r"(?:(?i:bearer|basic)\s{1,9}+)?+"
# A bare value ends at white space, at the next assignment or tag, and before closing punctuation.
_BARE = r"(?:(?![;&,]\w{1,40}+=|</|[\"'`,;.)\]}]{1,9}+(?:\s|\z))\S)++"
#: A credential word and the value that is assigned to it or quoted after it, up to the value's end.
ASSIGNED = (rf"{_NAMED}(?:{_SIGN}({_QUOTE}){_SCHEME}(?:(?!\1)[^\\\r\n]|\\.)++(?=\1)"
            rf"|[:=>]{{1,3}}+\s{{0,9}}+{_QUOTE}?+{_SCHEME}(?!{_QUOTE}){_BARE}"
            rf"|(?<=(?i:bearer)\s{{1,9}}){_BARE})")
ASSIGNED_LEAD = rf"^{_NAMED}{_SIGN}{_QUOTE}?+{_SCHEME}"
#: A password in a connection string, with what leads to it.
CONNECTION_LEAD = r"://[^\s/:@\"'`<>]{0,64}+:"
CONNECTION = CONNECTION_LEAD + r"[^\s/@\"'`]{1,200}+(?=@)"
BEFORE, AFTER = 40, 20
OTHER_WORDS = r"(?i)(commit|sha\d*|md5|checksum|hash|uuid|build|version|order|invoice|isbn|https?:|www\.|example|dummy|sample)"
TEST_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/)"
TRAINING_TEXTS = 6000
MADE_UP_TEXTS = 3000
#: Ordinary words for sentences to learn from.
PLAIN_WORDS = """
about after again animal answer before below between bridge change city close country different earth every family father
follow garden group house large letter light little market mother mountain never night number often order other paper people
picture place plant point river school second sentence should small sound spell still story study table think thought three
through together travel under water where white without world write young the and with from this that have
""".split()
DICTIONARY_WORDS = 400
MASK = "<secret>"

FEATURES = ["length", "digits", "upper", "lower", "symbols", "transitions", "variety", "hexadecimal",
            "dictionary", "prefixed", "named", "key_before", "other_before", "assigned", "equals", "quoted", "test_path",
            "connection", "digest", "file_name"]


def _places(pattern: str, matches: str) -> Column:
    """Where the ``matches`` of a pattern stand in ``text``: an array of ``value`` and ``start``."""
    def step(done: Column, piece: Column) -> Column:
        start = done["next"] + F.length(piece["gap"])
        place = F.struct(piece["match"].alias("value"), start.alias("start"))
        return F.struct((start + F.coalesce(F.length(piece["match"]), F.lit(0))).alias("next"),
                        F.when(piece["match"].isNull(), done["places"])
                        .otherwise(F.array_append(done["places"], place)).alias("places"))

    none = F.array().cast("array<struct<value:string,start:int>>")
    pieces = F.zip_with(F.split("text", pattern, -1), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.when(F.size(matches) > 0, F.aggregate(
        pieces, F.struct(F.lit(1).alias("next"), none.alias("places")), step, lambda done: done["places"])).otherwise(none)


def candidates(docs: DataFrame, path: str) -> DataFrame:
    """Candidates of each text, once for every place: ``text_key``, ``value``, ``start``, ``before``, ``after``, ``path``.

    ``start`` counts characters from 1. A null or empty text has none.
    """
    def value_only(place: Column, lead: str) -> Column:
        value = F.regexp_replace(place["value"], F.lit(lead), F.lit(""))
        return F.struct(value.alias("value"),
                        (place["start"] + F.length(place["value"]) - F.length(value)).alias("start"))

    lower = F.lower("text")
    announced = reduce(or_, [F.contains(lower, F.lit(part)) for part in KEY_PARTS])
    return (docs.select(F.xxhash64("text").alias("text_key"), "text", F.col(path).cast("string").alias("path"),
                        F.regexp_extract_all("text", F.lit(KEY_RUN), F.lit(0)).alias("runs"),
                        F.when(announced, F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(0)))
                        .otherwise(F.array().cast("array<string>")).alias("assigned"),
                        F.when(F.contains("text", F.lit("://")), F.regexp_extract_all("text", F.lit(CONNECTION), F.lit(0)))
                        .otherwise(F.array().cast("array<string>")).alias("connections"))
            .where("size(runs) > 0 or size(assigned) > 0 or size(connections) > 0")
            .withColumn("place", F.explode(F.array_union(F.array_union(
                _places(KEY_RUN, "runs"), F.transform(_places(ASSIGNED, "assigned"), lambda p: value_only(p, ASSIGNED_LEAD))),
                F.transform(_places(CONNECTION, "connections"), lambda p: value_only(p, "^" + CONNECTION_LEAD)))))
            .select("text_key", "text", "path", "place.value", "place.start")
            .where("length(value) > 0")
            .select("text_key", "value", "start", "path",
                    F.expr(f"substring(text, greatest(1, start - {BEFORE}), least({BEFORE}, start - 1))").alias("before"),
                    F.expr(f"substring(text, start + length(value), {AFTER})").alias("after")))


def frequent_words(found: DataFrame, n: int = DICTIONARY_WORDS) -> list[str]:
    """The ``n`` most frequent words of four letters and more around the findings."""
    words = found.select(F.explode(F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\b[a-z]{4,}\b"), F.lit(0))).alias("word"))
    return [r[0] for r in words.groupBy("word").count()
            .orderBy(F.desc("count"), "word").limit(n).select("word").collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to findings (``value``, ``before``, ``after``, ``path``)."""
    value, size = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    words = F.array(*[F.lit(w) for w in dictionary]) if dictionary else F.array().cast("array<string>")
    covered = F.aggregate(F.filter(words, lambda w: F.contains(F.lower(value), w)), F.lit(0),
                          lambda total, w: total + F.length(w))

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("double")

    return found.withColumns({
        "length": size.cast("double"), "digits": share("[0-9]"), "upper": share("[A-Z]"),
        "lower": share("[a-z]"), "symbols": share("[^A-Za-z0-9]"),
        "transitions": share(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "hexadecimal": flag(F.rlike(value, F.lit("^([0-9a-f]+|[0-9A-F]+)$"))),
        "dictionary": F.least(covered / size, F.lit(1.0)),
        "prefixed": flag(F.rlike(value, F.lit("^" + PREFIXED))),
        # Words, and names and calls as in program text.
        "named": flag(F.rlike(value, F.lit(r"^[$<{%]*+[A-Za-z_]++(?:[ ./:-]++[A-Za-z_]++)*+[(\[>}%]*+.{0,2}$"))),
        "key_before": flag(F.rlike("before", F.lit(KEY_WORDS + r"\W*+(?:(?:is|was)\W*+)?$"))),
        "other_before": flag(F.rlike("before", F.lit(OTHER_WORDS + r"\S*\W*$"))),
        "assigned": flag(F.rlike("before", F.lit(r"[=:]\s*[\"']?$"))),
        "equals": flag(F.rlike("before", F.lit(r"=\s*[\"']?$"))),
        "quoted": flag(F.rlike("before", F.lit(r"[\"']$"))),
        "test_path": flag(F.rlike("path", F.lit(TEST_PATH))),
        "connection": flag(F.rlike("before", F.lit(r"://[^\s/:@]*:$")) & F.startswith("after", F.lit("@"))),
        "digest": flag(F.rlike(value, F.lit(r"^(?i:sha\d{1,3}|md5)[-_:]"))),
        "file_name": flag(F.rlike("after", F.lit(r"^\.[A-Za-z]{1,4}[0-9]?\b"))),
    })


def made_up_texts(spark: SparkSession, rows: int = MADE_UP_TEXTS) -> DataFrame:
    """Sentences of ordinary words without a path, the same at every call."""
    words = F.array(*[F.lit(w) for w in PLAIN_WORDS])
    return spark.range(rows).select(
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(24)), lambda i: F.element_at(
            words, (F.pmod(F.xxhash64("id", i), F.lit(len(PLAIN_WORDS))) + 1).cast("int"))), " ").alias("text"),
        F.lit(None).cast("string").alias("path"))


def planted_findings(docs: DataFrame, path: str, texts: int = TRAINING_TEXTS) -> DataFrame:
    """Labelled findings made from at most ``texts`` texts of the corpus and from made-up sentences.

    Between two words of a text stands either a made-up credential (label 1)
    or a made-up look-alike (label 0): a digest or build number, an order
    number, a link, words joined by hyphens, a name with digits, a file name, or an
    ordinary word, phrase, call or placeholder where a credential could stand.
    """
    hexes = F.sha2(F.concat_ws("/", F.lit("planted"), "text"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(hexes)), "[+/=]", "x")
    joined = F.lower(F.regexp_replace(F.substring("text", 1, 30), "[^A-Za-z]+", "-"))
    letters = F.translate(mixed, "0123456789", "qWxZkJvBnM")
    short = (F.pmod(F.xxhash64(F.lit("length"), "text"), F.lit(10)) + 6).cast("int")
    word = F.regexp_extract(F.substring("text", 20, 60), r"\b[A-Za-z]{3,}\b", 0)
    number = F.conv(F.substring(hexes, 1, 15), 16, 10)
    kinds = [  # what stands before the value, the value, whether it is a secret, what follows if not white space
        ("", F.concat(F.lit("AKIA"), F.substring(F.upper(mixed), 1, 16)), 1),
        ("password=", F.substring(hexes, 1, 18), 1),
        ('token = "', F.substring(hexes, 1, 40), 1),
        ("api_key: ", F.substring(mixed, 1, 32), 1),
        ("", F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)), 1),
        ("secret='", F.substring(mixed, 1, 24), 1),
        ("", F.concat(F.lit("AKIA"), F.substring(F.upper(letters), 1, 16)), 1),
        ("", F.substring(letters, 1, 24), 1),
        ("password=", F.substring(mixed, F.lit(1), short), 1),
        ('"password": "', F.substring(mixed, F.lit(1), short), 1),
        ("passwd: ", F.substring(F.translate(mixed, "aeiouAEIOU357", "!#$%&*?@.-+^~"), F.lit(1), short), 1),
        ("password = '", F.substring(F.translate(mixed, "aeiouAEIOU357", "!#$%&*?@.-+^~"), F.lit(1), short), 1),
        ('secret = "', F.substring(F.lower(letters), F.lit(1), short), 1),
        ("token=", F.substring(letters, F.lit(1), short), 1),
        ("postgres://app:", F.substring(mixed, F.lit(1), short), 1, "@db.internal:5432/app"),
        ("mysql://root:", F.lower(word), 1, "@localhost/shop"),
        ("amqp://guest:", F.concat(F.lit("${"), F.upper(word), F.lit("}")), 0, "@queue:5672"),
        ("redis://user:", F.concat(F.lit("<"), F.lower(word), F.lit(">")), 0, "@cache:6379"),
        ('"integrity": "', F.concat(F.lit("sha512-"), F.base64(F.unhex(F.concat(hexes, F.reverse(hexes))))), 0),
        ("", F.concat(F.lit("IMG_"), F.lpad(F.substring(number, 1, 8), 8, "2"), F.lit("_"), F.substring(number, 9, 6)), 0, ".jpg"),
        ("", F.concat(F.initcap(word), F.lit("_"), F.substring(hexes, 1, 12), F.lit("-1024x768")), 0, ".png"),
        ("password: ", word, 0),
        ("the secret: ", word, 0),
        ("token = ", word, 0),
        ("bearer ", word, 0),
        ('the secret "', F.substring("text", 31, 20), 0),
        ("password = ", F.concat(F.lit("get_"), F.lower(word), F.lit("(")), 0),
        ("token=", F.concat(F.lit("self."), F.lower(word)), 0),
        ("", F.concat(F.initcap(word), F.lit("For"), F.initcap(word), F.lit("Factory")), 0),
        ("commit ", F.substring(hexes, 1, 40), 0),
        ("sha256: ", hexes, 0),
        ("order ", F.lpad(number, 18, "0"), 0),
        ("", F.lpad(number, 16, "4"), 0),
        ("https://www.example.com/", F.concat(joined, F.lit("-2024")), 0),
        ("", F.concat(joined, F.substring(number, 1, 2)), 0),
        ("version ", F.concat(F.lit("release-"), F.substring(number, 1, 8), F.lit("-build")), 0),
    ]
    pick = F.pmod(F.xxhash64(F.lit("kind"), "text"), F.lit(len(kinds)))
    cases = F.array(*[F.struct(F.lit(b).alias("lead"), v.alias("value"), F.lit(float(label)).alias("label"),
                               F.lit("".join(end)).alias("end")) for b, v, label, *end in kinds])
    return (docs.select("text", F.col(path).cast("string").alias("path")).where("length(text) >= 60")
            .limit(texts).union(made_up_texts(docs.sparkSession))
            .withColumn("case", F.element_at(cases, (pick + 1).cast("int")))
            .select("path", "case.value", "case.label",
                    F.concat(F.substring("text", 31, 25), F.lit(" "), F.col("case.lead")).alias("before"),
                    F.substring(F.concat(F.col("case.end"), F.lit(" "), F.substring("text", 56, AFTER)), 1, AFTER).alias("after"))
            .where("length(value) > 0"))


def train(findings: DataFrame, dictionary: list[str], seed: int = 7) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings (``label`` 1: a secret, 0: none), which must hold both."""
    rows = with_features(findings, dictionary).select("label", *FEATURES).orderBy("label", *FEATURES).coalesce(1)
    if rows.select("label").distinct().count() < 2:
        raise ValueError("labelled findings must hold secrets and others")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, featuresCol="features", labelCol="label")
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))


def scan(docs: DataFrame, path: str = "source", labelled: DataFrame | None = None,
         threshold: float = 0.5) -> DataFrame:
    """Secrets in the texts of ``docs`` (``text`` and the ``path`` column).

    ``labelled`` has ``value``, ``before``, ``after``, ``path`` and ``label``;
    by default it is planted in the corpus. A value is a secret of a text if any
    of its places there is judged one. Returns every place of every secret, once
    for each distinct text: ``text_key`` (``xxhash64`` of the text), ``value``,
    ``start`` (from 1) and ``probability`` (of this place, which can be below
    ``threshold``). Null and empty texts and an empty table hold nothing.
    """
    found = stage(candidates(docs, path), "secrets")
    dictionary = frequent_words(found)
    forest = train(stage(labelled if labelled is not None else planted_findings(docs, path), "secrets"), dictionary)
    featured = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found, dictionary))
    judged = forest.transform(featured).withColumn("probability", vector_to_array("probability")[1])
    # Equal texts are made one first, so that a group holds the places of a single text.
    places = judged.groupBy("text_key", "value", "start").agg(F.max("probability").alias("probability"))
    return (places.withColumn("highest", F.max("probability").over(Window.partitionBy("text_key", "value")))
            .where(F.col("highest") >= threshold)
            .select("text_key", "value", F.col("start").cast("long").alias("start"), "probability"))


def mask_secrets(docs: DataFrame, path: str = "source") -> DataFrame:
    """``docs`` with every occurrence of a found secret replaced by ``<secret>``.

    No row is dropped, repeated ones are masked alike, null and empty texts stay
    as they are, and further columns may have any name.
    """
    # Longer values first, so that a secret inside another one leaves no rest. Short ones may also be
    # part of ordinary words, and count only where they stand alone.
    per_text = scan(docs, path).groupBy("text_key").agg(F.collect_set("value").alias("_values"))
    ordered = F.array_sort("_values", lambda a, b: F.length(b) - F.length(a))

    def exactly(value: Column) -> Column:
        literal = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        return F.when(F.length(value) >= 16, literal).otherwise(
            F.concat(F.lit("(?<![A-Za-z0-9])"), literal, F.lit("(?![A-Za-z0-9])")))

    masked = F.regexp_replace("text", F.array_join(F.transform(ordered, exactly), "|"), F.lit(MASK))
    key = F.xxhash64("text")
    return apart(docs, ["text"], lambda d: (
        d.join(per_text, key == F.col("text_key"), "left")
        .withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(masked))
        .select(*[F.col(f"`{c}`") for c in d.columns])))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: where, how long, and a digest instead of the value."""
    docs = table(spark, folder, "documents")
    found = scan(docs)
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"))
            .join(found, "text_key")
            .select("doc_id", "start", F.length("value").alias("length"),
                    F.sha2("value", 256).alias("value_sha256"), "probability"))
