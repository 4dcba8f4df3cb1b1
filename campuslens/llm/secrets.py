"""Find secrets in texts with column expressions only.

Three patterns find secrets of known form.  Strings of other forms are judged by
two character Markov models, one of random strings and one of ordinary words and
identifiers: a string is a secret when the first explains it far better.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans of equal start are listed.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 6

CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
ORDINARY = "[A-Za-z0-9+/_=-]{6,}"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyz+/_=-."
WIDTH = len(ALPHABET) + 1
TRAINING_DOCS = 20_000
LEAST_LOG_RATIO = 12.0
MASK = "[secret]"

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """All matches in a text: start, kind, end (exclusive) and the group's value.

    Positions count code points.  The texts between the matches give the gaps.
    """
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    nothing = F.array().cast(SPANS)

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + part["gap"]
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(F.filter(parts, lambda part: part["whole"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add,
                        lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def known_secrets(text: Column) -> Column:
    """Spans of the known forms: assigned values, access keys and long hex strings."""
    assigned = F.filter(matches(text, ASSIGN, 0, group=2),
                        lambda span: F.length(span["value"]) >= LEAST_ASSIGNED)
    return F.concat(assigned, matches(text, ACCESS, 1), matches(text, HEX, 2))


def labelled_strings(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Strings labelled random or not, from about ``training_docs`` whole documents.

    Values of known secrets are the random ones; every other word or identifier
    of at least six characters is ordinary.  Documents are drawn by a hash of
    the text; a smaller table gives all.
    """
    share = min(1.0, training_docs / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).select(
        F.coalesce("text", F.lit("")).alias("text"))
    rest = F.col("text")
    for pattern in (ASSIGN, ACCESS, HEX):
        rest = F.regexp_replace(rest, pattern, " ")
    random = drawn.select(F.explode(known_secrets(F.col("text"))).alias("span")).select(
        F.col("span.value").alias("string"), F.lit(True).alias("is_random"))
    ordinary = drawn.select(
        F.explode(F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))).alias("string"),
        F.lit(False).alias("is_random"))
    return random.unionAll(ordinary)


def _pairs(string: Column) -> Column:
    """The code of each two neighbouring characters, from 0 to ``WIDTH**2 - 1``."""
    def code(character: Column) -> Column:
        return F.instr(F.lit(ALPHABET), character)

    characters = F.split(F.lower(string), "")
    following = F.slice(characters, 2, F.size(characters))
    return F.zip_with(F.slice(characters, 1, F.size(characters) - 1), following,
                      lambda one, two: code(one) * WIDTH + code(two))


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each pair of characters.

    ``samples`` has string and is_random.  Counts start at one for every next
    character, so an unseen pair says little and, without random samples, all
    characters are equally likely in a random string.
    """
    counted = samples.where("length(string) > 1").select(
        "is_random", F.explode(_pairs(F.col("string"))).alias("pair")).groupBy(
            "is_random", "pair").count().collect()  # at most 2 * WIDTH**2 rows
    logs = {}
    for is_random in (True, False):
        counts = [1.0] * WIDTH ** 2
        for row in counted:
            if row["is_random"] == is_random:
                counts[row["pair"]] += row["count"]
        sums = [sum(counts[k * WIDTH:(k + 1) * WIDTH]) for k in range(WIDTH)]
        logs[is_random] = [math.log(count / sums[pair // WIDTH])
                           for pair, count in enumerate(counts)]
    return [round(a - b, 6) for a, b in zip(logs[True], logs[False], strict=True)]


def log_ratio(string: Column, model: list[float]) -> Column:
    """How much better the model of random strings explains a string, in nats."""
    table = F.from_json(F.lit(json.dumps(model)), "array<double>")
    return F.aggregate(_pairs(string), F.lit(0.0), lambda total, pair: total + table[pair])


def find_secrets(docs: DataFrame, model: list[float],
                 least_log_ratio: float = LEAST_LOG_RATIO) -> DataFrame:
    """``docs`` with a column ``secrets`` of spans, by start and then kind.

    Spans of known form are always kept; a string of at least 16 characters that
    overlaps none of them is added when its log-likelihood ratio is high enough.
    Null and empty texts have no spans; repeated rows get equal spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("_known", known_secrets(text)).withColumn(
        "_other", matches(text, CANDIDATE, 3))

    def is_new(span: Column) -> Column:
        return ~F.exists("_known", lambda known: (known["start"] < span["end"])
                         & (span["start"] < known["end"]))

    added = F.filter("_other", lambda span: is_new(span)
                     & (log_ratio(span["value"], model) >= least_log_ratio))
    return found.withColumn("secrets", F.array_sort(F.concat("_known", added))).drop(
        "_known", "_other")


def span_digest(spans: str) -> list[Column]:
    """Counts of the known kinds, their checksum, and all spans as text."""
    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda span: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1),
            span["start"], span["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    known = F.filter(spans, lambda span: span["kind"] < KINDS.index("random"))
    return [*(count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)),
            F.sha2(listed(known), 256).alias("base_sha256"),
            listed(F.col(spans)).alias("spans")]


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[secret]``."""
    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(F.lit(0), span["start"] - done["at"]))
        return F.when(span["end"] <= done["at"], done).otherwise(F.struct(
            span["end"].alias("at"), F.concat(done["text"], gap, F.lit(MASK)).alias("text")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, add, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))
