"""Finding personal data by fixed forms, and by the contexts that such data appears in.

Emails, IP addresses, payment cards and phone numbers of standard form are found by
patterns with checks.  They seed a search for identifiers of other forms: the words
just before and after the seeds become lexical patterns, and every other number-like
word or spelled-out address is an instance of the patterns around it.  Patterns and
instances score each other in rounds: a pattern is as sure of a kind as its instances
are on average, and an instance as its patterns.  Instances that patterns are sure of
are seeds of the next round and bring in the patterns around them.  What the last
round is sure of counts as that kind, wherever it stands.

Everything is DataFrame work on built-in functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.tables import read, row_key, stored


class Form(NamedTuple):
    kind: str
    pattern: str
    #: A text without this character holds none.
    sign: str


# Each search starts only where a run of its first characters starts, or where the last match ended, and never
# gives characters back, so that long texts take time in proportion to their length.
FORMS = (
    Form("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Form("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    Form("card", r"[0-9](?:[\x20-]?[0-9])++", ""),
    Form("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
)
#: Words with a digit; what makes one an identifier is checked afterwards.
NUMBERED = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
#: Addresses with "at" and "dot" in words, bare or in brackets.
_AT, _DOT = (rf"(?:\s*+[(\[{{]\s*+{word}\s*+[)\]}}]\s*+|\s++{word}\s++)" for word in ("at", "dot"))
SPELLED = rf"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++"
#: Digits that an identifier of no standard form has at least.
MIN_DIGITS = 5
#: How sure a pattern's and an instance's kind must be, from 0 to 1, and how many seeds a pattern needs.
SURE = 0.8
MIN_SEEDS = 5
ROUNDS = 3
CONTEXT = 60

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches with their places in code points: the texts between matches give the distances."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(F.split(_digits(value), ""))

    def weigh(total: Column, i: Column) -> Column:
        digit = F.element_at(digits, i).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.size(digits)), F.lit(0), weigh) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), _passes_luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def standard_spans(text: Column) -> Column:
    """Spans (kind, start, end, value) of the standard forms, by kind as in ``FORMS``, then by place."""
    parts = []
    for form in FORMS:
        spans = F.filter(_matches(text, form.pattern, form.kind), lambda s: _is_valid(form.kind, s["value"]))
        parts.append(F.when(text.contains(form.sign), spans).otherwise(F.array().cast(SPANS)))
    return F.concat(*parts)


def _others(text: Column, known: Column) -> Column:
    """Spelled-out addresses, and words with enough digits without surrounding marks, that lie in no known span."""
    def bare(s: Column) -> Column:
        lead = F.length(s["value"]) - F.length(F.regexp_replace(s["value"], r"^[^\p{L}\p{N}]+", ""))
        value = F.regexp_replace(s["value"], r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]++$", "")
        return F.struct(s["kind"].alias("kind"), (s["start"] + lead).alias("start"),
                        (s["start"] + lead + F.length(value)).alias("end"), value.alias("value"))

    def apart(s: Column, spans: Column) -> Column:
        return ~F.exists(spans, lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"]))

    spelled = F.when(text.rlike("(?i)dot"), F.filter(_matches(text, SPELLED, "other"), lambda s: apart(s, known))) \
        .otherwise(F.array().cast(SPANS))
    numbered = F.filter(F.transform(_matches(text, NUMBERED, "other"), bare), lambda s: (F.length(_digits(s["value"])) >= MIN_DIGITS)
                        & apart(s, known))
    return F.concat(spelled, F.when(F.size(spelled) == 0, numbered).otherwise(F.filter(numbered, lambda s: apart(s, spelled))))


def _patterns(text: Column, span: Column) -> Column:
    """The word before and the word after a span, in lower case, as keys."""
    before = F.regexp_extract(F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1,
                                          F.least(span["start"], F.lit(CONTEXT))), r"(\S+)\s*$", 1)
    after = F.regexp_extract(F.substring(text, span["end"] + 1, F.lit(CONTEXT)), r"^\s*(\S+)", 1)
    return F.array(F.concat(F.lit("< "), F.lower(before)), F.concat(F.lit("> "), F.lower(after)))


def discover(instances: DataFrame, sure: float = SURE, min_seeds: int = MIN_SEEDS, rounds: int = ROUNDS) -> DataFrame:
    """Rows (value, kind) of the unknown instances that reliable patterns agree on.

    ``instances`` has rows (kind, value, pattern), with kind ``other`` for unknown ones.  Each value counts once
    for a pattern, so copied documents add nothing.  A pattern takes part once it holds ``min_seeds`` instances that
    are standard forms or that the round before was sure of.
    """
    edges = stored(instances.distinct())
    kinds = [f.kind for f in FORMS]
    others = edges.filter("kind = 'other'").select("pattern", "value")
    standard = edges.filter("kind != 'other'").select("pattern", *[(F.col("kind") == k).cast("double").alias(k) for k in kinds])
    known, scores = standard, None
    for _ in range(rounds):
        is_seed = F.greatest(*kinds) >= sure
        patterns = known.groupBy("pattern").agg(F.count_if(is_seed).alias("seeds"), *[F.avg(k).alias(f"p_{k}") for k in kinds]) \
            .filter(F.col("seeds") >= min_seeds)
        scores = stored(others.join(patterns, "pattern").groupBy("value").agg(*[F.avg(f"p_{k}").alias(k) for k in kinds]))
        # Instances that no pattern has judged yet speak against a new pattern.
        judged = others.join(scores, "value", "left").select("pattern", *[F.coalesce(k, F.lit(0.0)).alias(k) for k in kinds])
        known = standard.union(judged)
    best = F.greatest(*[F.struct(F.col(k).alias("score"), F.lit(k).alias("kind")) for k in kinds])
    return scores.select("value", best.alias("best")).filter(F.col("best.score") >= sure).select("value", "best.kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, base, spans): places of personal data in the whole ``text`` of each row of ``docs``.

    ``base`` holds the spans of standard form and ``spans`` the discovered ones too, each by kind, then place.
    Starts and ends count code points.  Null and empty texts hold none; repeated rows each get their spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", row_key("doc_id", "text").alias("row"), text.alias("text")) \
        .withColumn("base", standard_spans(F.col("text"))) \
        .withColumn("others", _others(F.col("text"), F.col("base"))) \
        .withColumn("seen", F.transform(F.concat("base", "others"), lambda s: F.struct(
            s["kind"].alias("kind"), F.lower(s["value"]).alias("value"), _patterns(F.col("text"), s).alias("patterns"))))
    found = stored(found.drop("text"))
    seen = found.select(F.explode("seen").alias("s")).select("s.kind", "s.value", F.explode("s.patterns").alias("pattern"))
    new = discover(seen).withColumnRenamed("kind", "found")
    more = found.select("row", F.explode("others").alias("s")).distinct().withColumn("value", F.lower("s.value")) \
        .join(new, "value").groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct(
            F.col("found").alias("kind"), F.col("s.start").alias("start"), F.col("s.end").alias("end"),
            F.col("s.value").alias("value"))).alias("more"))
    every = F.concat("base", F.coalesce("more", F.array().cast(SPANS)))
    by_kind = F.concat(*[F.array_sort(F.filter(every, lambda s: s["kind"] == f.kind)) for f in FORMS])
    return found.join(more, F.col("row") == F.col("_row"), "left").select("doc_id", "base", by_kind.alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the corpus: counts by standard form, and all places."""
    found = find_personal_data(read(spark, root, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == f.kind)).cast("long").alias(f"n_{f.kind}") for f in FORMS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
