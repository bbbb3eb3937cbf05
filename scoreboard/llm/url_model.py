"""Allowing or blocking web addresses by rules, and by a character language model where no rule speaks.

Rules name a host and the start of a path.  The addresses that rules decide also
train two variable-order Markov models over characters, one of allowed and one of
blocked addresses.  An address without a rule goes to the likelier side: the
difference of the two log likelihoods, per character, is held against a threshold
at which both kinds of error are equally frequent on addresses left out of the
training.  Everything is DataFrame work: the models are tables of character
sequences, which stay small because distinct sequences repeat.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.tables import read, stored
from scoreboard.operators.sizing import broadcast_if_small

#: Characters of a sequence: the last one is predicted from those before it.
ORDER = 5
#: Weight of the next shorter context's prediction, in characters seen.
BACKOFF = 4.0
#: Chance of a character before anything is seen.
BASE_CHANCE = 1 / 128
MODEL_ROWS = 200_000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, ASCII letters in lower case; empty if there is none."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return _part(url, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest fitting rule as a struct (rule, verdict), null if none fits.  Rules also fit subdomains."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(F.lit(None), *[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest_first])


def _sequences(text: Column) -> Column:
    """Each character of a text with the ``ORDER - 1`` before it; the start is padded with line feeds."""
    padded = F.concat(F.lit("\n" * (ORDER - 1)), text)
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(padded, i, F.lit(ORDER)))


def train(addresses: DataFrame) -> DataFrame:
    """Rows (sequence, ratio): the log chance of a sequence's last character, allowed less blocked.

    ``addresses`` has ``text`` and ``allowed``: true, false, or null for addresses that only need an answer.
    Each context blends what was seen after it with the prediction of the context one character shorter.
    """
    seen = stored(addresses.filter("length(text) > 0").select("allowed", F.explode(_sequences(F.col("text"))).alias("sequence"))
                  .groupBy("sequence").agg(F.count_if("allowed").alias("yes"), F.count_if(~F.col("allowed")).alias("no")))
    out = seen.select("sequence", F.lit(BASE_CHANCE).alias("p_yes"), F.lit(BASE_CHANCE).alias("p_no"))
    for size in range(1, ORDER + 1):
        ending = F.substring("sequence", ORDER - size + 1, size)
        context = F.substring("sequence", ORDER - size + 1, size - 1)
        runs = seen.groupBy(ending.alias("_run")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        contexts = seen.groupBy(context.alias("_context")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        out = out.join(broadcast_if_small(runs, MODEL_ROWS), ending == F.col("_run")) \
            .join(broadcast_if_small(contexts, MODEL_ROWS), context == F.col("_context")) \
            .select("sequence", *[((F.col(k) + BACKOFF * F.col(f"p_{k}")) / (F.col(f"all_{k}") + BACKOFF)).alias(f"p_{k}")
                                  for k in ("yes", "no")])
    return out.select("sequence", (F.log("p_yes") - F.log("p_no")).alias("ratio"))


def with_score(addresses: DataFrame, model: DataFrame, key: str) -> DataFrame:
    """``addresses`` plus ``score``, the mean ratio over the characters of ``text``; 0 for an empty text."""
    parts = addresses.filter("length(text) > 0").select(F.col(key).alias("_key"), F.explode(_sequences(F.col("text"))).alias("sequence"))
    scores = parts.join(broadcast_if_small(model, MODEL_ROWS), "sequence").groupBy("_key").agg(F.avg("ratio").alias("score"))
    return addresses.join(scores, F.col(key) == F.col("_key"), "left").drop("_key").fillna(0.0, ["score"])


def equal_error_threshold(scored: DataFrame) -> float:
    """The score below which as large a share of allowed addresses lies as of blocked ones above it; 0 without both."""
    steps = [i / 200 for i in range(201)]
    yes, no = scored.agg(*[F.percentile_approx(F.when(F.col("allowed") == side, F.col("score")), steps, 10_000)
                           for side in (True, False)]).first()
    if not yes or not no:
        return 0.0
    return next(((a + b) / 2 for a, b in zip(yes, reversed(no)) if a >= b), 0.0)


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for its ``url``.

    A null address, or one without ``://``, has an empty host and path, fits no rule and scores 0.  Repeated
    addresses get one verdict.  Columns of ``pages`` with the new names are replaced.
    """
    text = F.lower(F.regexp_replace(F.coalesce("url", F.lit("")), r"(?s)^.*?://", ""))
    ruled = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")), "_text": text}) \
        .withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
    texts = stored(ruled.groupBy(F.col("_text").alias("text"))
                   .agg(F.max(F.col("_found.verdict") == "allow").alias("allowed")))
    # A third of the ruled addresses only calibrates, so that the threshold is not set on what was learnt.
    held_out = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    model = stored(train(texts.withColumn("allowed", F.when(~held_out, F.col("allowed")))))
    scored = stored(with_score(texts, model, "text"))
    threshold = equal_error_threshold(scored.filter(held_out & F.col("allowed").isNotNull()))
    learnt = F.when(F.col("score") >= threshold, F.lit("allow")).otherwise(F.lit("block"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    answers = scored.select(F.col("text").alias("_scored"), learnt.alias("_learnt"))
    return ruled.join(answers, F.col("_text") == F.col("_scored")).select(
        *kept, "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce(F.col("_found.verdict"), F.col("_learnt")).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the address of every page, and the rule it rests on, if any."""
    return judge(read(spark, root, "pages").select("page_id", "url")).drop("url")
