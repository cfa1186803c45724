"""Quality rules whose thresholds limit how many good documents are lost.

A rule rejects a document when a measure reaches a cutoff.  Cutoffs are chosen for each stratum
(a language, say) from labelled documents.  One half of these proposes, for each rule, the cutoff that
best tells bad from good; where none helps, the rule is off.  The other half tests what the rules of
a stratum reject together: rules are added, the most useful first, as long as an exact binomial test
shows that they reject less than ``risk`` of good documents.  The tests of all strata share the error
probability ``error`` (Bonferroni).  Within a stratum they stop at the first failure, so they need no
further correction.

Everything is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tagwarden.llm.shingles import shingle_hashes

_SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Measures are cut into whole steps, the last of which is open.
STEPS = 5_000


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` without its text but with the counts in COUNTS (long; columns of these names are replaced).

    Words are runs of anything but white space; ``n_lines`` counts lines with a word,
    ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` the words inside three-word
    windows that the text has twice or more.  Null texts count as empty.
    """
    kept = [c for c in docs.columns if c not in (*COUNTS, "text")]
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *kept, text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counted = split.select(
        *kept, F.size("words").alias("n_words"), F.length(F.concat_ws("", "words")).alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        shingle_hashes(F.col("words"), 3).alias("hashes"),
    )
    # Equal windows are neighbours once sorted; each level is a column of its own, so that no lambda works it out again.
    numbered = F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = counted.withColumn("hashes", F.sort_array(F.filter(numbered, lambda p: p["h"].isNotNull())))
    twice = F.transform("hashes", lambda p, k: F.when(
        (p["h"] == F.get("hashes", k - 1)["h"]) | (p["h"] == F.get("hashes", k + 1)["h"]), p["i"]))
    places = ordered.withColumn("hashes", F.sort_array(F.array_compact(twice)))
    new_words = F.transform("hashes", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("hashes", k + 1) - i, F.lit(3))))
    done = places.withColumn("n_repeat_words", F.aggregate(new_words, F.lit(0), lambda total, n: total + n))
    return done.select(*kept, *[F.col(c).cast("long").alias(c) for c in COUNTS])


def measures() -> dict[str, Column]:
    """What each rule looks at, from the counts; higher is worse."""
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part) * 1000, F.col(whole)), F.lit(0))
    return {
        "symbols": per("n_symbols", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "long_words": per("word_chars", "n_words") / 10,
    }


def _steps() -> dict[str, Column]:
    return {rule: F.least(F.floor(value), F.lit(STEPS)).cast("int") for rule, value in measures().items()}


def most_false_rejections(n: Column, risk: float, log_error: Column) -> Column:
    """Largest k for which k or fewer of ``n`` good documents rejected proves a rate under ``risk``; -1 if none does.

    Sums the binomial probabilities exactly, as logarithms, until they pass the allowed error.
    """

    def step(s: Column, j: Column) -> Column:
        total = F.when(j == 0, s["p"]).otherwise(F.greatest(s["p"], s["sum"]) + F.log1p(F.exp(-F.abs(s["p"] - s["sum"]))))
        following = s["p"] + F.log((n - j) / (j + 1)) + math.log(risk / (1 - risk))
        return F.struct(following.alias("p"), total.alias("sum"), F.when(total <= log_error, j).otherwise(s["k"]).alias("k"))

    start = F.struct((n * math.log1p(-risk)).alias("p"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("k"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * risk)), start, step, lambda s: s["k"])


def choose_cutoffs(labelled: DataFrame, risk: float = 0.01, error: float = 0.05, loss_weight: float = 10.0) -> DataFrame:
    """(stratum, rule, cutoff) from ``labelled`` (stratum, good boolean, the counts, and an id that tells equal rows apart).

    With probability 1 - ``error``, the rules of every stratum together reject less than ``risk`` of its good
    documents.  A cutoff is worth the share of bad documents that it rejects, less ``loss_weight`` times the share
    of good ones.  Strata with too few good documents for any proof get no cutoff.
    """
    known = labelled.where("good is not null").withColumn("tests_rules", F.xxhash64(*labelled.columns) % 2 == 0)
    strata = known.agg(F.count_distinct("stratum").alias("strata"))
    good = known.groupBy("stratum").agg(*[F.count_if(F.col("good") & (F.col("tests_rules") == side)).alias(n) for n, side in (("tried", False), ("tested", True))])
    limit = lambda n: most_false_rejections(F.col(n), risk, math.log(error) - F.log("strata"))
    allowed = good.join(F.broadcast(strata)).select("stratum", limit("tried").alias("may_lose"), limit("tested").alias("allowed"))

    steps = F.array(*[F.struct(F.lit(rule).alias("rule"), at.alias("step")) for rule, at in _steps().items()])
    grid = (
        known.where(~F.col("tests_rules")).select("stratum", "good", F.inline(steps))
        .groupBy("stratum", "rule", "step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    whole = W.partitionBy("stratum", "rule")
    above = whole.orderBy(F.desc("step"))
    share = lambda side: F.coalesce(F.try_divide(F.sum(side).over(above), F.sum(side).over(whole)), F.lit(0.0))
    rejected = grid.select("stratum", "rule", "step", F.sum("good").over(above).alias("lost"), (share("bad") - loss_weight * share("good")).alias("worth"))
    # Each rule may use up its part of what all of them may lose.
    useful = rejected.join(allowed, "stratum").where((F.col("lost") * len(_steps()) <= F.col("may_lose")) & (F.col("worth") > 0) & (F.col("step") > 0))
    best = useful.groupBy("stratum", "rule").agg(F.max(F.struct("worth", "step")).alias("best"))
    proposed = best.groupBy("stratum").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("best.worth")).alias("order"), "rule", F.col("best.step").alias("cutoff")))).alias("proposed"))

    # The place of the first rule that rejects a document tells from how many rules on it is lost.
    reached = F.create_map(*[part for rule, at in _steps().items() for part in (F.lit(rule), at)])
    breaks = F.transform("proposed", lambda p: reached[p["rule"]] >= p["cutoff"])
    first = F.array_position(breaks, F.lit(True))
    tested = known.where("good and tests_rules").join(proposed, "stratum").select("stratum", first.alias("first"))
    lost = tested.groupBy("stratum").agg(F.array(*[F.count_if(F.col("first").between(1, k + 1)) for k in range(len(_steps()))]).alias("lost"))
    ranked = proposed.select("stratum", F.posexplode("proposed").alias("place", "p")).join(lost, "stratum").join(allowed, "stratum")
    return ranked.where(F.get("lost", F.col("place")) <= F.col("allowed")).select("stratum", "p.rule", "p.cutoff")


def apply_cutoffs(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``counted`` (stratum and the counts) with ``broken_rules``, the sorted names of the rules that reject a row."""
    by_stratum = cutoffs.groupBy("stratum").pivot("rule", list(_steps())).agg(F.first("cutoff"))
    named = by_stratum.select("stratum", F.struct(*_steps()).alias("cutoffs"))
    broken = F.array_compact(F.array(*[F.when(at >= F.col("cutoffs")[rule], F.lit(rule)) for rule, at in _steps().items()]))
    return counted.join(named, "stratum", "left").withColumn("broken_rules", F.sort_array(broken)).drop("cutoffs")
