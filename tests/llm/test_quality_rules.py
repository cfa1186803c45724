import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tagwarden.llm import quality_rules as rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def slow_counts(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_brute_force(texts):
    rows = [None, "", " \n\n ", "a b", "a b c a b c a", "x\nx\n\nx \n", "é é <b>&#*$%|</b>", "a a a a a", "one two\nthree\n" * 30_000]
    counted = rules.text_counts(texts(rows).withColumn("n_words", F.lit("taken")))
    assert [tuple(r[c] for c in rules.COUNTS) for r in counted.orderBy("doc_id").collect()] == [slow_counts(t) for t in rows]


def test_allowed_rejections_are_exact(spark):
    def slow(n, risk, error):
        total, k = 0.0, -1
        for j in range(n + 1):
            total += math.comb(n, j) * risk**j * (1 - risk) ** (n - j)
            if total > error:
                return k
            k = j

    cases = [(n, 0.01, e) for n in (0, 1, 100, 298, 299, 500, 2000, 9000) for e in (0.05, 0.001)]
    table = spark.createDataFrame([(n,) for n, _, _ in cases], "n long")
    for error in (0.05, 0.001):
        found = table.distinct().select("n", rules.most_false_rejections(F.col("n"), 0.01, F.lit(math.log(error)))).collect()
        assert dict(map(tuple, found)) == {n: slow(n, r, e) for n, r, e in cases if e == error}


def test_cutoffs_separate_and_keep_good_rows(spark):
    made = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, 'a', 'b') stratum", "id % 10 <> 0 good", "100L n_words", "500L word_chars",
        "if(id % 10 = 0, 60L, id % 7) n_symbols", "10L n_lines", "0L n_dup_lines", "0L n_repeat_words")
    few = made.limit(50).withColumn("stratum", F.lit("small"))
    cutoffs = rules.choose_cutoffs(made.union(few))
    assert {(r.stratum, r.rule) for r in cutoffs.collect()} == {("a", "symbols"), ("b", "symbols")}
    judged = rules.apply_cutoffs(made.union(few), cutoffs).groupBy("stratum", "good").agg(F.max(F.size("broken_rules")), F.min(F.size("broken_rules")))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in judged.collect()} == {
        ("a", True): (0, 0), ("b", True): (0, 0), ("a", False): (1, 1), ("b", False): (1, 1), ("small", True): (0, 0), ("small", False): (0, 0)}


def test_all_rules_of_a_stratum_stay_under_the_risk(spark):
    # 37 runs, each a stratum.  Good documents have measures from 0 to 999, bad ones higher ones, and
    # nothing but the limit keeps cutoffs from cutting into the good ones.
    measure = lambda k: f"pmod(xxhash64(id, {k}), 1000) + if(good, 0, pmod(xxhash64(id, {k}, 'bad'), 40))"
    docs = spark.range(37 * 8000).selectExpr("id", "id % 37 stratum", "id % 5 > 0 good").selectExpr(
        "id", "cast(stratum as string) stratum", "good", "1000L n_words", f"10 * ({measure(1)}) word_chars", f"{measure(2)} n_symbols", "1000L n_lines",
        f"{measure(3)} n_dup_lines", f"{measure(4)} n_repeat_words")
    kept = {}
    for r in rules.choose_cutoffs(docs, loss_weight=0.01).collect():
        kept[r.stratum] = kept.get(r.stratum, 1) * min(r.cutoff, 1000) / 1000
    assert len(kept) > 20 and max(1 - share for share in kept.values()) < 0.01
