"""A balanced, labelled XSS corpus from payload lists.

Each kept payload is a positive row; the corpus is balanced with one
templated benign row per payload.  Repeated payloads stay, nothing is
deduplicated, and every row carries the same job-start timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranking import seeded_key

POSITIVE_SOURCE = "payloadbox"
CORPUS_SCHEMA = "text string, label int, source string, length int, timestamp timestamp"
GENERATED_SOURCE = "generated"

# The ten benign templates, chosen by row number i mod 10.  ``{i}`` is the row
# number and ``{L}`` is i mod 6 + 1.
BENIGN_TEMPLATES: list[str] = [
    "<div>Home</div>",
    "<p>About</p>",
    "<a href='/page'>Contact</a>",
    "<img src='image.jpg' alt='image'>",
    "<span class='class-{i}'>Services</span>",
    "<h{L}>Login</h{L}>",
    "<ul><li>Sign up</li></ul>",
    "<input type='text' name='field'>",
    "<button>Read more</button>",
    "<form action='/submit'><input type='text'></form>",
]


def _template_text(i: Column) -> Column:
    level = (i % 6 + 1).cast("string")
    expr = None
    for k, template in enumerate(BENIGN_TEMPLATES):
        parts = []
        rest = template
        while rest:
            cut = min((p for p in (rest.find("{i}"), rest.find("{L}")) if p >= 0), default=-1)
            if cut < 0:
                parts.append(F.lit(rest))
                break
            if cut:
                parts.append(F.lit(rest[:cut]))
            parts.append(i.cast("string") if rest[cut : cut + 3] == "{i}" else level)
            rest = rest[cut + 3 :]
        text = F.concat(*parts) if len(parts) > 1 else parts[0]
        expr = (F.when if expr is None else expr.when)(i % 10 == k, text)
    return expr


def label_payloads(payloads: DataFrame, created_at: Column, labelled: bool = True) -> DataFrame:
    """Positive rows: ``text, [label,] source, length, timestamp`` from ``value``."""
    cols = [F.col("value").alias("text")]
    if labelled:
        cols.append(F.lit(1).alias("label"))
    cols += [F.lit(POSITIVE_SOURCE).alias("source"), F.length("value").alias("length"), created_at.alias("timestamp")]
    return payloads.select(*cols, F.col("line_id").cast("string").alias("_key"))


def generate_benign(spark: SparkSession, n: int, created_at: Column, labelled: bool = True) -> DataFrame:
    """``n`` templated benign rows, spread over the cluster by ``spark.range``."""
    i = F.col("id")
    text = _template_text(i)
    cols = [text.alias("text")]
    if labelled:
        cols.append(F.lit(0).alias("label"))
    cols += [F.lit(GENERATED_SOURCE).alias("source"), F.length(text).alias("length"), created_at.alias("timestamp")]
    return spark.range(n).select(*cols, F.concat(F.lit("g"), i.cast("string")).alias("_key"))


def build_corpus(
    spark: SparkSession, payloads: DataFrame, created_at: Column, labelled: bool = True, seed: int = 42
) -> DataFrame:
    """Bag union of positives and as many benign rows, in a seeded shuffled order."""
    positives = label_payloads(payloads, created_at, labelled)
    n = payloads.count()
    union = positives.unionByName(generate_benign(spark, n, created_at, labelled))
    return union.orderBy(seeded_key(seed, "_key")).drop("_key")


def class_subset(corpus: DataFrame, label: int) -> DataFrame:
    """``text, source`` of one class."""
    return corpus.where(F.col("label") == label).select("text", "source")


def corpus_stats(corpus: DataFrame, created_at: Column) -> DataFrame:
    """One row of counts, balance, mean lengths, creation time and sorted sources."""
    label = F.col("label")
    total = F.count(F.lit(1))
    xss = F.count_if(label == 1)
    normal = F.count_if(label == 0)
    return corpus.agg(
        total.alias("total_samples"),
        xss.alias("xss_samples"),
        normal.alias("normal_samples"),
        F.try_divide(xss.cast("double"), total.cast("double")).alias("balance_ratio"),
        F.avg(F.when(label == 1, F.col("length"))).alias("avg_xss_length"),
        F.avg(F.when(label == 0, F.col("length"))).alias("avg_normal_length"),
        created_at.alias("created_at"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )


def unlabelled_stats(corpus: DataFrame, created_at: Column) -> DataFrame:
    return corpus.agg(
        F.count(F.lit(1)).alias("total_samples"),
        created_at.alias("created_at"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )


# CSV options under which any text, including quotes, separators, CR, LF,
# leading or trailing space and the empty string, survives a round trip.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "\\N",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_corpus(corpus: DataFrame, stats: DataFrame, out_dir: str, labelled: bool = True) -> dict[str, str]:
    """Write the corpus CSV, one ``text,source`` CSV per class if labelled, and the statistics JSON."""
    paths = {"corpus": f"{out_dir}/corpus_csv", "stats": f"{out_dir}/stats_json"}
    write_csv(corpus, paths["corpus"])
    if labelled:
        for name, value in (("xss", 1), ("normal", 0)):
            paths[name] = f"{out_dir}/{name}_csv"
            write_csv(class_subset(corpus, value), paths[name])
    stats.coalesce(1).write.mode("overwrite").json(paths["stats"])
    return paths
