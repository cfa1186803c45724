"""The boosted-tree XSS detector: training, scoring, attribution and prefix scores.

Inputs are the 80 lexical features and the raw text: what its tokens and pairs
of neighbouring tokens say about its class by a naive Bayes model, once all of them
and once those that are typical of attacks, which ordinary text around an attack
can't outvote.  The texts that the trees learn from are judged by other texts only,
so the trees see these odds as good as they are on new texts.  The fitted trees are an MLlib ``GBTClassificationModel``
inside a ``PipelineModel``; scoring stays in the JVM.  Only attribution and truncated-ensemble scores run Python, on
the feature values that the trees use, with the trees shipped to the tasks; the
tree tables are bounded by ``max_iter * (2 ** (max_depth + 1) - 1)`` nodes.

MLlib's ensemble margin ``F`` gives ``P(XSS) = 1 / (1 + exp(-2F))``.  The
log-odds margin ``2F`` is what attributions add up to.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, NaiveBayes, NaiveBayesModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ..functions.lexical import LEXICAL_NAMES, lexical_columns
from ..tables import checkpointed
from .boosting import Booster, Tree
from .evaluation import roc_auc
from .ranking import expand_counts, global_row_numbers, hash_bucket

MODEL_TYPE = "GBTClassifier"
MODEL_VERSION = "tagwarden-detector-3"
TEXT_INPUT = "text"
INPUT_NAMES: list[str] = LEXICAL_NAMES + [TEXT_INPUT]

# Tokens of the raw text: word runs, or single characters that are neither
# word characters nor white space (markup and punctuation).
TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]"

# Trees that are added before the hold-out AUC is looked at again.
TREES_AT_ONCE = 10

MODEL_TEXT = "_model_text"
TOKENS = "_tokens"
PAIRS = "_token_pairs"
TERMS = "_terms"
TERM_VECTOR = "_term_vector"
TEXT_ODDS = ["_text_odds", "_attack_odds"]
FEATURES = "_features"
RAW = "_raw"
PROB = "_prob"
PRED = "_pred"


@dataclass
class DetectorSettings:
    """Booster settings: logistic loss, depth 6, rate 0.05, subsample 0.8, seed 42, at most 100 trees.

    Trees after the best hold-out AUC are dropped; the search for it ends after ``patience`` trees without a better one.
    The text model knows at most ``max_terms`` tokens and pairs, the most frequent ones; they fit into every worker.
    Terms are typical of attacks from log-odds of ``attack_odds`` on.
    """

    max_iter: int = 100
    max_depth: int = 6
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    seed: int = 42
    patience: int = 50
    max_bins: int = 32
    max_terms: int = 1 << 20
    attack_odds: float = 2.0
    text_folds: int = 5


@dataclass
class TreeTables:
    """The ensemble as flat arrays, one entry per tree."""

    weights: list[float]
    feature: list[np.ndarray]
    threshold: list[np.ndarray]
    left: list[np.ndarray]
    right: list[np.ndarray]
    value: list[np.ndarray]
    cover: list[np.ndarray]
    used: list[int] = field(default_factory=list)


@dataclass
class Detector:
    model: PipelineModel
    meta: dict
    trees: TreeTables
    path: str

    @property
    def gbt(self):
        return self.model.stages[-1]


# --- training ---------------------------------------------------------------


def model_input(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the model's text input (empty for null text) and the 80 lexical features.

    A frame that already carries them is returned unchanged.
    """
    if MODEL_TEXT in df.columns and all(n in df.columns for n in LEXICAL_NAMES):
        return df
    with_text = df.drop(MODEL_TEXT, *LEXICAL_NAMES).withColumn(MODEL_TEXT, F.coalesce(F.col(text_col), F.lit("")))
    return with_text.select("*", *lexical_columns(MODEL_TEXT))


def term_stages() -> list:
    """From the text to the tokens and pairs of neighbouring tokens in it."""
    return [
        RegexTokenizer(inputCol=MODEL_TEXT, outputCol=TOKENS, pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
        NGram(inputCol=TOKENS, outputCol=PAIRS, n=2),
        SQLTransformer(statement=f"SELECT *, concat({TOKENS}, {PAIRS}) AS {TERMS} FROM __THIS__"),
    ]


def class_counts(texts: DataFrame, settings: DetectorSettings, weight_col: str) -> DataFrame:
    """``term, times`` and, for each fold and class, the texts with the term (``in_<fold>_<class>``).

    At most ``max_terms`` terms are kept, the most frequent ones.  Their choice is made by the tasks: texts
    have far more different terms than are kept, and only the kept ones may reach the driver.
    """
    ordered = texts.select("_label", "_fold", weight_col, F.sort_array(TERMS).alias(TERMS))
    known = lambda term, k: F.struct(term.alias("term"), F.coalesce(F.get(TERMS, k - 1) != term, F.lit(True)).alias("first"))
    each = ordered.select("_label", "_fold", weight_col, F.inline(F.transform(TERMS, known)))
    there = lambda fold, label: F.col("first") & (F.col("_fold") == fold) & (F.col("_label") == label)
    counts = checkpointed(each.groupBy("term").agg(F.count("*").alias("times"), *[
        F.sum(F.when(there(k, y), F.col(weight_col)).otherwise(0)).cast("double").alias(f"in_{k}_{y}")
        for k in range(settings.text_folds) for y in (0, 1)
    ]))
    if counts.count() <= settings.max_terms:
        return counts
    room = settings.max_terms
    for times, terms in counts.groupBy("times").count().orderBy(F.desc("times")).collect():
        if terms > room:
            break
        room -= terms
    last = counts.where(F.col("times") == times).withColumn("_key", F.md5("term"))
    last = global_row_numbers(last, ["_key", "term"], hash_bucket(F.col("_key"))).where(F.col("row_number") <= room)
    return counts.where(F.col("times") > times).unionByName(last.select(counts.columns))


def _text_judges(spark: SparkSession, texts: np.ndarray, terms: np.ndarray, settings: DetectorSettings, suffix: str = "") -> list[NaiveBayesModel]:
    """Naive Bayes models for the class odds of a text by all its terms, and by those typical of attacks.

    ``texts`` has the number of texts of each class, ``terms`` for each class and term that of the texts with it.
    """
    there = texts > 0
    texts, terms = texts[there] + 1.0, terms[there] + 1.0
    pi, theta = np.log(texts) - np.log(texts.sum()), np.log(terms) - np.log(terms.sum(axis=1, keepdims=True))
    typical = np.where(theta[-1] - theta[0] >= settings.attack_odds, theta, 0.0)
    judges = []
    for name, first, odds in zip(TEXT_ODDS, (pi, np.zeros(len(pi))), (theta, typical), strict=True):
        parts = (DenseVector(first), DenseMatrix(*odds.shape, odds.ravel(order="F")), DenseMatrix(0, 0, []))
        made = spark._jvm.org.apache.spark.ml.classification.NaiveBayesModel(
            NaiveBayes().uid + name, *[_py2java(spark.sparkContext, part) for part in parts]
        )
        judges.append(NaiveBayesModel(made)._set(
            featuresCol=TERM_VECTOR, predictionCol=f"_class{name}{suffix}", rawPredictionCol=f"_raw{name}{suffix}", probabilityCol=name + suffix
        ))
    return judges


def prepare_features(
    rows: DataFrame, settings: DetectorSettings, validation_col: str, weight_col: str
) -> tuple[PipelineModel, DataFrame]:
    """The stages from text to feature vector, and the vectors of ``rows`` with label, weight and side.

    The stages learn from the training rows.  For the odds of a training row they learn from the other
    folds' rows; equal texts share a fold, so no label reaches the odds of its own text.
    """
    spark, folds = rows.sparkSession, range(settings.text_folds)
    fold = F.when(~F.col(validation_col), F.pmod(F.xxhash64(MODEL_TEXT), F.lit(settings.text_folds)))
    rows = rows.withColumn("_fold", fold)
    training = rows.where(~F.col(validation_col))
    split = PipelineModel(stages=term_stages())
    known = checkpointed(class_counts(split.transform(training.select(MODEL_TEXT, "_label", "_fold", weight_col)), settings, weight_col).orderBy(F.desc("times"), "term"))
    # The words go from the table to the model within the JVM; as Python strings they would be passed one by one.
    words = getattr(known.select("term")._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING()).collect()
    vectors = CountVectorizerModel(spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(CountVectorizer().uid, words))
    vectors = vectors._set(inputCol=TERMS, outputCol=TERM_VECTOR, binary=True)
    table = known.select(*[f"in_{k}_{y}" for k in folds for y in (0, 1)]).toArrow()
    terms = np.array([column.to_numpy() for column in table.columns]).reshape(settings.text_folds, 2, table.num_rows)
    texts = np.zeros((settings.text_folds, 2))
    for r in training.groupBy("_fold", "_label").agg(F.sum(weight_col).alias("texts")).collect():
        texts[r["_fold"], int(r["_label"])] = r.texts
    judges = _text_judges(spark, texts.sum(axis=0), terms.sum(axis=0), settings)
    judged = PipelineModel(stages=[*split.stages, vectors]).transform(rows).drop(TOKENS, PAIRS, TERMS)
    judged = PipelineModel(stages=judges).transform(judged)
    odds = {name: F.col(name) for name in TEXT_ODDS}
    for k in folds:
        others = [j for j in folds if j != k]
        # Where the other folds lack a class, they know nothing about the text.
        both = texts[others].sum(axis=0).all()
        if both:
            judged = PipelineModel(stages=_text_judges(spark, texts[others].sum(axis=0), terms[others].sum(axis=0), settings, str(k))).transform(judged)
        for name in TEXT_ODDS:
            own = F.col(f"{name}{k}") if both else array_to_vector(F.array(F.lit(0.5), F.lit(0.5)))
            odds[name] = F.when(F.col("_fold") == k, own).otherwise(odds[name])
    assembler = VectorAssembler(inputCols=LEXICAL_NAMES + TEXT_ODDS, outputCol=FEATURES)
    judged = judged.select("_label", weight_col, validation_col, *LEXICAL_NAMES, *[column.alias(name) for name, column in odds.items()])
    features = checkpointed(assembler.transform(judged).select(FEATURES, "_label", weight_col, validation_col))
    return PipelineModel(stages=[*split.stages, vectors, *judges, assembler]), features


def fit_detector(
    rows: DataFrame,
    settings: DetectorSettings,
    path: str,
    validation_col: str = "is_validation",
    weight_col: str = "rows",
    label_col: str = "label",
) -> PipelineModel:
    """Fit the booster on the training rows and keep the trees up to the best AUC on the flagged rows.

    ``rows`` holds distinct samples with ``weight_col`` copies each and the
    model input of :func:`model_input`; a weight counts a row that many times.
    No tree counts once ``patience`` of them brought no better AUC, so trees are
    only added while one of them could.
    """
    labelled = rows.withColumn("_label", F.col(label_col).cast("double"))
    text_stages, features = prepare_features(labelled, settings, validation_col, weight_col)
    training, holdout = features.where(~F.col(validation_col)), features.where(validation_col)
    booster = Booster(
        training, FEATURES, "_label", weight_col, max_depth=settings.max_depth, step_size=settings.step_size,
        share=settings.subsampling_rate, bins=settings.max_bins, seed=settings.seed,
    )
    aucs: list[float | None] = []
    while len(aucs) < settings.max_iter and None not in aucs and len(aucs) - best_tree_count(aucs, len(aucs)) < settings.patience:
        more = min(TREES_AT_ONCE if aucs else settings.patience + TREES_AT_ONCE, settings.max_iter - len(aucs))
        booster.grow(more)
        aucs += prefix_aucs(booster, holdout, weight_col, range(len(aucs) + 1, len(aucs) + more + 1), path)
    booster.close()
    return PipelineModel(stages=[*text_stages.stages, mllib_model(booster, best_tree_count(aucs, settings.patience), settings, weight_col)])


def mllib_model(booster: Booster, count: int, settings: DetectorSettings, weight_col: str) -> GBTClassificationModel:
    """The first ``count`` trees as a model of MLlib, which scores texts in the JVM."""
    form = GBTClassifier(
        featuresCol=FEATURES, labelCol="_label", weightCol=weight_col, lossType="logistic", maxIter=count, maxDepth=settings.max_depth,
        stepSize=settings.step_size, subsamplingRate=settings.subsampling_rate, seed=settings.seed, maxBins=settings.max_bins, predictionCol=PRED,
    ).setRawPredictionCol(RAW).setProbabilityCol(PROB)
    gateway, inputs = SparkSession.active().sparkContext._gateway, len(booster.usual)
    ml, calculator = gateway.jvm.org.apache.spark.ml, gateway.jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    split, inner, leaf = ml.tree.ContinuousSplit, ml.tree.InternalNode, ml.tree.LeafNode
    members, shares = gateway.new_array(ml.regression.DecisionTreeRegressionModel, count), gateway.new_array(gateway.jvm.double, count)
    unknown = -1.0  # MLlib's mark for an impurity that was not computed

    def node(tree: Tree, k: int):
        stats = gateway.new_array(gateway.jvm.double, 3)
        stats[0], stats[1] = tree.cover[k], tree.cover[k] * tree.value[k]
        known = calculator(stats, round(tree.cover[k]))
        if tree.feature[k] < 0:
            return leaf(tree.value[k], unknown, known)
        below = node(tree, tree.left[k]), node(tree, tree.left[k] + 1)
        return inner(tree.value[k], unknown, tree.gain[k], *below, split(tree.feature[k], tree.threshold[k]), known)

    for k, tree in enumerate(booster.trees[:count]):
        members[k], shares[k] = ml.regression.DecisionTreeRegressionModel(f"{form.uid}_{k}", node(tree, 0), inputs), booster.weight(k)
    return form._copyValues(GBTClassificationModel(ml.classification.GBTClassificationModel(form.uid, members, shares, inputs, 2)))


def prefix_aucs(booster: Booster, holdout: DataFrame, weight_col: str, counts: range, path: str) -> list[float | None]:
    """AUC on ``holdout`` of the booster's first trees, for each number of trees; ``path`` gets a table of them, ``auc_by_trees``."""
    scored = prefix_probabilities(tree_tables(booster), holdout, ["_label", weight_col], list(counts))
    areas = roc_auc(scored, "_label", weight_col=weight_col, by=("trees",)).select("trees", "auc").coalesce(1)
    areas.write.mode("overwrite" if counts.start == 1 else "append").parquet(f"{path}/auc_by_trees")
    found = {r.trees: r.auc for r in holdout.sparkSession.read.parquet(f"{path}/auc_by_trees").collect()}
    return [found.get(k) for k in counts]


def tree_tables(booster: Booster) -> TreeTables:
    trees = booster.trees
    left = [np.array(t.left) for t in trees]
    return TreeTables(
        weights=[booster.weight(k) for k in range(len(trees))], feature=[np.array(t.feature) for t in trees],
        threshold=[np.array(t.threshold) for t in trees], left=left, right=[np.where(k < 0, -1, k + 1) for k in left],
        value=[np.array(t.value) for t in trees], cover=[np.array(t.cover) for t in trees], used=sorted({k for t in trees for k in t.feature if k >= 0}),
    )


def best_tree_count(aucs: list[float | None], patience: int) -> int:
    """Trees up to the first best AUC; all of them where a hold-out without both classes gives no AUC."""
    if None in aucs:
        return len(aucs)
    best = 0
    for k, auc in enumerate(aucs):
        if auc > aucs[best]:
            best = k
        elif k - best >= patience:
            break
    return best + 1


def with_next_trees(
    booster: GBTClassificationModel, rows: DataFrame, settings: DetectorSettings, weight_col: str, count: int
) -> GBTClassificationModel:
    """The booster with ``count`` more trees, each fitted to what the log loss of all before it still lacks on ``rows``.

    The margins of the given trees are computed once; a further tree asks only the few that were added since.
    """
    known, margin, sign = booster.getNumTrees, vector_to_array(F.col(RAW))[1], 2 * F.col("_label") - 1
    judged = booster.transform(rows).select(FEATURES, "_label", weight_col, margin.alias("_margin")).persist(StorageLevel.MEMORY_AND_DISK)
    for k in range(known, known + count):
        so_far, total = judged, F.col("_margin")
        if k > known:
            so_far, total = with_trees(booster, booster.trees[known:], booster.treeWeights[known:]).transform(judged), total + margin
        lacking = so_far.select(FEATURES, weight_col, (4 * sign / (1 + F.exp(2 * sign * total))).alias("_lacking"))
        lacking = lacking.persist(StorageLevel.MEMORY_AND_DISK)  # the forest reads its rows several times
        forest = RandomForestRegressor(
            featuresCol=FEATURES, labelCol="_lacking", weightCol=weight_col, numTrees=1, bootstrap=False, featureSubsetStrategy="all",
            subsamplingRate=settings.subsampling_rate, maxDepth=settings.max_depth, maxBins=settings.max_bins, seed=settings.seed + k,
        ).fit(lacking)
        lacking.unpersist()
        booster = with_trees(booster, [*booster.trees, *forest.trees], [*booster.treeWeights, settings.step_size])
    judged.unpersist()
    return booster


def with_trees(booster: GBTClassificationModel, trees: list, weights: list[float]) -> GBTClassificationModel:
    """A model like ``booster`` made of other regression trees."""
    gateway, whole = SparkSession.active().sparkContext._gateway, booster._java_obj
    classes = gateway.jvm.org.apache.spark.ml
    members = gateway.new_array(classes.regression.DecisionTreeRegressionModel, len(trees))
    shares = gateway.new_array(gateway.jvm.double, len(trees))
    for k, (tree, weight) in enumerate(zip(trees, weights, strict=True)):
        members[k], shares[k] = tree._java_obj, float(weight)
    made = classes.classification.GBTClassificationModel(whole.uid(), members, shares, whole.numFeatures(), whole.numClasses())
    return booster._copyValues(GBTClassificationModel(made))


def term_dictionary(model: PipelineModel) -> DataFrame:
    """(term, term_id, log_odds) of the tokens and pairs that a fitted pipeline knows; above 0 speaks for an attack."""
    (known,) = [stage for stage in model.stages if isinstance(stage, CountVectorizerModel)]
    theta = next(stage for stage in model.stages if isinstance(stage, NaiveBayesModel)).theta.toArray()
    table = pd.DataFrame({"term": known.vocabulary, "term_id": range(len(known.vocabulary)), "log_odds": theta[-1] - theta[0]})
    return SparkSession.active().createDataFrame(table, "term string, term_id int, log_odds double")


def save_detector(
    model: PipelineModel, path: str, categorical: list[str], settings: DetectorSettings, extra: dict | None = None
) -> dict:
    """Write the pipeline and its metadata (feature names, categorical names, type, version)."""
    model.write().overwrite().save(f"{path}/pipeline")
    meta = {
        "feature_names": INPUT_NAMES,
        "cat_features": categorical,
        "model_type": MODEL_TYPE,
        "version": MODEL_VERSION,
        "settings": json.dumps(asdict(settings)),
        **(extra or {}),
    }
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    spark.createDataFrame([json.dumps(meta)], "string").write.mode("overwrite").text(f"{path}/meta")
    return meta


def load_detector(spark: SparkSession, path: str) -> Detector:
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return attach_trees(spark, PipelineModel.load(f"{path}/pipeline"), meta, path)


def attach_trees(spark: SparkSession, model: PipelineModel, meta: dict, path: str) -> Detector:
    """A detector for a pipeline saved at ``path``, with its trees read from the saved nodes."""
    index = len(model.stages) - 1
    stage_dir = f"{path}/pipeline/stages/{index}_{model.stages[-1].uid}"
    return Detector(model=model, meta=meta, trees=read_tree_tables(spark, stage_dir, model.stages[-1]), path=path)


def read_tree_tables(spark: SparkSession, model_dir: str, gbt) -> TreeTables:
    """Read a saved ensemble's nodes; their number is bounded by trees and depth."""
    n_trees = gbt.getNumTrees
    bound = max(1, n_trees) * (2 ** (gbt.getMaxDepth() + 1) - 1)
    nodes = (
        spark.read.parquet(f"{model_dir}/data")
        .select(
            "treeID",
            F.col("nodeData.id").alias("id"),
            F.col("nodeData.prediction").alias("prediction"),
            F.col("nodeData.impurityStats")[0].alias("cover"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.col("nodeData.split.leftCategoriesOrThreshold").alias("thr"),
        )
        .limit(bound + 1)
        .toPandas()
    )
    if len(nodes) > bound:
        raise ValueError("saved ensemble has more nodes than its trees and depth allow")
    weights = [float(w) for w in gbt.treeWeights]
    tables = TreeTables(weights=weights, feature=[], threshold=[], left=[], right=[], value=[], cover=[])
    used: set[int] = set()
    for t in range(n_trees):
        part = nodes[nodes.treeID == t].sort_values("id")
        n = int(part.id.max()) + 1
        feat = np.full(n, -1, dtype=np.int64)
        thr = np.zeros(n)
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        value = np.zeros(n)
        cover = np.zeros(n)
        for r in part.itertuples(index=False):
            i = int(r.id)
            value[i] = float(r.prediction)
            cover[i] = float(r.cover)
            if int(r.left) >= 0:
                feat[i] = int(r.feature)
                thr[i] = float(r.thr[0])
                left[i], right[i] = int(r.left), int(r.right)
                used.add(int(r.feature))
        for name, arr in (("feature", feat), ("threshold", thr), ("left", left), ("right", right), ("value", value), ("cover", cover)):
            getattr(tables, name).append(arr)
    tables.used = sorted(used)
    return tables


# --- scoring ----------------------------------------------------------------


def score_frame(detector: Detector, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the lexical features, ``_features``, ``probability`` and ``prediction``.

    Null text gets a null probability and class; the empty text is scored.
    """
    prepared = model_input(df, text_col)
    out = detector.model.transform(prepared).select(*prepared.columns, FEATURES, PROB, PRED)
    has_text = F.col(text_col).isNotNull()
    return out.withColumn("probability", F.when(has_text, vector_to_array(F.col(PROB))[1])).withColumn(
        "prediction", F.when(has_text, F.col(PRED).cast("int"))
    ).drop(PROB, PRED)


def expand_rows(df: DataFrame, count_col: str = "rows") -> DataFrame:
    """One row per copy of each collapsed training row."""
    return expand_counts(df, count_col)


def used_feature_values(features: Column, used: list[int]) -> Column:
    arr = vector_to_array(features)
    return F.array(*[arr[i] for i in used]) if used else F.array().cast("array<double>")


# --- attribution (TreeSHAP on cover weights) ---------------------------------


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d) for k in range(d)])


def _leaf_tables(z: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Shapley values of the product games of leaves with ``d`` path features, for every 0/1 pattern.

    ``z`` (L, d) holds each path feature's cover fraction, ``v`` (L,) the leaf
    value.  The value of coalition S for a leaf is v * prod(o_j if j in S else
    z_j); with o in {0, 1} there are 2**d patterns per leaf.  Returns (L, 2**d, d).
    """
    n_leaves, d = z.shape
    patterns = ((np.arange(2**d)[:, None] >> np.arange(d)) & 1).astype(float)
    o = np.broadcast_to(patterns[None, :, :], (n_leaves, 2**d, d))
    zz = np.broadcast_to(z[:, None, :], (n_leaves, 2**d, d))
    w = _shapley_weights(d)
    phi = np.zeros((n_leaves, 2**d, d))
    for i in range(d):
        coeffs = np.zeros((n_leaves, 2**d, d))
        coeffs[..., 0] = 1.0
        for j in range(d):
            if j == i:
                continue
            nxt = coeffs * zz[..., j : j + 1]
            nxt[..., 1:] += coeffs[..., :-1] * o[..., j : j + 1]
            coeffs = nxt
        phi[..., i] = v[:, None] * (o[..., i] - zz[..., i]) * (coeffs * w[None, None, :]).sum(-1)
    return phi


@dataclass
class LeafPlan:
    tree: int
    features: list[int]
    conditions: list[list[tuple[int, bool]]]
    table: np.ndarray


def explain_plan(trees: TreeTables, log_odds_scale: float = 2.0) -> tuple[list[LeafPlan], float]:
    """Per-leaf lookup tables and the expected margin (bias), computed once per model."""
    leaves: list[tuple[int, list[int], list[list[tuple[int, bool]]], np.ndarray, float]] = []
    bias = 0.0
    for t, w in enumerate(trees.weights):
        feat, left, right, value, cover = (
            trees.feature[t], trees.left[t], trees.right[t], trees.value[t], trees.cover[t],
        )
        stack = [(0, [])]
        while stack:
            node, path = stack.pop()
            if left[node] < 0:
                scale = w * log_odds_scale * value[node]
                order: list[int] = []
                conds: dict[int, list[tuple[int, bool]]] = {}
                zs: dict[int, float] = {}
                reach = 1.0
                for split, go_left, frac in path:
                    f = int(feat[split])
                    if f not in conds:
                        order.append(f)
                        conds[f] = []
                        zs[f] = 1.0
                    conds[f].append((split, go_left))
                    zs[f] *= frac
                    reach *= frac
                bias += scale * reach
                if order:
                    leaves.append((t, order, [conds[f] for f in order], np.array([zs[f] for f in order]), scale))
                continue
            parent = cover[node] if cover[node] > 0 else 1.0
            stack.append((int(right[node]), path + [(node, False, cover[right[node]] / parent)]))
            stack.append((int(left[node]), path + [(node, True, cover[left[node]] / parent)]))
    plans: list[LeafPlan] = []
    by_depth: dict[int, list[int]] = {}
    for k, leaf in enumerate(leaves):
        by_depth.setdefault(len(leaf[1]), []).append(k)
    tables: dict[int, np.ndarray] = {}
    for d, ks in by_depth.items():
        z = np.stack([leaves[k][3] for k in ks])
        v = np.array([leaves[k][4] for k in ks])
        for k, tab in zip(ks, _leaf_tables(z, v)):
            tables[k] = tab
    for k, (t, order, conds, _z, _v) in enumerate(leaves):
        plans.append(LeafPlan(tree=t, features=order, conditions=conds, table=tables[k]))
    return plans, bias


def input_index(feature_index: int) -> int:
    """Model input of a vector slot: a lexical feature, or ``text`` for every token slot."""
    return feature_index if feature_index < len(LEXICAL_NAMES) else len(LEXICAL_NAMES)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as a matrix, without copying rows one by one; null lists are left out."""
    count = len(lists) - lists.null_count
    return np.asarray(lists.flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(count, width)


def attribution(trees: TreeTables, log_odds_scale: float = 2.0) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function from the values of the used features to contributions (one for each model input) and margins."""
    plans, _bias = explain_plan(trees, log_odds_scale)
    col_of_feature = {f: k for k, f in enumerate(trees.used)}

    def explain(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(x)
        phi = np.zeros((len(INPUT_NAMES), n))
        goes_left: dict[tuple[int, int], np.ndarray] = {}
        for t in range(len(trees.weights)):
            feat, thr = trees.feature[t], trees.threshold[t]
            for node in np.nonzero(feat >= 0)[0]:
                goes_left[(t, int(node))] = x[:, col_of_feature[int(feat[node])]] <= thr[node]
        for leaf in plans:
            mask = np.zeros(n, dtype=np.int64)
            for u, conds in enumerate(leaf.conditions):
                ok = np.ones(n, dtype=bool)
                for split, go_left in conds:
                    g = goes_left[(leaf.tree, split)]
                    ok &= g if go_left else ~g
                mask |= ok.astype(np.int64) << u
            for u, f in enumerate(leaf.features):
                phi[input_index(f)] += leaf.table[:, u][mask]
        return phi.T, ensemble_margins(trees, x, col_of_feature, [len(trees.weights)], log_odds_scale)[0]

    return explain


def ensemble_margins(
    trees: TreeTables, x: np.ndarray, col_of_feature: dict[int, int], prefixes: list[int], log_odds_scale: float = 2.0
) -> list[np.ndarray]:
    """Log-odds margins of the first ``k`` trees, for each ``k`` in ``prefixes``."""
    n = x.shape[0]
    total = np.zeros(n)
    wanted = sorted(set(prefixes))
    out: dict[int, np.ndarray] = {}
    if 0 in wanted:
        out[0] = total.copy()
    for t, w in enumerate(trees.weights):
        feat, thr, left, right, value = (
            trees.feature[t], trees.threshold[t], trees.left[t], trees.right[t], trees.value[t],
        )
        xcol = np.array([col_of_feature.get(int(f), -1) for f in feat], dtype=np.int64)
        node = np.zeros(n, dtype=np.int64)
        for _ in range(len(feat)):
            inner = np.nonzero(feat[node] >= 0)[0]
            if not len(inner):
                break
            at = node[inner]
            xv = x[inner, xcol[at]]
            node[inner] = np.where(xv <= thr[at], left[at], right[at])
        total = total + w * log_odds_scale * value[node]
        if t + 1 in wanted:
            out[t + 1] = total.copy()
    return [out[k] for k in prefixes]


def with_contributions(detector: Detector, scored: DataFrame, passthrough: list[str], wanted: Column | None = None) -> DataFrame:
    """Adds ``contributions`` (array of 81 doubles, in input order), ``margin`` and ``bias``.

    Only the used feature values go to Python.  Rows for which ``wanted`` isn't true get nulls and cost nothing there.
    """
    trees = detector.trees
    explain = attribution(trees)

    @arrow_udf("struct<contributions:array<double>,margin:double>")
    def explained(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            phi, margin = explain(_matrix(lists, len(trees.used)))
            ends = pa.array(np.arange(len(phi) + 1, dtype=np.int32) * len(INPUT_NAMES))
            found = pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(phi.ravel())), pa.array(margin)], names=["contributions", "margin"]
            )
            there = np.asarray(lists.is_valid())
            yield found.take(pa.array(np.cumsum(there) - 1, mask=~there))

    values = used_feature_values(F.col(FEATURES), trees.used)
    prepared = scored.select(*passthrough, (values if wanted is None else F.when(wanted, values)).alias("_x"))
    _plans, bias = explain_plan(trees)
    return prepared.select(*passthrough, explained("_x").alias("_e")).select(*passthrough, "_e.*", F.lit(bias).alias("bias"))


def prefix_probabilities(detector_trees: TreeTables, scored: DataFrame, passthrough: list[str], prefixes: list[int]) -> DataFrame:
    """One row per input row and prefix: ``trees`` and the probability of the first ``trees`` trees."""
    trees = detector_trees
    col_of_feature = {f: k for k, f in enumerate(trees.used)}
    prepared = scored.select(*passthrough, used_feature_values(F.col(FEATURES), trees.used).alias("_x"))
    schema = T.StructType(
        [prepared.schema[c] for c in passthrough]
        + [T.StructField("trees", T.IntegerType()), T.StructField("probability", T.DoubleType())]
    )

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column("_x"), len(trees.used))
            margins = ensemble_margins(trees, x, col_of_feature, prefixes)
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in passthrough]
            for k, m in zip(prefixes, margins):
                extra = [pa.array(np.full(batch.num_rows, k, dtype=np.int32)), pa.array(1.0 / (1.0 + np.exp(-m)))]
                yield pa.RecordBatch.from_arrays(arrays + extra, names=passthrough + ["trees", "probability"])

    return prepared.mapInArrow(run, schema)


def importances(detector: Detector) -> pd.DataFrame:
    """Importance per model input, token slots summed into ``text``, scaled to a total of 100."""
    vec = detector.gbt.featureImportances.toArray()
    totals = np.zeros(len(INPUT_NAMES))
    for i, v in enumerate(vec):
        totals[input_index(i)] += v
    s = totals.sum()
    scaled = totals * (100.0 / s) if s > 0 else np.full(len(INPUT_NAMES), 100.0 / len(INPUT_NAMES))
    return pd.DataFrame({"feature": INPUT_NAMES, "importance": scaled})
