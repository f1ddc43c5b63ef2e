"""Delay classifiers: modelling rows, reproducible splits and folds, class
weights, fitted models, cross-validation and classification reports.

The four features are small integers (previous delay 0/1, hour 0-23,
thunderstorm 0/1, slot control 0/1), so all models train on rows grouped by
(features, label), counted in one distributed aggregation and used as weights:
the objective is the same as on the rows, and the fit touches a few hundred
rows whatever the data size. Forests draw their samples from the counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.plans.forests import forest_probabilities, grow_forests

LABEL = "dep_del15"
FEATURES = ["prev_fl_del", "crs_dep_hour", "dep_thunderstorm", "arr_slot_controlled"]
FLIGHT_KEY = ["tail_num", "crs_dep_datetime", "crs_arr_datetime", "origin", "dest"]

DEFAULT_SEED = 101
DEFAULT_TEST_SHARE = 0.3
DEFAULT_FOLDS = 10
# Buckets per label when numbering rows for folds; keeps each window task small.
FOLD_BUCKETS = 4096
# Class-1 weight candidates of the grid searches; class 0 gets 1 - w1.
LOGISTIC_GRID = (0.85, 0.80, 0.75, 0.70, 0.65)
FOREST_GRID = (0.80, 0.75, 0.70, 0.65)
FINAL_LOGISTIC_WEIGHTS = (0.30, 0.70)
FINAL_FOREST_WEIGHTS = (0.33, 0.67)
DEFAULT_TREES = 100
# Fold fits submitted to Spark at once (each is a distributed job).
FOLD_PARALLELISM = 4
FINAL_FOREST_TREES = 50
MAX_TREE_DEPTH = 30

_HASH_SCALE = 1 << 30


# ---------------------------------------------------------------- rows, splits, folds

def model_input(fresh: DataFrame) -> DataFrame:
    """The label and the four features, copied unchanged."""
    return fresh.select(LABEL, *FEATURES)


def key_hash(seed: int, cols: list[str] = FLIGHT_KEY) -> Column:
    """A 64-bit hash of the flight key and a seed; independent of row order."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def key_uniform(seed: int, cols: list[str] = FLIGHT_KEY) -> Column:
    """A number in [0, 1) that is a fixed function of the key and seed."""
    return F.pmod(key_hash(seed, cols), F.lit(_HASH_SCALE)) / F.lit(float(_HASH_SCALE))


def assign_split(df: DataFrame, seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a hash of the flight key and seed."""
    return df.withColumn("split", F.when(key_uniform(seed) < test_share, "test").otherwise("train"))


def assign_folds(df: DataFrame, k: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED,
                 label: str = LABEL, buckets: int = FOLD_BUCKETS) -> DataFrame:
    """Add ``fold`` 0..k-1 so that within each label the fold sizes differ by at most one.

    Rows are ranked within their label by (hash of key and seed, key) and dealt
    out round-robin. The rank is computed without a per-label window over all
    rows: rows are numbered inside hash buckets, and each bucket's offset comes
    from a small table of bucket counts.
    """
    h = key_hash(seed)
    staged = df.withColumns({"_h": h, "_bk": F.pmod(h, F.lit(buckets))})
    w = Window.partitionBy(label, "_bk").orderBy("_h", *FLIGHT_KEY)
    staged = staged.withColumn("_rn", F.row_number().over(w))
    sizes = staged.groupBy(label, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(label).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    out = staged.join(sizes, [label, "_bk"], "inner")
    rank = F.col("_off") + F.col("_rn") - 1
    return out.withColumn("fold", F.pmod(rank, F.lit(k)).cast("int")).drop("_h", "_bk", "_rn", "_off")


def class_weight(label: Column, w0: float, w1: float) -> Column:
    return F.when(label == 1, F.lit(w1)).otherwise(F.lit(w0)).cast("double")


# ---------------------------------------------------------------- metrics

def confusion_counts(pred: DataFrame, label: str = LABEL, prediction: str = "prediction",
                     weight: str | None = None) -> DataFrame:
    """Four rows (label, prediction) in {0, 1} x {0, 1}, zero counts included."""
    w = F.col(weight) if weight else F.lit(1)
    cells = [(lab, p) for lab in (0, 1) for p in (0, 1)]
    agg = pred.agg(*[F.coalesce(F.sum(F.when((F.col(label) == lab) & (F.col(prediction) == p), w)), F.lit(0))
                     .alias(f"n{lab}{p}") for lab, p in cells])
    arr = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(p).alias("prediction"),
                             F.col(f"n{lab}{p}").cast("long").alias("rows")) for lab, p in cells])
    return agg.select(F.explode(arr).alias("_c")).select("_c.*")


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def classification_report(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted
    averages; an undefined ratio is 0."""
    c = pred.agg(*[F.count_if((F.col(label) == lab) & (F.col(prediction) == p)).cast("double").alias(f"n{lab}{p}")
                   for lab in (0, 1) for p in (0, 1)])
    tn, fp, fn, tp = F.col("n00"), F.col("n01"), F.col("n10"), F.col("n11")
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * p1 * r1, p1 + r1), _ratio(2 * p0 * r0, p0 + r0)
    s0, s1 = tn + fp, fn + tp
    total = s0 + s1
    acc = _ratio(tp + tn, total)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, total), _ratio(r0 * s0 + r1 * s1, total),
            _ratio(f1_0 * s0 + f1_1 * s1, total), total),
    )
    return c.select(F.explode(rows).alias("_r")).select("_r.*")


def class1_f1(tp: float, fp: float, fn: float) -> float:
    p = tp / (tp + fp) if tp + fp else 0.0
    r = tp / (tp + fn) if tp + fn else 0.0
    return 2 * p * r / (p + r) if p + r else 0.0


# ---------------------------------------------------------------- models

def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def grouped(df: DataFrame, weight: Column | None = None, by: list[str] | None = None) -> DataFrame:
    """Rows grouped by (by..., features, label) with their summed weight ``w``."""
    w = weight if weight is not None else F.lit(1.0)
    return (df.groupBy(*(by or []), *FEATURES, LABEL).agg(F.sum(w).cast("double").alias("w")))


def fit_logistic(groups: DataFrame) -> Model:
    """Minimize sum(w * log-loss) + 0.5 * |coefficients|^2 (intercept free) on grouped rows."""
    total = groups.agg(F.sum("w")).first()[0] or 1.0
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol="w",
                            regParam=1.0 / total, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=1000, tol=1e-12)
    return lr.fit(assembler().transform(groups))


def fit_tree(groups: DataFrame) -> Model:
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, weightCol="w",
                                  maxDepth=MAX_TREE_DEPTH, maxBins=32, minInstancesPerNode=1,
                                  minInfoGain=0.0, impurity="gini", seed=DEFAULT_SEED)
    return tree.fit(assembler().transform(groups))


def label_counts(rows: DataFrame, w0: float = 1.0, w1: float = 1.0) -> DataFrame:
    """Rows of each label per feature combination, and what one of them weighs."""
    return rows.groupBy(*FEATURES).agg(
        F.count_if(F.col(LABEL) == 0).alias("n0"), F.count_if(F.col(LABEL) == 1).alias("n1")).withColumns(
        {"w0": F.lit(float(w0)), "w1": F.lit(float(w1))})


def fit_forest(rows: DataFrame, num_trees: int = DEFAULT_TREES, seed: int = DEFAULT_SEED,
               weights: tuple[float, float] = (1.0, 1.0)) -> DataFrame:
    """The nodes of a forest for rows weighted by label."""
    return grow_forests(label_counts(rows, *weights), FEATURES, num_trees, seed)


def score_forest(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (of class 1) and ``prediction`` (1 when it exceeds 0.5)."""
    known = forest_probabilities(nodes, rows.select(*FEATURES).distinct(), FEATURES)
    return rows.join(known, FEATURES, "left").select(*rows.columns, "probability").withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))


def score(model: Model, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (of class 1) and ``prediction`` (1 when it exceeds 0.5)."""
    out = model.transform(assembler().transform(rows))
    p1 = vector_to_array(F.col("probability"))[1]
    keep = [c for c in rows.columns]
    return out.select(*keep, p1.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))


def combo_shares(train: DataFrame, weight: Column | None = None) -> DataFrame:
    """Per feature combination of the training rows: weighted share of label 1."""
    w = weight if weight is not None else F.lit(1.0)
    return train.groupBy(*FEATURES).agg(
        (F.sum(F.when(F.col(LABEL) == 1, w).otherwise(0)) / F.sum(w)).alias("_share"))


def score_tree(model: Model, train: DataFrame, rows: DataFrame) -> DataFrame:
    """A fully grown tree ends in leaves of single feature combinations, so a seen
    combination scores its training share; unseen ones fall back to the fitted tree."""
    shares = F.broadcast(combo_shares(train))  # at most one row per feature combination
    scored = score(model, rows).join(shares, FEATURES, "left")
    p = F.coalesce(F.col("_share"), F.col("probability"))
    return scored.withColumn("probability", p).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")).drop("_share")


def prediction_output(scored: DataFrame) -> DataFrame:
    return scored.select(*FLIGHT_KEY, LABEL, F.col("probability").cast("double"),
                         F.col("prediction").cast("int"))


# ---------------------------------------------------------------- cross-validation

def _fold_f1_grouped(groups: DataFrame, k: int, fit, w1: float | None = None) -> float:
    """Mean class-1 F1 over folds for a model fitted on grouped rows.

    ``groups`` holds (fold, features, label, n) counts; training weights are the
    counts times the class weight when ``w1`` is given.
    """
    def one_fold(i):
        train = groups.filter(F.col("fold") != i)
        if w1 is not None:
            train = train.withColumn("w", F.col("n") * class_weight(F.col(LABEL), 1.0 - w1, w1))
        else:
            train = train.withColumn("w", F.col("n").cast("double"))
        train = train.groupBy(*FEATURES, LABEL).agg(F.sum("w").alias("w"))
        model = fit(train)
        test = groups.filter(F.col("fold") == i)
        pred = model.transform(assembler().transform(test))
        p1 = vector_to_array(F.col("probability"))[1]
        if fit is fit_tree:
            shares = (train.groupBy(*FEATURES)
                      .agg((F.sum(F.when(F.col(LABEL) == 1, F.col("w")).otherwise(0)) / F.sum("w")).alias("_s")))
            pred = pred.join(F.broadcast(shares), FEATURES, "left")
            p1 = F.coalesce(F.col("_s"), p1)
        pred = pred.withColumn("_p", (p1 > 0.5).cast("int"))
        row = pred.agg(
            F.sum(F.when((F.col(LABEL) == 1) & (F.col("_p") == 1), F.col("n")).otherwise(0)).alias("tp"),
            F.sum(F.when((F.col(LABEL) == 0) & (F.col("_p") == 1), F.col("n")).otherwise(0)).alias("fp"),
            F.sum(F.when((F.col(LABEL) == 1) & (F.col("_p") == 0), F.col("n")).otherwise(0)).alias("fn"),
        ).first()
        return class1_f1(float(row.tp or 0), float(row.fp or 0), float(row.fn or 0))

    with ThreadPoolExecutor(FOLD_PARALLELISM) as pool:
        scores = list(pool.map(one_fold, range(k)))
    return sum(scores) / k


def fold_counts(folded: DataFrame) -> DataFrame:
    """(fold, features, label) counts: the only data the grouped models need."""
    return folded.groupBy("fold", *FEATURES, LABEL).agg(F.count(F.lit(1)).cast("double").alias("n")).cache()


def forest_fold_f1(counts: DataFrame, k: int, num_trees: int, seed: int,
                   weights: list[tuple[float, float]]) -> dict[float, float]:
    """Mean class-1 F1 over folds of one forest per fold and pair of class weights, by
    the weight of class 1. All forests grow in one job."""
    keys = ["w1", "held"]
    held = F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    pair = F.explode(F.array(*(F.struct(F.lit(float(a)).alias("w0"), F.lit(float(b)).alias("w1")) for a, b in weights)))
    rows = counts.groupBy("fold", *FEATURES).agg(*(
        F.sum(F.when(F.col(LABEL) == label, F.col("n")).otherwise(0)).cast("long").alias(f"n{label}") for label in (0, 1)))
    dealt = rows.withColumn("held", held).withColumn("pair", pair).select("*", "pair.*")
    train = dealt.where("fold != held").groupBy("w0", *keys, *FEATURES).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    test = dealt.where("fold = held").select(*keys, *FEATURES, "n0", "n1")
    nodes = grow_forests(train, FEATURES, num_trees, seed, keys)
    found = test.join(forest_probabilities(nodes, test, FEATURES, keys), [*keys, *FEATURES])
    late = F.col("probability") > 0.5
    hits = found.groupBy(*keys).agg(F.sum(F.when(late, F.col("n1")).otherwise(0)).alias("tp"),
                                    F.sum(F.when(late, F.col("n0")).otherwise(0)).alias("fp"),
                                    F.sum(F.when(late, 0).otherwise(F.col("n1"))).alias("fn")).collect()
    return {float(b): sum(class1_f1(r.tp, r.fp, r.fn) for r in hits if r.w1 == b) / k for _, b in weights}


def cross_validated_f1(folded: DataFrame, k: int = DEFAULT_FOLDS, num_trees: int = DEFAULT_TREES,
                       seed: int = DEFAULT_SEED) -> list[tuple[str, int, float]]:
    """Mean class-1 F1 over ``k`` folds for the three unweighted models."""
    counts = fold_counts(folded)
    out = [("logistic_regression", k, _fold_f1_grouped(counts, k, fit_logistic)),
           ("decision_tree", k, _fold_f1_grouped(counts, k, fit_tree)),
           ("random_forest", k, forest_fold_f1(counts, k, num_trees, seed, [(1.0, 1.0)])[1.0])]
    counts.unpersist()
    return out


def grid_search(folded: DataFrame, kind: str, grid, k: int, num_trees: int = DEFAULT_TREES,
                seed: int = DEFAULT_SEED) -> list[tuple[float, float, int, float, int]]:
    """Mean class-1 F1 per class-1 weight; the best (ties to larger w1) is flagged."""
    counts = fold_counts(folded)
    if kind == "logistic":
        found = {w1: _fold_f1_grouped(counts, k, fit_logistic, w1) for w1 in grid}
    else:
        found = forest_fold_f1(counts, k, num_trees, seed, [(1.0 - w1, w1) for w1 in grid])
    counts.unpersist()
    scores = [(float(w1), found[w1]) for w1 in grid]
    best = max(scores, key=lambda s: (s[1], s[0]))[0]
    return [(w1, round(1.0 - w1, 10), k, f1, int(w1 == best)) for w1, f1 in scores]
