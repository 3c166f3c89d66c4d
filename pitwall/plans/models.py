"""Training, evaluating, saving and applying race-outcome classifiers with MLlib.

The latest season is held out. Missing feature values are filled from
training rows only. Logistic regression runs on features centred and scaled
by training means and population deviations, with class-balanced row
weights; boosted trees use the raw features. Every fitted pipeline is saved
whole, so scoring reloads exactly what was evaluated.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.features import FEATURE_COLUMNS, TARGET_RULES

MODEL_KINDS = ("logistic", "boosted_trees")
TARGETS = tuple(TARGET_RULES)
GBT_PARAMS = {"maxIter": 200, "maxDepth": 4, "stepSize": 0.05, "seed": 42, "lossType": "logistic"}
LOGISTIC_MAX_ITER = 1000
METRICS_DDL = ("model STRING, target STRING, test_season INT, train_rows BIGINT, test_rows BIGINT, "
               "accuracy DOUBLE, precision DOUBLE, recall DOUBLE, auc DOUBLE")

_IMPUTED = [f"{c}__in" for c in FEATURE_COLUMNS]
_SCALED = [f"{c}__z" for c in FEATURE_COLUMNS]


def split_by_season(training: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """(train, test, test_season): the latest season is the test set, all earlier ones train."""
    test_season = training.agg(F.max("season")).first()[0]
    if test_season is None:
        raise ValueError("the training set is empty")
    return (training.where(F.col("season") < test_season), training.where(F.col("season") == test_season),
            int(test_season))


def _filler(train: DataFrame) -> SQLTransformer:
    """Copy the features to doubles, filling NULLs with the training mean (0 when a column has none)."""
    means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in FEATURE_COLUMNS]).first()
    exprs = []
    for c, out in zip(FEATURE_COLUMNS, _IMPUTED):
        fill = means[c] if means[c] is not None else 0.0
        exprs.append(f"COALESCE(CAST({c} AS DOUBLE), {fill!r}) AS {out}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def _scaler(imputed_train: DataFrame) -> SQLTransformer:
    """Centre and scale by training mean and population deviation (deviation 0 scales by 1)."""
    aggs = []
    for c in _IMPUTED:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = imputed_train.agg(*aggs).first()
    exprs = []
    for c, z in zip(_IMPUTED, _SCALED):
        mean = stats[f"m_{c}"] or 0.0
        dev = stats[f"s_{c}"] or 0.0
        dev = dev if dev > 0 else 1.0
        exprs.append(f"({c} - ({mean!r})) / ({dev!r}) AS {z}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def balanced_weights(train: DataFrame, target: str) -> DataFrame:
    """Row weight n / (2 x rows of the row's class)."""
    counts = {r[target]: r["n"] for r in train.groupBy(target).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    expr = None
    for label, k in counts.items():
        w = n / (2.0 * k)
        expr = F.when(F.col(target) == label, F.lit(w)) if expr is None else expr.when(F.col(target) == label, F.lit(w))
    return train.withColumn("_weight", expr if expr is not None else F.lit(1.0))


def _dealt_evenly(rows: DataFrame) -> DataFrame:
    """Deal rows out so that every core has equally many: each tree level waits for the slowest task.

    Rows that come as one part are few and stay as they are.
    """
    cores, parts = rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
    return rows if parts <= 1 else rows.repartition(cores * -(-parts // (4 * cores)))


def fit_model(train: DataFrame, target: str, kind: str) -> PipelineModel:
    """Fit a whole pipeline (fill, [scale], assemble, classifier) for ``target`` on ``train``."""
    train = train.where(F.col(target).isNotNull())
    if train.isEmpty():
        raise ValueError(f"no labelled training rows for {target}: every season but the held-out one lacks data")
    filler = _filler(train)
    prepared = filler.transform(train).withColumn("label", F.col(target).cast("double"))
    if kind == "logistic":
        scaler = _scaler(prepared)
        weighted = balanced_weights(prepared, target)
        n = weighted.count()
        assembler = VectorAssembler(inputCols=_SCALED, outputCol="features")
        data = assembler.transform(scaler.transform(weighted)).cache()
        clf = LogisticRegression(featuresCol="features", labelCol="label", weightCol="_weight",
                                 maxIter=LOGISTIC_MAX_ITER, regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                                 standardization=False, fitIntercept=True)
        fitted = clf.fit(data)
        data.unpersist()
        return PipelineModel(stages=[filler, scaler, assembler, fitted])
    if kind == "boosted_trees":
        assembler = VectorAssembler(inputCols=_IMPUTED, outputCol="features")
        data = _dealt_evenly(assembler.transform(prepared).select("features", "label")).cache()
        fitted = GBTClassifier(featuresCol="features", labelCol="label", **GBT_PARAMS).fit(data)
        data.unpersist()
        return PipelineModel(stages=[filler, assembler, fitted])
    raise ValueError(f"unknown model kind {kind!r}")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_prob`` (class-1 probability) and ``predicted_label`` (prob >= 0.5)."""
    out = model.transform(df)
    prob = vector_to_array(F.col("probability")).getItem(1)
    scored = out.withColumn("predicted_prob", prob)
    scored = scored.withColumn("predicted_label", F.when(F.col("predicted_prob") >= 0.5, 1).otherwise(0))
    return scored.drop("features", "rawPrediction", "probability", "prediction", *_IMPUTED, *_SCALED)


def classification_metrics(scored: DataFrame, target: str) -> dict:
    """Accuracy, precision and recall of class 1 (0 when undefined) and the exact ROC area."""
    label = F.col(target)
    pred = F.col("predicted_label")
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((pred == 1) & (label == 1)).alias("tp"),
        F.count_if((pred == 1) & (label == 0)).alias("fp"),
        F.count_if((pred == 0) & (label == 1)).alias("fn"),
        F.count_if((pred == 0) & (label == 0)).alias("tn")).first()
    n, tp, fp, fn, tn = row["n"], row["tp"], row["fp"], row["fn"], row["tn"]
    auc = None
    if tp + fn > 0 and fp + tn > 0:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="predicted_prob", labelCol="_label",
                                                  metricName="areaUnderROC", numBins=0)
        auc = evaluator.evaluate(scored.select("predicted_prob", label.cast("double").alias("_label")))
    return {
        "accuracy": (tp + tn) / n if n else None,
        "precision": tp / (tp + fp) if tp + fp else 0.0,
        "recall": tp / (tp + fn) if tp + fn else 0.0,
        "auc": auc,
    }


def model_path(models_dir: str, kind: str, target: str) -> str:
    """Where the pipeline for (kind, target) is saved."""
    return f"{models_dir.rstrip('/')}/{kind}__{target}"


def train_and_evaluate(training: DataFrame, target: str, kind: str, models_dir: str,
                       split: tuple | None = None) -> dict:
    """Fit on earlier seasons, evaluate on the latest, save the pipeline; return the metrics row."""
    train, test, test_season = split or split_by_season(training)
    model = fit_model(train, target, kind)
    model.write().overwrite().save(model_path(models_dir, kind, target))
    metrics = classification_metrics(score(model, test), target)
    return {"model": kind, "target": target, "test_season": test_season,
            "train_rows": train.count(), "test_rows": test.count(), **metrics}


def load_model(models_dir: str, kind: str, target: str) -> PipelineModel:
    """Load a saved pipeline; a missing model is an error."""
    return PipelineModel.load(model_path(models_dir, kind, target))


def apply_grid_fallback(features: DataFrame) -> DataFrame:
    """Where the grid is unknown but qualifying is, use qualifying as the grid with no penalty;
    drop rows still lacking either."""
    fallback = F.col("grid_position").isNull() & F.col("qualifying_position").isNotNull()
    return (features.withColumns({
        "grid_penalty_positions": F.when(fallback, F.lit(0)).otherwise(F.col("grid_penalty_positions")),
        "grid_position": F.when(fallback, F.col("qualifying_position")).otherwise(F.col("grid_position")),
    }).dropna(subset=["grid_position", "qualifying_position"]))


def rank_race_predictions(scored: DataFrame, target: str, top_n: int | None = None) -> DataFrame:
    """Rank each race's drivers by probability, mark hits, misses and DNFs, and the race accuracy.

    A race counts as having results when any finish is known; accuracy uses
    classified drivers only, over all scored drivers of the race.
    """
    race = Window.partitionBy("race_id")
    ranked_w = Window.partitionBy("race_id").orderBy(F.desc("predicted_prob"), F.asc("driver_id"))
    fin = F.col("finish_position")
    has_results = F.max(fin.isNotNull().cast("int")).over(race) == 1
    outcome = (F.when(~has_results, F.lit(None).cast("string")).when(fin.isNull(), F.lit("dnf"))
               .when(F.col("predicted_label") == F.col(target), F.lit("hit")).otherwise(F.lit("miss")))
    df = scored.withColumn("outcome", outcome).withColumn("predicted_rank", F.row_number().over(ranked_w))
    hits = F.count_if(F.col("outcome") == "hit").over(race)
    judged = F.count_if(F.col("outcome").isin("hit", "miss")).over(race)
    df = df.withColumn("race_accuracy", F.when(judged > 0, hits / judged.cast("double")))
    if top_n is not None:
        df = df.where(F.col("predicted_rank") <= top_n)
    return df.select("race_id", F.col("predicted_rank").cast("int").alias("predicted_rank"), "driver_id",
                     "grid_position", "qualifying_position", "predicted_prob",
                     F.col("predicted_label").cast("int").alias("predicted_label"), "finish_position",
                     "outcome", "race_accuracy")
