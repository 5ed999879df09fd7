"""The price-band classifier: one MLlib ``Pipeline`` of encoders and a random
forest, trained, evaluated, tuned, saved, reloaded and applied on executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators import features as FT

# The forest the notebook trains: 100 trees, Gini impurity, square-root
# feature sampling, trees as deep as the engine permits (Spark's limit is 30).
# "sqrt" here means floor(sqrt(features)) candidates per split, the usual
# rule for classification forests; Spark's own "sqrt" rounds up instead.
FOREST_PARAMS = {"numTrees": 100, "impurity": "gini", "featureSubsetStrategy": "sqrt", "maxDepth": 30,
                 "seed": FT.SPLIT_SEED}
# Engine settings that change speed, not the trees: a larger buffer for split
# statistics lets one pass over the data grow more nodes, and caching node
# ids avoids re-walking every tree for every row at each level.
TRAINING_SETTINGS = {"maxMemoryInMB": 1024, "cacheNodeIds": True}

# Rows are dealt to this many training tasks; raise it for a training set beyond some tens of GB.
TRAINING_PARTITIONS = 32

# From this many training rows on, rows with the same label and features are counted together, in up to so many
# parts. A tree sees label counts only, so it needs no row twice; each tree draws the parts instead of the rows.
COUNTED_FROM = 50_000
COUNTED_PARTS = 32

# Tuning grid: 10 trees of depth 3, and the share of the training rows that a
# node must hold to be split. Spark limits the parts instead of the node, so each part must hold half of it.
TUNING_FRACTIONS = (0.2, 0.5)
TUNING_PARAMS = {"numTrees": 10, "maxDepth": 3, "seed": FT.SPLIT_SEED}


def spread(df: DataFrame, key: str = FT.KEY, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Deal the rows to a fixed number of partitions by key, sorted within each.

    Tree training draws its samples by partition and row position, so the same
    rows must stand in the same places on a cluster of any size for a seed to
    give the same forest.
    """
    return df.repartition(partitions, key).sortWithinPartitions(key)


def counted(train: DataFrame, counted_from: int = COUNTED_FROM, parts: int = COUNTED_PARTS) -> DataFrame:
    """Key, label, features and ``weight``, the number of training rows that the row stands for.

    The weights add up to the number of training rows. Training then takes as long as there are different
    combinations of categories, not rows. Smaller training sets keep their rows, each with weight 1.
    """
    columns = [FT.LABEL, *FT.FEATURES]
    if train.count() < counted_from:
        return train.select(FT.KEY, *columns, F.lit(1.0).alias("weight"))
    return train.groupBy(*columns, F.pmod(F.xxhash64(FT.KEY), F.lit(parts)).alias("part")) \
        .agg(F.min(FT.KEY).alias(FT.KEY), F.count(F.lit(1)).cast("double").alias("weight")).drop("part")


def fit_encoders(data: DataFrame):
    """Feature encoders and the label indexer, fitted on all records as the notebook does."""
    feats = Pipeline(stages=FT.one_hot_stages()).fit(data)
    lab = FT.label_indexer().fit(data)
    return feats, lab


def fit_forest(train: DataFrame, encoding_data: DataFrame | None = None, **params) -> PipelineModel:
    """Fit encoders on ``encoding_data`` (default ``train``) and the forest on ``train``.

    The result is one ``PipelineModel`` of the fitted encoders, the forest
    and a decoder from index back to label; it needs no label column to
    predict, so it scores new requests as they are.
    """
    params = {**FOREST_PARAMS, **TRAINING_SETTINGS, **params}
    feats, lab = fit_encoders(train if encoding_data is None else encoding_data)
    if params.get("featureSubsetStrategy") == "sqrt":
        n_features = sum(len(c) for c in FT.feature_categories(feats))
        params["featureSubsetStrategy"] = str(max(1, math.isqrt(n_features)))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_index", weightCol="weight", **params)
    encoded = spread(lab.transform(feats.transform(counted(train))).select(FT.KEY, "features", "label_index", "weight")).cache()
    try:
        fitted_forest = forest.fit(encoded)
    finally:
        encoded.unpersist()
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=lab.labels)
    return PipelineModel(stages=[*feats.stages, fitted_forest, decode])


def label_names(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def feature_names(model: PipelineModel, features: Sequence[str] = FT.FEATURES) -> list[str]:
    return FT.indicator_names(FT.feature_categories(model), features)


def forest_stage(model: PipelineModel):
    return model.stages[-2]


def predict(model: PipelineModel, df: DataFrame, key: str = FT.KEY, keep: Sequence[str] = ()) -> DataFrame:
    """Key, kept columns, the predicted label and its probability as ``score``.

    The forest is asked once for each combination of feature values, since equal rows get equal answers.
    """
    inputs = F.struct(*FT.FEATURES).alias("inputs")
    answers = model.transform(df.select(*FT.FEATURES).distinct()) \
        .select(inputs, "predicted", F.array_max(vector_to_array("probability")).alias("score"))
    return df.select(key, *keep, inputs).join(answers, "inputs").select(key, *keep, "predicted", "score")


def feature_importances(spark: SparkSession, model: PipelineModel, k: int = 21) -> DataFrame:
    """The ``k`` most important named indicators (normalized impurity importance)."""
    imp = forest_stage(model).featureImportances.toArray().tolist()
    rows = sorted(zip(feature_names(model), imp), key=lambda r: (-r[1], r[0]))[:k]
    return spark.createDataFrame([(n, float(v)) for n, v in rows], "indicator string, importance double")


def confusion_counts(spark: SparkSession, scored: DataFrame, labels: Sequence[str],
                     predicted: str = "predicted", actual: str = "actual") -> DataFrame:
    """Counts of every (predicted, actual) pair over ``labels``, zeros included."""
    grid = spark.createDataFrame([(p, a) for p in labels for a in labels], "predicted string, actual string")
    counts = scored.groupBy(F.col(predicted).alias("predicted"), F.col(actual).alias("actual")) \
        .agg(F.count(F.lit(1)).alias("nb"))
    return grid.join(counts, ["predicted", "actual"], "left") \
        .select("predicted", "actual", F.coalesce("nb", F.lit(0)).cast("long").alias("nb"))


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Computed from the confusion counts alone; a zero denominator gives 0.
    Labels that never occur as actual or predicted are left out.
    """
    c = confusion
    pred_tot = c.groupBy(F.col("predicted").alias("label")).agg(F.sum("nb").alias("n_pred"))
    act_tot = c.groupBy(F.col("actual").alias("label")).agg(F.sum("nb").alias("support"))
    hits = c.where(F.col("predicted") == F.col("actual")).select(F.col("actual").alias("label"), F.col("nb").alias("tp"))
    per = (pred_tot.join(act_tot, "label", "full_outer").join(hits, "label", "left")
           .select("label", F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("n_pred", F.lit(0)).alias("n_pred"),
                   F.coalesce("support", F.lit(0)).alias("support"))
           .where((F.col("n_pred") > 0) | (F.col("support") > 0)))
    prec = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(F.lit(0.0))
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    labels = per.select("label", prec.alias("precision"), rec.alias("recall"), "support", "tp")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    labels = labels.withColumn("f1", f1)
    tot = labels.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"), F.count(F.lit(1)).alias("k"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("wr"),
                     F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.when(F.col("n") > 0, F.col("tp") / F.col("n")).otherwise(F.lit(0.0))

    def wmean(c):
        return F.when(F.col("n") > 0, F.col(c) / F.col("n")).otherwise(F.lit(0.0))

    def row(name, p, r, f):
        return tot.select(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                          r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                          F.col("n").alias("support"))

    summary = (row("accuracy", acc, acc, acc)
               .unionByName(row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")))
               .unionByName(row("weighted avg", wmean("wp"), wmean("wr"), wmean("wf"))))
    cols = ["label", "precision", "recall", "f1", "support"]
    out = labels.select(*cols).unionByName(summary.select(*cols))
    return out.select("label", F.col("precision").cast("double"), F.col("recall").cast("double"),
                      F.col("f1").cast("double"), F.col("support").cast("long"))


def tune_forest(train: DataFrame, encoding_data: DataFrame, fractions: Sequence[float] = TUNING_FRACTIONS,
                folds: int = 3, fold_col: str = "fold", parallelism: int = 2):
    """Cross-validated grid search over the minimum node share, on accuracy.

    ``train`` must carry ``fold_col`` (stratified folds). Returns the
    per-candidate mean accuracies (in ``fractions`` order) and the fitted
    ``CrossValidatorModel``, whose best model is refitted on all of ``train``.
    """
    feats, lab = fit_encoders(encoding_data)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_index", **TUNING_PARAMS,
                                    **TRAINING_SETTINGS)
    grid = ParamGridBuilder().addGrid(forest.minWeightFractionPerNode,
                                      [f / 2 for f in fractions]).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", predictionCol="prediction",
                                                  metricName="accuracy")
    cv = CrossValidator(estimator=forest, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                        foldCol=fold_col, parallelism=parallelism, seed=FT.SPLIT_SEED)
    encoded = spread(lab.transform(feats.transform(train)).select("features", "label_index", fold_col)).cache()
    try:
        cv_model = cv.fit(encoded)
    finally:
        encoded.unpersist()
    return list(cv_model.avgMetrics), cv_model, feats, lab


def valid_inputs(model: PipelineModel, features: Sequence[str] = FT.FEATURES):
    """Condition that every feature value is a category the model knows."""
    cond = F.lit(True)
    for f, cats in zip(features, FT.feature_categories(model)):
        cond = cond & F.coalesce(F.col(f).isin(*cats), F.lit(False))
    return cond


def score_table(model: PipelineModel, df: DataFrame, key: str = "query_id",
                features: Sequence[str] = FT.FEATURES) -> DataFrame:
    """Predicted label and its probability for every row; unknown or NULL inputs give NULLs.

    Inputs are lower-cased (not trimmed) before they are checked and scored.
    """
    lowered = df.select(key, *[F.lower(F.col(f)).alias(f) for f in features])
    ok = valid_inputs(model, features)
    good = predict(model, lowered.where(ok), key).select(key, F.col("predicted").alias("buying"), "score")
    bad = lowered.where(~ok).select(key, F.lit(None).cast("string").alias("buying"),
                                    F.lit(None).cast("double").alias("score"))
    return good.unionByName(bad)
