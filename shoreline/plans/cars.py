"""Car-record queries: exploration, encoding, the stratified split, and the
price-band forest (train, evaluate, tune, persist, score).

Trained models and splits are written under a fresh folder of the shared
checkpoint root (``spark.checkpoint.dir``), or under ``out_dir`` when given.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.operators import features as FT
from shoreline.operators import models as M
from shoreline.operators import profiling as P
from shoreline.session import new_work_dir
from shoreline.sources import files
from shoreline.sources.tables import read_table

CAR_COLUMNS = ("buying", "maint", "doors", "persons", "lug_boot", "safety", "class")
FACET_FEATURES = ("maint", "doors", "persons", "lug_boot", "safety", "class")


def _cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_evaluations")


def car_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each value occurs in each column of the car records."""
    return P.value_counts(_cars(spark, tables_dir), CAR_COLUMNS)


def car_facet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts within each value of each other column."""
    return P.facet_counts(_cars(spark, tables_dir), FT.LABEL, FACET_FEATURES)


def profile_car_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, and type and non-NULL count per column."""
    return P.profile_table(_cars(spark, tables_dir))


def preview_car_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five records with the smallest keys, in key order."""
    return P.preview_rows(_cars(spark, tables_dir), [FT.KEY], 5)


def select_car_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, label and the five model features."""
    return FT.select_features(_cars(spark, tables_dir))


def one_hot_encode_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One named indicator per feature category, categories sorted, none dropped."""
    return FT.one_hot_long(_cars(spark, tables_dir))


def encode_buying_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-band labels with their sorted indices."""
    return FT.encode_labels(_cars(spark, tables_dir))


def split_records(spark: SparkSession, records: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stratified 70/30 split, saved as two Parquet datasets and read back."""
    split = FT.stratified_split(records)
    split.write.mode("errorifexists").partitionBy("split").parquet(os.path.join(out_dir, "splits"))
    stored = spark.read.parquet(os.path.join(out_dir, "splits"))
    return stored.where(F.col("split") == "train").drop("split"), stored.where(F.col("split") == "test").drop("split")


def stratified_split_cars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repeatable 70/30 split keeping each price band's share; both splits are saved."""
    out_dir = out_dir or new_work_dir(spark, "car-split")
    train, test = split_records(spark, _cars(spark, tables_dir).select(FT.KEY, *CAR_COLUMNS), out_dir)
    return (train.select(FT.KEY, FT.LABEL, F.lit("train").alias("split"))
            .unionByName(test.select(FT.KEY, FT.LABEL, F.lit("test").alias("split"))))


def train_forest_run(spark: SparkSession, records: DataFrame, out_dir: str, save_model: bool = True):
    """Split (both splits saved), fit the forest with encoders fitted on all records, and save the model.

    Returns ``(model, train, test, model_path)``; the path is None when the
    model is not saved.
    """
    train, test = split_records(spark, records, out_dir)
    model = M.fit_forest(train, encoding_data=records)
    path = None
    if save_model:
        path = os.path.join(out_dir, "model")
        model.write().save(path)
    return model, train, test, path


def scored_test_split(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Key, actual label, predicted label and its probability for the test rows."""
    return M.predict(model, test, FT.KEY, keep=[FT.LABEL])


def train_buying_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the price-band forest on the training split and predict the test split."""
    out_dir = out_dir or new_work_dir(spark, "car-forest")
    model, _, test, _ = train_forest_run(spark, _cars(spark, tables_dir), out_dir, save_model=False)
    return scored_test_split(model, test).select(FT.KEY, FT.LABEL, "predicted", "score")


def forest_feature_importances(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trained forest's normalized importance of every named indicator."""
    out_dir = out_dir or new_work_dir(spark, "car-forest")
    model, *_ = train_forest_run(spark, _cars(spark, tables_dir), out_dir, save_model=False)
    return M.feature_importances(spark, model, 21)


def _confusion(spark: SparkSession, model: PipelineModel, test: DataFrame) -> DataFrame:
    scored = scored_test_split(model, test).select("predicted", F.col(FT.LABEL).alias("actual"))
    return M.confusion_counts(spark, scored, M.label_names(model))


def confusion_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of every (predicted, actual) label pair on the test split, zeros included."""
    out_dir = out_dir or new_work_dir(spark, "car-forest")
    model, _, test, _ = train_forest_run(spark, _cars(spark, tables_dir), out_dir, save_model=False)
    return _confusion(spark, model, test)


def classification_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-label precision, recall, F1 and support, with accuracy and averages, on the test split."""
    out_dir = out_dir or new_work_dir(spark, "car-forest")
    model, _, test, _ = train_forest_run(spark, _cars(spark, tables_dir), out_dir, save_model=False)
    return M.classification_metrics(_confusion(spark, model, test))


def compare_train_test_quality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The classification report of one forest on its training and its test split, to show overfitting.

    Each split's confusion counts are written to ``<out>/confusion`` first.
    """
    out_dir = out_dir or new_work_dir(spark, "car-forest")
    model, train, test, _ = train_forest_run(spark, _cars(spark, tables_dir), out_dir, save_model=False)
    reports = []
    for name, rows in (("train", train), ("test", test)):
        path = os.path.join(out_dir, "confusion", f"split={name}")
        _confusion(spark, model, rows).write.mode("errorifexists").parquet(path)
        reports.append(M.classification_metrics(spark.read.parquet(path)).select(F.lit(name).alias("split"), "*"))
    return reports[0].unionByName(reports[1])


def persist_training_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, save, reload, and check the reloaded model predicts the test split the same."""
    out_dir = out_dir or new_work_dir(spark, "car-forest")
    model, _, _, path = train_forest_run(spark, _cars(spark, tables_dir), out_dir)
    test = spark.read.parquet(os.path.join(out_dir, "splits")).where(F.col("split") == "test").drop("split")
    reloaded = PipelineModel.load(path)
    before = M.predict(model, test, FT.KEY).select(FT.KEY, F.col("predicted").alias("predicted_before"))
    after = M.predict(reloaded, test, FT.KEY).select(FT.KEY, F.col("predicted").alias("predicted_after"))
    return before.join(after, FT.KEY).select(
        FT.KEY, "predicted_before", "predicted_after",
        F.coalesce(F.col("predicted_before") == F.col("predicted_after"), F.lit(False)).alias("same"))


def read_text_records(spark: SparkSession, path: str, names=CAR_COLUMNS) -> DataFrame:
    """Headerless text form of the records, keyed as read.

    The text carries no key, so each line gets ``monotonically_increasing_id``
    when read; the saved splits keep that key for later use.
    """
    return files.scan_headerless_csv(spark, path, names).withColumn(FT.KEY, F.monotonically_increasing_id())


def train_evaluate_from_text(spark: SparkSession, text_path: str, out_dir: str | None = None):
    """The whole notebook: read the text records, split, train, save, and report on the test split.

    Returns ``(report, model_path)``.
    """
    out_dir = out_dir or new_work_dir(spark, "car-notebook")
    records = read_text_records(spark, text_path)
    model, _, test, path = train_forest_run(spark, records, out_dir)
    return M.classification_metrics(_confusion(spark, model, test)), path


def score_requests(spark: SparkSession, model_path: str, requests: DataFrame) -> DataFrame:
    """Load the saved model and score every request (lower-cased inputs; unknown ones give NULLs)."""
    return M.score_table(PipelineModel.load(model_path), requests, "query_id")


def tune_buying_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validated search over the minimum node share; the refitted best is scored on the test split."""
    out_dir = out_dir or new_work_dir(spark, "car-tuning")
    records = _cars(spark, tables_dir)
    train, test = split_records(spark, records, out_dir)
    scores, cv_model, feats, lab = M.tune_forest(FT.stratified_folds(train), records)
    best_i = max(range(len(scores)), key=lambda i: (scores[i], -M.TUNING_FRACTIONS[i]))
    best = cv_model.bestModel
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=lab.labels)
    best_model = PipelineModel(stages=[*feats.stages, best, decode])
    best_model.write().save(os.path.join(out_dir, "best_model"))
    test_scored = M.predict(best_model, test, FT.KEY, keep=[FT.LABEL])
    test_accuracy = test_scored.agg(F.avg((F.col("predicted") == F.col(FT.LABEL)).cast("double"))).first()[0]
    rows = [(float(f), float(s), i == best_i, float(test_accuracy) if i == best_i else None)
            for i, (f, s) in enumerate(zip(M.TUNING_FRACTIONS, scores))]
    return spark.createDataFrame(
        rows, "min_fraction double, mean_accuracy double, is_best boolean, test_accuracy double")


# ------------------------------------------------------------ check SQL

CAR_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, count(*) AS nb FROM car_evaluations "
    f"WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\"" for c in CAR_COLUMNS)

CAR_FACET_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, \"{c}\" AS value, buying, count(*) AS nb FROM car_evaluations "
    f"GROUP BY \"{c}\", buying" for c in FACET_FEATURES)

PREVIEW_CARS_SQL = """SELECT eval_id, buying, maint, doors, persons, lug_boot, safety, class
FROM car_evaluations ORDER BY eval_id LIMIT 5"""

CAR_FEATURES_SQL = "SELECT eval_id, buying AS label, maint, doors, lug_boot, safety, class FROM car_evaluations"

ONE_HOT_CARS_SQL = "\nUNION ALL\n".join(
    f"SELECT e.eval_id, '{c}_' || v.v AS indicator, CAST(CASE WHEN e.\"{c}\" = v.v THEN 1 ELSE 0 END AS DOUBLE) AS value "
    f"FROM car_evaluations e, (SELECT DISTINCT \"{c}\" AS v FROM car_evaluations) v" for c in FT.FEATURES)

BUYING_LABEL_INDEX_SQL = """SELECT eval_id, buying,
       CAST(dense_rank() OVER (ORDER BY buying) - 1 AS DOUBLE) AS label_index
FROM car_evaluations"""

CAR_PROFILE_COLUMNS = ["eval_id", *CAR_COLUMNS]
