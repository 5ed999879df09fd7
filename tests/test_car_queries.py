import math

import pytest
from pyspark.sql import functions as F

from shoreline.operators import features as FT
from shoreline.plans import applications as apps
from shoreline.plans import cars as Q
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (Q.car_value_counts, Q.CAR_VALUE_COUNTS_SQL),
    (Q.car_facet_counts, Q.CAR_FACET_COUNTS_SQL),
    (Q.select_car_features, Q.CAR_FEATURES_SQL),
    (Q.one_hot_encode_cars, Q.ONE_HOT_CARS_SQL),
    (Q.encode_buying_labels, Q.BUYING_LABEL_INDEX_SQL),
    (Q.profile_car_evaluations, apps.profile_sql("car_evaluations", Q.CAR_PROFILE_COLUMNS)),
    (apps.profile_applications, apps.APPLICATIONS_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    assert assert_same_rows(query(spark, sf001), sql, sf001) > 0


def test_preview_in_key_order(spark, sf001):
    s_cols, s_rows = spark_rows(Q.preview_car_evaluations(spark, sf001))
    d_cols, d_rows = duckdb_rows(Q.PREVIEW_CARS_SQL, sf001)
    assert s_cols == d_cols and s_rows == d_rows


def test_split_quotas_exact_and_repeatable(spark, sf001, scratch):
    cars = spark.read.parquet(f"{sf001}/car_evaluations.parquet")
    n = cars.count()
    counts = {r[0]: r[1] for r in cars.groupBy("buying").count().collect()}
    quotas = FT.split_quotas(counts)
    assert sum(quotas.values()) == math.ceil(0.3 * n)
    split = FT.stratified_split(cars)
    got = {r[0]: r[1] for r in split.where("split = 'test'").groupBy("buying").count().collect()}
    assert got == quotas
    # the choice does not depend on partitioning
    again = FT.stratified_split(cars.repartition(3)).where("split = 'test'").select("eval_id")
    assert again.exceptAll(split.where("split = 'test'").select("eval_id")).count() == 0


def test_split_quotas_largest_remainder():
    # 10 rows, 3 to test: shares 1.5, 0.9, 0.6 -> floors 1, 0, 0 -> remainders go to b then c
    assert FT.split_quotas({"a": 5, "b": 3, "c": 2}, 0.3) == {"a": 1, "b": 1, "c": 1}


def test_split_quotas_ties_to_label_order():
    assert FT.split_quotas({"b": 1, "a": 1}, 0.5) == {"a": 1, "b": 0}


def test_confusion_and_metrics_from_rule_predictions(spark):
    from shoreline.operators import models as M
    rows = [("a", "a"), ("a", "a"), ("b", "a"), ("b", "b"), ("a", "b"), ("c", "c")]
    scored = spark.createDataFrame(rows, "predicted string, actual string")
    conf = M.confusion_counts(spark, scored, ["a", "b", "c", "d"])
    assert conf.count() == 16 and conf.agg(F.sum("nb")).first()[0] == 6
    rep = {r["label"]: r for r in M.classification_metrics(conf).collect()}
    assert set(rep) == {"a", "b", "c", "accuracy", "macro avg", "weighted avg"}
    assert rep["a"]["precision"] == pytest.approx(2 / 3) and rep["a"]["recall"] == pytest.approx(2 / 3)
    assert rep["b"]["precision"] == pytest.approx(1 / 2) and rep["b"]["recall"] == pytest.approx(1 / 2)
    assert rep["accuracy"]["f1"] == pytest.approx(4 / 6) and rep["accuracy"]["support"] == 6
    assert rep["macro avg"]["precision"] == pytest.approx((2 / 3 + 1 / 2 + 1) / 3)
    assert rep["weighted avg"]["recall"] == pytest.approx((3 * 2 / 3 + 2 * 1 / 2 + 1) / 6)


def test_forest_rows(spark, sf001, scratch):
    out = Q.train_buying_forest(spark, sf001, out_dir=scratch)
    assert out.columns == ["eval_id", "buying", "predicted", "score"]
    assert out.count() == out.select("eval_id").distinct().count() > 0


def test_forest_properties(spark, sf001, scratch):
    """Beats the majority class, importances sum to 1, the reloaded model agrees, scores are probabilities."""
    records = spark.read.parquet(f"{sf001}/car_evaluations.parquet")
    model, _, test, _ = Q.train_forest_run(spark, records, scratch)
    rows = Q.scored_test_split(model, test).collect()
    acc = sum(r["buying"] == r["predicted"] for r in rows) / len(rows)
    assert acc >= 0.33
    assert all(0.25 <= r["score"] <= 1.0 and r["predicted"] in {"high", "low", "med", "vhigh"} for r in rows)
    from pyspark.ml import PipelineModel
    from shoreline.operators import models as M
    model = PipelineModel.load(f"{scratch}/model")
    imp = {r["indicator"]: r["importance"] for r in M.feature_importances(spark, model).collect()}
    assert len(imp) == 18 and sum(imp.values()) == pytest.approx(1.0)
    assert sum(v for k, v in imp.items() if k.startswith("class_")) > \
        sum(v for k, v in imp.items() if k.startswith("doors_"))


def test_large_training_sets_are_counted_whole(spark, sf001):
    from shoreline.operators import models as M
    records = spark.read.parquet(f"{sf001}/car_evaluations.parquet")
    columns = [FT.LABEL, *FT.FEATURES]
    repeated = records.crossJoin(spark.range(100).withColumnRenamed("id", "copy")).withColumn("eval_id", F.xxhash64("eval_id", "copy")).drop("copy")
    train = M.counted(repeated, counted_from=1000).cache()
    assert train.count() <= M.COUNTED_PARTS * records.select(*columns).distinct().count() < repeated.count()
    counts = train.groupBy(*columns).agg(F.sum("weight").cast("long").alias("n"))
    assert counts.exceptAll(repeated.groupBy(*columns).agg(F.count("*").alias("n"))).count() == 0
    assert train.agg(F.sum("weight")).first()[0] == repeated.count()
    assert M.counted(records, counted_from=10**9).where("weight = 1").count() == records.count()


def test_forest_is_asked_once_for_equal_rows(spark, sf001, scratch):
    from shoreline.operators import models as M
    records = spark.read.parquet(f"{sf001}/car_evaluations.parquet")
    model = M.fit_forest(records, numTrees=5)
    asked = []

    class Counting:
        def transform(self, df):
            asked.append(df.count())
            return model.transform(df)

    got = M.predict(Counting(), records)
    assert asked == [records.select(*FT.FEATURES).distinct().count()] and asked[0] < records.count()
    plain = model.transform(records).select("eval_id", "predicted")
    assert got.count() == records.count() and got.select("eval_id", "predicted").exceptAll(plain).count() == 0


def test_persisted_model_predicts_the_same(spark, sf001, scratch):
    out = Q.persist_training_run(spark, sf001, out_dir=scratch)
    assert out.where(~F.col("same")).count() == 0 and out.count() > 0


def test_scoring_handles_unknown_inputs(spark, sf001, scratch):
    from pyspark.ml import PipelineModel
    from shoreline.operators import models as M
    records = spark.read.parquet(f"{sf001}/car_evaluations.parquet")
    _, _, _, path = Q.train_forest_run(spark, records, scratch)
    model = PipelineModel.load(path)
    # made-up scoring requests, including unknown and badly cased values
    req = spark.createDataFrame([
        (1, "MED", "2", "small", "low", "unacc"), (2, "med", "2", "small", "low", "unacc"),
        (3, " med", "2", "small", "low", "unacc"), (4, "med", "6", "small", "low", "unacc"),
        (5, None, "2", "small", "low", "unacc"), (6, "very high", "2", "huge", "low", "v-good"),
    ], "query_id long, maint string, doors string, lug_boot string, safety string, class string")
    got = {r["query_id"]: (r["buying"], r["score"]) for r in M.score_table(model, req).collect()}
    assert got[1] == got[2] and got[1][0] in {"high", "low", "med", "vhigh"}
    assert all(got[i] == (None, None) for i in (3, 4, 5, 6))


def test_tuning_picks_one_best_and_saves_it(spark, sf001, scratch):
    rows = Q.tune_buying_classifier(spark, sf001, out_dir=scratch).collect()
    assert sorted(r["min_fraction"] for r in rows) == [0.2, 0.5]
    assert sum(r["is_best"] for r in rows) == 1
    best = [r for r in rows if r["is_best"]][0]
    assert all(0.0 <= r["mean_accuracy"] <= 1.0 for r in rows)
    assert best["mean_accuracy"] == max(r["mean_accuracy"] for r in rows)
    assert 0.0 <= best["test_accuracy"] <= 1.0
    assert all(r["test_accuracy"] is None for r in rows if not r["is_best"])
    from pyspark.ml import PipelineModel
    assert PipelineModel.load(f"{scratch}/best_model") is not None


def test_tuning_limits_each_part_to_half_of_the_node_share(spark, sf001):
    from shoreline.operators import models as M
    records = spark.read.parquet(f"{sf001}/car_evaluations.parquet")
    _, fitted, _, _ = M.tune_forest(FT.stratified_folds(records), records)
    limits = [v for grid in fitted.getEstimatorParamMaps() for p, v in grid.items() if p.name == "minWeightFractionPerNode"]
    assert limits == [0.1, 0.25]


def test_notebook_job_from_headerless_text(spark, sf001, scratch):
    cars = spark.read.parquet(f"{sf001}/car_evaluations.parquet")
    text = f"{scratch}/car.data"
    cars.select(*Q.CAR_COLUMNS).write.option("header", "false").csv(text)
    report, model_path = Q.train_evaluate_from_text(spark, text, out_dir=f"{scratch}/run")
    rows = {r["label"]: r for r in report.collect()}
    n = cars.count()
    assert set(rows) == {"high", "low", "med", "vhigh", "accuracy", "macro avg", "weighted avg"}
    assert sum(rows[c]["support"] for c in ("high", "low", "med", "vhigh")) == math.ceil(0.3 * n)
    for c in ("high", "low", "med", "vhigh"):
        p, r, f = rows[c]["precision"], rows[c]["recall"], rows[c]["f1"]
        assert f == pytest.approx(0 if p + r == 0 else 2 * p * r / (p + r))
    assert rows["accuracy"]["f1"] >= 0.33
    scored = Q.score_requests(spark, model_path, spark.read.parquet(f"{sf001}/car_queries.parquet"))
    assert scored.count() == spark.read.parquet(f"{sf001}/car_queries.parquet").count()
