"""Model table, exact stratified split, class weights, encoders and the leakage guard."""

import math
import os

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tarmac.operators import modeling


def table(spark, n0=523, n1=177):
    rows = [(i, 1 if i < n1 else 0) for i in range(n0 + n1)]
    return spark.createDataFrame(rows, "flight_id long, label int")


def test_rank_within_groups_matches_sort(spark):
    df = spark.range(0, 2000).select(
        F.col("id").alias("flight_id"), (F.col("id") % 3 == 0).cast("int").alias("label")
    ).withColumn("_u", F.xxhash64("flight_id", F.lit(5)))
    ranked = modeling.rank_within_groups(df.repartition(7), "label", [F.col("_u"), F.col("flight_id")])
    got = {(r.label, r._rank): r.flight_id for r in ranked.collect()}
    for lab in (0, 1):
        ids = sorted((r._u, r.flight_id) for r in df.filter(F.col("label") == lab).collect())
        for pos, (_, fid) in enumerate(ids, start=1):
            assert got[(lab, pos)] == fid


def test_split_quotas_are_exact_and_deterministic(spark):
    t = table(spark)
    a = modeling.stratified_split(t, 0.2, 42)
    rows = a.collect()
    assert len(rows) == 700 and len({r.flight_id for r in rows}) == 700
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * 700)
    for lab, n in ((0, 523), (1, 177)):
        k = sum(1 for r in test if r.label == lab)
        assert abs(k - 0.2 * n) < 1
    again = {r.flight_id: r.split for r in modeling.stratified_split(t, 0.2, 42).collect()}
    assert again == {r.flight_id: r.split for r in rows}


def test_split_ranks_only_the_rows_around_a_border(spark, monkeypatch):
    """The lowest hashes of each label are its test rows, but few rows are ranked to find the last of them."""
    ranked = []
    rank = modeling.rank_within_groups

    def noted(rows, group, order):
        ranked.append(rows.count())
        return rank(rows, group, order)

    monkeypatch.setattr(modeling, "rank_within_groups", noted)
    rows = spark.range(20_000).selectExpr("id AS flight_id", "CAST(id % 5 = 0 AS INT) AS label", "id % 7 AS crs_dep_hour")
    got = modeling.with_split(rows, 0.2, 42)
    assert got.columns == [*rows.columns, "split"]
    for label, n in ((0, 16_000), (1, 4_000)):
        hashed = got.where(F.col("label") == label).orderBy(F.xxhash64("flight_id", F.lit(42)), "flight_id")
        splits = [r.split for r in hashed.collect()]
        assert splits == ["test"] * (n // 5) + ["train"] * (n - n // 5)
    assert ranked and max(ranked) < 100


def test_class_weights_balance(spark):
    w = {r.label: r for r in modeling.class_weights(table(spark)).collect()}
    assert sum(r.n_rows * r.weight for r in w.values()) == pytest.approx(700)
    assert w[1].weight == pytest.approx(700 / (2 * 177))


def test_standardisation_uses_population_sd(spark):
    df = spark.createDataFrame(
        [(1, 10, 100, 0, 1), (3, 10, None, 2, 1)],
        "crs_dep_hour int, distance int, crs_elapsed_time int, day_of_week int, month int",
    )
    out = {r.feature: r for r in modeling.feature_standardisation(df).collect()}
    assert out["crs_dep_hour"].mean == 2 and out["crs_dep_hour"].scale == 1.0
    assert out["distance"].scale == 1.0 and out["crs_elapsed_time"].n_used == 1


def test_guard_refuses_outcome_columns():
    with pytest.raises(ValueError):
        modeling.guard_features(["distance", "arr_delay_minutes"])
    with pytest.raises(ValueError):
        modeling.guard_features(["is_delayed_15_lag"])
    assert modeling.guard_features(modeling.FEATURES) == modeling.FEATURES


def test_pipeline_scores_unseen_levels_and_fills_defaults(spark, sf0001):
    from tarmac.plans.fact_store import flights

    fl = flights(spark, sf0001)
    train = modeling.training_table(fl)
    model = modeling.fit_models(
        modeling.weighted_training_rows(train), {"forest": modeling.random_forest(num_trees=10, max_depth=5)}
    )["forest"]
    planned = spark.createDataFrame(
        [(1, "??", "NOPE", "NOPE", None, 17, 4, None, None, None),
         (2, None, "NOPE", "NOPE", "Winter", 17, 4, None, None, None),
         (3, "??", "NOPE", "NOPE", "Winter", 17, 4, 1, 1000, 150)],
        "plan_id long, carrier_code string, origin string, dest string, season string, "
        "crs_dep_hour int, day_of_week int, month int, distance int, crs_elapsed_time int",
    )
    out = {r.plan_id: r for r in modeling.score_planned(model, planned).collect()}
    assert all(0.0 <= r.delay_probability <= 1.0 for r in out.values())
    assert out[2].delay_probability == pytest.approx(out[3].delay_probability)
    assert out[3].risk_tier in {"high", "moderate", "low"}
    enc = model.transform(planned.filter("plan_id = 1")).select("carrier_code_ohe").first()[0]
    assert enc.numNonzeros() == 0


def test_large_forest_grows_in_groups_of_trees(spark, tmp_path, monkeypatch):
    """No fit holds more trees than a group; the forest has all of them, before and after it is saved."""
    fitted = []
    fit = RandomForestClassifier.fit

    def noted(forest, rows, settings=None):
        fitted.append((forest.copy(settings).getNumTrees(), forest.copy(settings).getSeed()))
        return fit(forest, rows, settings)

    monkeypatch.setattr(RandomForestClassifier, "fit", noted)
    monkeypatch.setattr(modeling, "GROWN_TOGETHER", 4)
    rows = spark.range(400).selectExpr(
        "id AS flight_id", "CAST(id % 24 AS INT) AS crs_dep_hour", "500 AS distance", "90 AS crs_elapsed_time",
        "CAST(id % 7 AS INT) AS day_of_week", "1 AS month", "'AA' AS carrier_code", "'AAA' AS origin", "'BBB' AS dest",
        "'Winter' AS season", "CAST(id % 24 > 15 OR id % 11 = 0 AS INT) AS label",
    )
    forest = {"forest": modeling.random_forest(num_trees=10, max_depth=3)}
    model = modeling.fit_models(modeling.weighted_training_rows(rows), forest)["forest"]
    assert [trees for trees, _ in fitted] == [4, 4, 2] and len({seed for _, seed in fitted}) == 3
    model.save(str(tmp_path / "model"))
    saved = PipelineModel.load(str(tmp_path / "model"))
    assert saved.stages[-1].getNumTrees == len(saved.stages[-1].trees) == 10
    assert sorted(modeling.predictions(saved, rows).collect()) == sorted(modeling.predictions(model, rows).collect())
    votes = [tree.transform(model.transform(rows.limit(1)).select("features")).first().probability[1] for tree in model.stages[-1].trees]
    assert modeling.predictions(model, rows.limit(1)).first().probability == pytest.approx(sum(votes) / 10)


def test_training_rows_are_dealt_in_few_slices_of_bounded_size():
    """Every slice sends statistics of all nodes, so their number must not run ahead of the rows."""
    assert [modeling.slice_count(n) for n in (0, 4_999, 12_000, 250_000)] == [1, 1, 3, 12]
    for n in (3_000_000, 27_000_000, 160_000_000):
        assert n / modeling.slice_count(n) <= 600_000
        assert modeling.slice_count(n) <= 12 + n / 600_000


def test_forest_writes_no_nodes_of_rows(spark, tmp_path):
    """A forest grows without writing the node of every row in every tree to the checkpoint folder."""
    folder, before = tmp_path / "checkpoints", spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(folder))
    try:
        rows = spark.range(3_000).selectExpr("array(id % 64, id % 7) AS x", "CAST(id % 2 AS INT) AS label", "1.0 AS class_weight")
        vectors = rows.select(array_to_vector("x").alias("features"), "label", F.col("class_weight").cast("double"))
        forest = modeling.random_forest(num_trees=2, min_leaf=1)
        forest.fit(vectors)
        assert forest.getCheckpointInterval() == -1 and not [p for p in folder.rglob("*") if p.is_file()]
    finally:
        spark.sparkContext.setCheckpointDir(os.path.dirname(before))


def test_saved_models_tell_delays(spark, tmp_path):
    from tarmac.plans import models
    from tarmac.plans.fact_store import flights

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    paths = models.fit_and_save(flights(spark, data_dir), str(tmp_path), num_trees=20)
    summary = {r.model: r for r in models.training_summary(spark, paths).collect()}
    assert set(summary) == {"logistic_regression", "random_forest"}
    assert all(r.test_auc >= 0.60 for r in summary.values())
    assert all(r.n_test == pytest.approx(0.2 * (r.n_train + r.n_test), abs=2) for r in summary.values())
    top = spark.read.parquet(paths["feature_importances"]).orderBy("position").collect()
    assert [r.importance for r in top] == sorted((r.importance for r in top), reverse=True)
    assert top[0].feature == "crs_dep_hour"


def test_one_hot_levels_match_the_encoder(spark):
    """Levels are numbered as the fitted encoder numbers them; unknown and missing levels are all zeros."""
    columns = "carrier_code string, origin string, dest string, season string, crs_dep_hour int, distance int, crs_elapsed_time int, day_of_week int, month int"
    train = spark.createDataFrame(
        [("BB", "AAA", "CCC", "Winter", 6, 300, 60, 0, 1), ("AA", "AAA", "DDD", "Summer", 9, 500, 90, 3, 7), ("BB", "EEE", "CCC", None, 20, 900, 150, 6, 4)],
        columns,
    )
    levels = {(r.feature, r.level): (r["index"], r.indicator, r.train_rows) for r in modeling.one_hot_vocabulary(train).collect()}
    assert levels == {
        ("carrier_code", "AA"): (0, "carrier_code=AA", 1),
        ("carrier_code", "BB"): (1, "carrier_code=BB", 2),
        ("origin", "AAA"): (0, "origin=AAA", 2),
        ("origin", "EEE"): (1, "origin=EEE", 1),
        ("dest", "CCC"): (0, "dest=CCC", 2),
        ("dest", "DDD"): (1, "dest=DDD", 1),
        ("season", "Summer"): (0, "season=Summer", 1),
        ("season", "Winter"): (1, "season=Winter", 1),
    }
    encoder = Pipeline(stages=modeling.preprocessing_stages()).fit(train)
    new = spark.createDataFrame([("BB", "ZZZ", "DDD", None, 6, 300, 60, 0, 1)], columns)
    row = encoder.transform(new).first()
    assert [row[f"{f}_ohe"].toArray().tolist() for f in modeling.CATEGORICAL_FEATURES] == [[0, 1], [0, 0], [0, 1], [0, 0]]
