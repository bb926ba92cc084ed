"""Train, evaluate, save and reload the delay models.

Training is the expensive step (the forest has 300 trees), and several jobs
use the same fitted models: evaluation, feature importances, batch and
streaming scoring.  Both fitted pipelines and their test predictions are
therefore kept in the shared folder, with a note of the data and settings they
were trained on.  Later applications load them and train only when either has
changed.
"""

from __future__ import annotations

import os

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import evaluation, modeling
from tarmac.plans.fact_store import flights as load_flights
from tarmac.plans.published import kept
from tarmac.sources.tables import table_path

MODEL_NAMES = {"logistic_regression": "logistic", "random_forest": "forest"}
TREES, BOOSTING_ROUNDS, SEED = 300, 50, 42
BACKTEST = (
    "flight_year int, flight_month int, n_flights long, n_delayed long, mean_probability double, auc double"
)


def split_table(flights: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Model table with its train/test assignment, without flights that have no id."""
    return modeling.with_split(modeling.training_table(flights), test_share, seed).where(F.col("flight_id").isNotNull())


def write_split(flights: DataFrame, out_dir: str, seed: int = 42) -> str:
    """Write the model table with its train/test assignment; returns the folder."""
    split_path = os.path.join(out_dir, "split")
    split_table(flights, seed=seed).write.mode("overwrite").parquet(split_path)
    return split_path


def split_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> str:
    """Folder of the split model table of ``data_dir``, written on first use.

    The split depends only on the fact and the seed, so reports on it (split
    sizes, class weights, scaling statistics) do not wait for model training,
    and training reuses the same rows.
    """
    source = table_path(data_dir, "flight_records")
    folder = kept(spark, "model_split", source, lambda out: write_split(load_flights(spark, data_dir), out, seed), seed=seed)
    return os.path.join(folder, "split")


def model_paths(out_dir: str, split_path: str) -> dict[str, str]:
    """Where ``fit_and_save`` puts what it writes."""
    paths = {"split": split_path, "feature_importances": os.path.join(out_dir, "feature_importances")}
    for name, folder in MODEL_NAMES.items():
        paths[f"model:{name}"] = os.path.join(out_dir, "models", folder)
        paths[f"predictions:{name}"] = os.path.join(out_dir, "predictions", folder)
    return paths


def fit_and_predict(rows: DataFrame, name: str, estimator: Estimator, paths: dict[str, str]) -> None:
    """Fit a model on the train rows; save it with its preprocessing, and its predictions for the test rows."""
    train, test = (rows.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    model = modeling.fit_models(modeling.weighted_training_rows(train), {name: estimator})[name]
    model.write().overwrite().save(paths[f"model:{name}"])
    modeling.predictions(model, test, ["flight_id", "label"]).select(
        "flight_id", "probability", "prediction", "label"
    ).write.mode("overwrite").parquet(paths[f"predictions:{name}"])


def fit_logistic(rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Fit the logistic regression on the train rows; returns the paths of the model and its predictions."""
    name = "logistic_regression"
    paths = logistic_paths(out_dir)
    fit_and_predict(rows, name, modeling.logistic_regression(rows.filter(F.col("split") == "train").count()), paths)
    return paths


def logistic_paths(out_dir: str) -> dict[str, str]:
    return {key: path for key, path in model_paths(out_dir, "").items() if key.endswith(":logistic_regression")}


def fit_and_save(
    flights: DataFrame,
    out_dir: str,
    num_trees: int = TREES,
    seed: int = SEED,
    split_path: str | None = None,
    logistic: dict[str, str] | None = None,
) -> dict[str, str]:
    """Fit both models on the train rows, write models, predictions, reports and importances.

    ``split_path`` names an already written split model table; without it the
    split is written under ``out_dir`` first.  ``logistic`` has the paths of a logistic
    regression that is already fitted to it; without them it is fitted here.
    """
    spark = flights.sparkSession
    split_path = split_path or write_split(flights, out_dir, seed)
    rows = spark.read.parquet(split_path)
    paths = model_paths(out_dir, split_path) | (logistic or fit_logistic(rows, out_dir))
    fit_and_predict(rows, "random_forest", modeling.random_forest(num_trees=num_trees, seed=seed), paths)

    preds = model_log(spark, paths)
    evaluation.classification_report_by_model(preds).write.mode("overwrite").parquet(
        os.path.join(out_dir, "classification_report")
    )
    evaluation.confusion_matrix_by_model(preds).write.mode("overwrite").parquet(
        os.path.join(out_dir, "confusion_matrix")
    )
    forest = PipelineModel.load(paths["model:random_forest"])
    modeling.feature_importances(forest, rows).write.mode("overwrite").parquet(paths["feature_importances"])
    return paths


def model_log(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Test predictions of both models in the prediction-log layout (model_name, label, score)."""
    parts = [
        spark.read.parquet(paths[f"predictions:{name}"]).select(
            F.lit(name).alias("model_name"), "label", F.col("probability").alias("score")
        )
        for name in MODEL_NAMES
    ]
    return parts[0].unionByName(parts[1])


def trained_logistic(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Paths of the logistic regression trained on ``data_dir``; it does not wait for the forest."""
    split_path = split_rows(spark, data_dir)
    folder = kept(
        spark, "logistic_model", table_path(data_dir, "flight_records"),
        lambda out: fit_logistic(spark.read.parquet(split_path), out), seed=SEED,
    )
    return logistic_paths(folder)


def trained(spark: SparkSession, data_dir: str, num_trees: int = TREES) -> dict[str, str]:
    """Paths of the models trained on ``data_dir``; trains only if no application has done so yet."""
    split_path, logistic = split_rows(spark, data_dir), trained_logistic(spark, data_dir)

    def train(out_dir: str) -> None:
        fit_and_save(load_flights(spark, data_dir), out_dir, num_trees=num_trees, split_path=split_path, logistic=logistic)

    folder = kept(spark, "delay_models", table_path(data_dir, "flight_records"), train, trees=num_trees, seed=SEED)
    return model_paths(folder, split_path) | logistic


def training_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per model: train rows, test rows and test ROC-AUC."""
    split = spark.read.parquet(paths["split"])
    n_train = split.filter(F.col("split") == "train").select(F.count("*")).scalar()
    n_test = split.filter(F.col("split") == "test").select(F.count("*")).scalar()
    auc = evaluation.roc_auc_by_model(model_log(spark, paths))
    return auc.select(
        F.col("model_name").alias("model"),
        n_train.cast("long").alias("n_train"),
        n_test.cast("long").alias("n_test"),
        F.col("auc").alias("test_auc"),
    )


def load_model(spark: SparkSession, data_dir: str, name: str = "random_forest") -> PipelineModel:
    return PipelineModel.load(trained(spark, data_dir)[f"model:{name}"])


# ---- a challenger for the forest ----------------------------------------------


def fit_challenger(rows: DataFrame, out_dir: str, rounds: int = BOOSTING_ROUNDS, seed: int = SEED) -> None:
    """Train boosted trees on the train rows; save them with their preprocessing and their test predictions."""
    train, test = (rows.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    boosted = {"boosted_trees": modeling.boosted_trees(rounds, seed=seed)}
    model = modeling.fit_models(modeling.weighted_training_rows(train), boosted)["boosted_trees"]
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    modeling.predictions(model, test, ["flight_id", "label"]).write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))


def compare_with_challenger(
    spark: SparkSession, data_dir: str, num_trees: int = TREES, rounds: int = BOOSTING_ROUNDS
) -> DataFrame:
    """The saved forest beside boosted trees on the same test flights; ``best`` marks the higher ROC-AUC.

    Both are best when they tie, or when the test flights lack one of the labels.
    """
    paths = trained(spark, data_dir, num_trees)
    folder = kept(
        spark, "boosted_trees", table_path(data_dir, "flight_records"),
        lambda out: fit_challenger(spark.read.parquet(paths["split"]), out, rounds), rounds=rounds, seed=SEED,
    )
    predicted = {"random_forest": paths["predictions:random_forest"], "boosted_trees": os.path.join(folder, "predictions")}
    logs = [
        spark.read.parquet(path).select(F.lit(name).alias("model_name"), "label", F.col("probability").alias("score"))
        for name, path in predicted.items()
    ]
    names = spark.createDataFrame([(name,) for name in predicted], "model_name string")
    auc = names.join(evaluation.roc_auc_by_model(logs[0].unionByName(logs[1])), "model_name", "left")
    best = F.coalesce(F.col("auc") == F.max("auc").over(Window.partitionBy()), F.lit(True))  # two rows
    n_test = F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("long")
    return auc.select(F.col("model_name").alias("model"), n_test.alias("n_test"), F.col("auc").alias("test_auc"), best.alias("best"))


# ---- a model held against later months ---------------------------------------


def dated_training_rows(flights: DataFrame) -> DataFrame:
    """The model table with the year and month of each flight."""
    dates = flights.select("flight_id", F.year("flight_date").alias("flight_year"), F.month("flight_date").alias("flight_month"))
    return modeling.training_table(flights).join(dates, "flight_id")


def fit_first_year(rows: DataFrame, out_dir: str, num_trees: int = TREES, seed: int = SEED) -> None:
    """Train the forest on all rows of the first year that occurs, and save it with that year."""
    first = rows.agg(F.min("flight_year").alias("flight_year"))
    train = rows.join(F.broadcast(first), "flight_year")  # a single row
    forest = {"random_forest": modeling.random_forest(num_trees=num_trees, seed=seed)}
    model = modeling.fit_models(modeling.weighted_training_rows(train), forest)["random_forest"]
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    first.write.mode("overwrite").parquet(os.path.join(out_dir, "trained_on"))


def score_later_years(rows: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Score all rows after the year that a saved model was trained on; nothing is learned from them.

    The scored flights are written below ``out_dir``.  Returns one row per later month that
    occurs, with the rate and ranking of the predicted delays.
    """
    spark = rows.sparkSession
    year = spark.read.parquet(os.path.join(model_dir, "trained_on")).first().flight_year
    later = rows.where(F.col("flight_year") > F.lit(year))
    model = PipelineModel.load(os.path.join(model_dir, "model"))
    months = ["flight_year", "flight_month"]
    scored = modeling.predictions(model, later, ["flight_id", "label", *months])
    path = os.path.join(out_dir, "scored")
    scored.write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    auc = evaluation.auc_from_histogram(evaluation.score_histogram(scored, F.col("probability"), months), months)
    means = scored.groupBy(*months).agg(F.avg("probability").alias("mean_probability"))
    return auc.join(means, months).select(
        *months, (F.col("n_pos") + F.col("n_neg")).alias("n_flights"), F.col("n_pos").alias("n_delayed"), "mean_probability", "auc"
    )


def backtest(spark: SparkSession, data_dir: str, out_dir: str, num_trees: int = TREES) -> DataFrame:
    """How well a forest trained on the first year tells the delays of every later month.

    The model is kept: later calls on the same data score with it and train nothing.
    """
    rows = dated_training_rows(load_flights(spark, data_dir))
    later = rows.agg(F.min("flight_year") < F.max("flight_year")).first()[0]
    if not later:  # nothing to score, so nothing to train for
        return spark.createDataFrame([], BACKTEST)
    folder = kept(
        spark, "first_year_model", table_path(data_dir, "flight_records"),
        lambda out: fit_first_year(rows, out, num_trees), trees=num_trees, seed=SEED,
    )
    return score_later_years(rows, folder, out_dir)
