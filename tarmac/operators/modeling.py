"""Delay-risk classifiers on schedule-time features, with Spark ML.

The model table holds only what is known before departure (hour, distance,
scheduled duration, weekday, month, carrier, airports, season); outcome
columns are refused by :func:`guard_features`.  Both models share one
preprocessing: default fills, standardised numerics, one-hot categoricals in
which unseen or missing levels encode as all zeros, and balanced class
weights.  The fitted preprocessing is a stage of the saved pipeline, so
scoring a new schedule needs only the saved model.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import SEASON_MONTH, risk_tier

NUMERIC_FEATURES = ["crs_dep_hour", "distance", "crs_elapsed_time", "day_of_week", "month"]
CATEGORICAL_FEATURES = ["carrier_code", "origin", "dest", "season"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Columns that describe the outcome of a flight; none may ever be a feature.
OUTCOME_COLUMNS = [
    "dep_delay_minutes",
    "arr_delay_minutes",
    "is_delayed_15",
    "cancelled",
    "delay_cause",
    "label",
]

# Defaults for missing schedule values before scoring.
DEFAULT_DISTANCE = 1000
DEFAULT_ELAPSED = 150

# Ranges of hashes in which a split counts its rows.
HASH_RANGE_BITS = 16

# How training rows and trees are dealt out; see slice_count and grow_forest.
SLICES, FEWEST_ROWS, MOST_ROWS = 12, 5_000, 600_000
GROWN_TOGETHER, SEED_STEP = 50, 1_000_003


def guard_features(features: list[str]) -> list[str]:
    """Refuse any feature that is, or is derived from, an outcome column."""
    bad = [f for f in features if any(f == o or f.startswith(o + "_") for o in OUTCOME_COLUMNS)]
    if bad:
        raise ValueError(f"outcome columns cannot be model features: {bad}")
    return features


def feature_list(spark) -> DataFrame:
    """The model's input features with their kind; built only after the guard passes."""
    guard_features(FEATURES)
    rows = [(f, "numeric", True) for f in NUMERIC_FEATURES] + [
        (f, "categorical", True) for f in CATEGORICAL_FEATURES
    ]
    return spark.createDataFrame(
        rows, "feature string, kind string, known_before_departure boolean"
    )


def training_table(flights: DataFrame) -> DataFrame:
    """Operated, labelled flights with the nine schedule-time features and the label."""
    guard_features(FEATURES)
    return flights.filter((F.col("cancelled") == 0) & F.col("is_delayed_15").isNotNull()).select(
        "flight_id", *FEATURES, F.col("is_delayed_15").alias("label")
    )


def rank_within_groups(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``_rank`` = 1-based position of each row within its ``group`` by ``order``.

    A window partitioned by ``group`` would sort each whole group in one task,
    which fails when a group is half the table.  Instead the rows are
    range-partitioned on (group, order) so that every task sorts a slice, the
    slices are frozen with a reliable checkpoint (range bounds come from
    sampling, so they must not be recomputed), and each row's rank is its
    position in its slice plus the rows of its group in earlier slices.  Only
    one small row per (slice, group) is aggregated and joined back.
    """
    ordered = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(
        F.col(group), *order
    )
    pid = F.spark_partition_id().cast("long")
    with_pos = ordered.withColumn("_pid", pid).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    )
    frozen = with_pos.checkpoint(eager=True)
    slices = frozen.groupBy("_pid", group).agg(
        F.count("*").alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = frozen.join(offsets.select("_pid", group, "_first", "_before"), ["_pid", group])
    rank = F.col("_before") + F.col("_pos") - F.col("_first") + 1
    return ranked.withColumn("_rank", rank).drop("_pid", "_pos", "_first", "_before")


def split_quotas(counts: DataFrame, test_share: float) -> DataFrame:
    """Test rows per label: floor(share x n_c), plus one for the labels with the largest
    remainders until the total is ceil(share x N)."""
    eps = 1e-9
    everything = Window.partitionBy()
    share_n = F.col("n") * F.lit(float(test_share))
    base = F.floor(share_n + eps)
    target = F.ceil(F.sum(share_n).over(everything) - eps)
    with_base = counts.withColumn("_base", base).withColumn("_target", target)
    with_base = with_base.withColumn("_frac", share_n - F.col("_base"))
    order = Window.orderBy(F.col("_frac").desc(), F.col("label").asc())
    extra = F.col("_target") - F.sum("_base").over(everything)
    return with_base.withColumn("_extra_rank", F.row_number().over(order)).select(
        "label",
        (F.col("_base") + F.when(F.col("_extra_rank") <= extra, 1).otherwise(0))
        .cast("long")
        .alias("_quota"),
    )


def with_split(table: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled rows with their ``split``: each label's lowest hashes (of flight_id and seed) are test rows.

    The numbers are exact.  Rows are counted per label and range of hashes, which tells the range
    that holds a label's last test row.  Only the rows of that range are ranked.  All others are
    told apart by their hash, where they are.
    """
    keyed = table.where(F.col("label").isNotNull()).withColumn("_u", F.xxhash64(F.col("flight_id"), F.lit(int(seed))))
    keyed = keyed.withColumn("_range", F.shiftright("_u", 64 - HASH_RANGE_BITS))
    ranges = keyed.groupBy("label", "_range").agg(F.count("*").alias("_n"))
    quotas = split_quotas(ranges.groupBy("label").agg(F.sum("_n").alias("n")), test_share)
    before = F.sum("_n").over(Window.partitionBy("label").orderBy("_range")) - F.col("_n")
    borders = ranges.withColumn("_before", before).join(F.broadcast(quotas), "label")
    borders = borders.where("_before < _quota and _quota <= _before + _n").selectExpr("label", "_range", "_quota - _before AS _place")
    near = keyed.select("label", "_range", "_u", "flight_id").join(F.broadcast(borders), ["label", "_range"])  # one row per class
    ranked = rank_within_groups(near, "label", [F.col("_u"), F.col("flight_id")])
    last = ranked.where("_rank = _place").select("label", F.struct("_u", "flight_id").alias("_last"))
    in_test = F.struct("_u", "flight_id") <= F.col("_last")  # unknown for a label without test rows
    return keyed.join(F.broadcast(last), "label", "left").select(
        *table.columns, F.when(in_test, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def stratified_split(table: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """The label and the split of every flight; see ``with_split``."""
    return with_split(table, test_share, seed).select("flight_id", "label", "split")


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights: all rows / (classes present x rows of the class)."""
    counts = train.groupBy("label").agg(F.count("*").alias("n_rows"))
    everything = Window.partitionBy()
    weight = F.sum("n_rows").over(everything) / (
        F.count("*").over(everything) * F.col("n_rows")
    )
    return counts.select(F.col("label").cast("int"), "n_rows", weight.cast("double").alias("weight"))


def feature_standardisation(train: DataFrame) -> DataFrame:
    """Per numeric feature: mean and population SD (1 when 0) of the non-null training values."""
    aggs = []
    for f in NUMERIC_FEATURES:
        aggs += [
            F.avg(f).alias(f"{f}__mean"),
            F.stddev_pop(f).alias(f"{f}__sd"),
            F.count(f).alias(f"{f}__n"),
        ]
    wide = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"{f}__mean").alias("mean"),
                F.when(F.col(f"{f}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{f}__sd")).alias("scale"),
                F.col(f"{f}__n").cast("long").alias("n_used"),
            )
            for f in NUMERIC_FEATURES
        ]
    )
    return wide.select(F.inline(rows))


def one_hot_vocabulary(train: DataFrame) -> DataFrame:
    """The indicator columns learned from the training rows, one per (feature, level).

    Levels are numbered in ascending order per feature, as the encoder does; a
    level not in this list (or a missing value) encodes as all zeros.
    """
    parts = [
        train.filter(F.col(f).isNotNull())
        .groupBy(F.col(f).alias("level"))
        .agg(F.count("*").alias("train_rows"))
        .select(F.lit(f).alias("feature"), "level", "train_rows")
        for f in CATEGORICAL_FEATURES
    ]
    vocab = parts[0]
    for p in parts[1:]:
        vocab = vocab.unionByName(p)
    w = Window.partitionBy("feature").orderBy("level")
    return vocab.select(
        "feature",
        "level",
        (F.row_number().over(w) - 1).cast("int").alias("index"),
        F.concat(F.col("feature"), F.lit("="), F.col("level")).alias("indicator"),
        "train_rows",
    )


def fill_defaults_sql() -> str:
    """Fill statement used as the pipeline's first stage (and so saved with the model)."""
    season_month = " ".join(f"WHEN '{s}' THEN {m}" for s, m in SEASON_MONTH.items())
    return (
        "SELECT *, "
        f"CAST(COALESCE(distance, {DEFAULT_DISTANCE}) AS DOUBLE) AS distance_f, "
        f"CAST(COALESCE(crs_elapsed_time, {DEFAULT_ELAPSED}) AS DOUBLE) AS crs_elapsed_time_f, "
        f"CAST(COALESCE(month, CASE season {season_month} END) AS DOUBLE) AS month_f, "
        "CAST(crs_dep_hour AS DOUBLE) AS crs_dep_hour_f, "
        "CAST(day_of_week AS DOUBLE) AS day_of_week_f "
        "FROM __THIS__"
    )


def preprocessing_stages() -> list:
    numeric_in = [f"{f}_f" for f in NUMERIC_FEATURES]
    idx = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    ohe = [f"{c}_ohe" for c in CATEGORICAL_FEATURES]
    return [
        SQLTransformer(statement=fill_defaults_sql()),
        VectorAssembler(inputCols=numeric_in, outputCol="numeric_raw", handleInvalid="keep"),
        StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withMean=True, withStd=True),
        StringIndexer(
            inputCols=CATEGORICAL_FEATURES,
            outputCols=idx,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True),
        VectorAssembler(inputCols=["numeric_scaled", *ohe], outputCol="features"),
    ]


def logistic_regression(n_train: int, max_iter: int = 1000, c: float = 1.0) -> LogisticRegression:
    """Balanced L2 logistic regression.  Spark scales the penalty by 1/sum(weights), and
    balanced weights sum to the training rows, so strength ``c`` maps to 1/(c x n_train)."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="class_weight",
        maxIter=max_iter,
        regParam=1.0 / (c * max(n_train, 1)),
        elasticNetParam=0.0,
        standardization=False,
    )


def random_forest(
    num_trees: int = 300, max_depth: int = 12, min_leaf: int = 20, seed: int = 42
) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="class_weight",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy="sqrt",
        seed=seed,
        # Larger per-iteration histogram budget: more nodes split per pass over the data.
        maxMemoryInMB=1024,
        cacheNodeIds=True,
        # One step per level of the trees; written out, the node of every row in every tree outweighs the rows.
        checkpointInterval=-1,
    )


def boosted_trees(rounds: int = 50, max_depth: int = 5, min_leaf: int = 20, seed: int = 42) -> GBTClassifier:
    """Small trees, each of which corrects the errors that the earlier ones leave."""
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="class_weight",
        maxIter=rounds,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        seed=seed,
        maxMemoryInMB=1024,
        cacheNodeIds=True,
        checkpointInterval=10,
    )


def slice_count(n: int) -> int:
    """In how many slices ``n`` training rows are dealt.

    In each pass every slice sends its own statistics of all growing nodes.  Their size does not depend
    on its rows, so slices are few and large, but none outgrows a task's memory.
    """
    return min(SLICES, 1 + n // FEWEST_ROWS) * (1 + n // (SLICES * MOST_ROWS))


def in_slices(rows: DataFrame) -> DataFrame:
    """Rows dealt evenly by flight.

    Trees draw their samples slice by slice.  The slices and their order depend on the rows alone,
    so the same rows give the same trees on any cluster.
    """
    return rows.repartition(slice_count(rows.count()), "flight_id").sortWithinPartitions("flight_id")


def grow_forest(forest: RandomForestClassifier, vectors: DataFrame) -> RandomForestClassificationModel:
    """Fit a forest on all rows, ``GROWN_TOGETHER`` trees at a time.

    While trees grow, Spark keeps with every row how often each of them has drawn it and in which of
    its nodes it is.  For hundreds of trees at once that is many times the size of the row itself.
    """
    wanted, seed = forest.getNumTrees(), forest.getSeed()
    parts = []
    for first in range(0, wanted, GROWN_TOGETHER):
        settings = {forest.numTrees: min(GROWN_TOGETHER, wanted - first), forest.seed: seed + first * SEED_STEP}
        parts.append(forest.fit(vectors, settings))
    return parts[0] if len(parts) == 1 else joined_forest(parts)


def joined_forest(parts: list[RandomForestClassificationModel]) -> RandomForestClassificationModel:
    """One forest with the trees of several; each tree has the same say."""
    first, gateway = parts[0]._java_obj, SparkContext.getOrCreate()._gateway
    kinds = gateway.jvm.org.apache.spark.ml.classification
    trees = [tree for part in parts for tree in part._java_obj.trees()]
    array = gateway.new_array(kinds.DecisionTreeClassificationModel, len(trees))
    for i, tree in enumerate(trees):
        array[i] = tree
    joined = kinds.RandomForestClassificationModel(first.uid(), array, first.numFeatures(), first.numClasses())
    settings = first.extractParamMap().put(first.numTrees(), len(trees))
    return RandomForestClassificationModel(first.copyValues(joined, settings))


def fit_models(weighted: DataFrame, estimators: dict[str, Estimator]) -> dict[str, PipelineModel]:
    """Fit the preprocessing once and every estimator on its vectors; each result scores raw rows."""
    prepared = Pipeline(stages=preprocessing_stages()).fit(weighted)
    grows_trees = any(not isinstance(e, LogisticRegression) for e in estimators.values())
    rows = in_slices(weighted) if grows_trees else weighted
    vectors = prepared.transform(rows).select("features", "label", "class_weight").persist()
    models = {}
    for name, estimator in estimators.items():
        fitted = grow_forest(estimator, vectors) if isinstance(estimator, RandomForestClassifier) else estimator.fit(vectors)
        models[name] = PipelineModel([*prepared.stages, fitted])
    vectors.unpersist()
    return models


def weighted_training_rows(train: DataFrame) -> DataFrame:
    """Training rows with their balanced class weight (a broadcast of one row per class)."""
    weights = class_weights(train).select("label", F.col("weight").alias("class_weight"))
    return train.join(F.broadcast(weights), "label")


def predictions(model: PipelineModel, rows: DataFrame, key: str | list[str] = "flight_id") -> DataFrame:
    """(key columns, probability of class 1, prediction at 0.5) for each row."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *([key] if isinstance(key, str) else key),
        p.alias("probability"),
        F.when(p >= 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def score_planned(model: PipelineModel, planned: DataFrame) -> DataFrame:
    """Delay probability and risk tier per planned flight (defaults filled inside the model)."""
    cols = ["plan_id", *FEATURES]
    scored = predictions(model, planned.select(*cols), key="plan_id")
    return scored.select(
        "plan_id",
        F.col("probability").alias("delay_probability"),
        risk_tier("probability").alias("risk_tier"),
    )


def feature_names(model: PipelineModel, sample: DataFrame) -> list[str]:
    """Names of the assembled feature vector's slots, read from the column metadata."""
    schema = model.transform(sample.limit(0)).schema
    attrs = schema["features"].metadata["ml_attr"]["attrs"]
    slots = {}
    for group in attrs.values():
        for a in group:
            slots[a["idx"]] = a.get("name", f"slot_{a['idx']}")
    return [readable_feature_name(slots[i]) for i in range(len(slots))]


def readable_feature_name(slot: str) -> str:
    """'numeric_scaled_1' -> 'distance'; 'carrier_code_ohe_AA' -> 'carrier_code=AA'."""
    prefix = "numeric_scaled_"
    if slot.startswith(prefix) and slot[len(prefix):].isdigit():
        return NUMERIC_FEATURES[int(slot[len(prefix):])]
    for c in CATEGORICAL_FEATURES:
        if slot.startswith(f"{c}_ohe_"):
            return f"{c}={slot[len(c) + 5:]}"
    return slot


def feature_importances(model: PipelineModel, sample: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` encoded features with the largest forest importance."""
    forest = model.stages[-1]
    names = feature_names(model, sample)
    imp = forest.featureImportances.toArray().tolist()
    spark = sample.sparkSession
    table = spark.createDataFrame(
        [(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double"
    )
    top = table.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "feature", "importance")


# SQL statement of the model table over a ``flights`` relation.
TRAINING_TABLE_SQL = """
SELECT flight_id, crs_dep_hour, distance, crs_elapsed_time, day_of_week, month,
  carrier_code, origin, dest, season, is_delayed_15 AS label
FROM flights WHERE cancelled = 0 AND is_delayed_15 IS NOT NULL
"""
