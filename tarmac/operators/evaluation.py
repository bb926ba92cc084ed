"""Evaluation of logged delay-model scores against observed labels.

Every metric starts from a per-(model, score) histogram of positives and
negatives: a hash aggregation whose output is bounded by the number of
distinct scores, not by the log size.  Rank statistics (AUC, ROC points)
are running sums over that histogram.  A model in production gives about as many
distinct scores as it scores rows, so no task sums a whole model: sums run within
narrow score ranges, and each range starts from the total of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.5
#: Ranges of scores per unit in which running sums are taken on their own.
SCORE_RANGES = 4096


def labelled(log: DataFrame) -> DataFrame:
    return log.filter(F.col("label").isNotNull())


def score_histogram(log: DataFrame, score=None, keys: list[str] = ["model_name"]) -> DataFrame:
    """(keys, score, pos, neg) over labelled rows."""
    s = F.col("score") if score is None else score
    return (
        labelled(log)
        .groupBy(*keys, s.alias("score"))
        .agg(
            F.count(F.when(F.col("label") == 1, F.lit(1))).alias("pos"),
            F.count(F.when(F.col("label") == 0, F.lit(1))).alias("neg"),
        )
    )


def sums_before(hist: DataFrame, keys: list[str], descending: bool = False) -> DataFrame:
    """The histogram with ``pos_before`` and ``neg_before``: sums over all lower (or higher) scores."""
    order = F.desc if descending else F.asc
    ranged = hist.withColumn("score_range", F.floor(F.col("score") * SCORE_RANGES))

    def before(column: str, per: list[str], by: str):
        rows = Window.partitionBy(*per).orderBy(order(by)).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    per_range = ranged.groupBy(*keys, "score_range").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    starts = per_range.select(
        *keys, "score_range", *[before(c, keys, "score_range").alias(f"{c}_start") for c in ("pos", "neg")]
    )
    within = [before(c, [*keys, "score_range"], "score").alias(f"{c}_within") for c in ("pos", "neg")]
    return ranged.select("*", *within).join(starts, [*keys, "score_range"]).select(
        *hist.columns, *[(F.col(f"{c}_start") + F.col(f"{c}_within")).alias(f"{c}_before") for c in ("pos", "neg")]
    )


def auc_from_histogram(hist: DataFrame, keys: list[str] = ["model_name"]) -> DataFrame:
    """AUC = P(score_pos > score_neg) + 1/2 P(tie), from a per-score histogram."""
    wins = F.col("pos").cast("double") * (F.col("neg_before") + 0.5 * F.col("neg"))
    totals = sums_before(hist, keys).groupBy(*keys).agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum(wins).alias("_wins"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")),
    )
    return totals.select(*keys, "n_pos", "n_neg", auc.alias("auc"))


def roc_auc_by_model(log: DataFrame) -> DataFrame:
    """Exact ROC-AUC per model, ties counted one half."""
    return auc_from_histogram(score_histogram(log))


def binned_roc_auc(log: DataFrame, bins: int = 1000) -> DataFrame:
    """ROC-AUC per model from a fixed ``bins``-bin score histogram over [0, 1].

    Scores in one bin count as ties.  The histogram has at most ``bins`` rows per
    model however large the log is, so this stays cheap on very large logs.
    """
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1))
    return auc_from_histogram(score_histogram(log, b.cast("int")))


def roc_curve_points(log: DataFrame) -> DataFrame:
    """(fpr, tpr) at every distinct score threshold per model, plus the (0, 0) start."""
    hist = score_histogram(log)
    totals = hist.groupBy("model_name").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    cum = sums_before(hist, ["model_name"], descending=True).join(totals, "model_name").select(
        "model_name",
        F.col("score").alias("threshold"),
        (F.col("pos_before") + F.col("pos")).alias("tp"),
        (F.col("neg_before") + F.col("neg")).alias("fp"),
        "_p",
        "_n",
    )
    start = totals.select(
        "model_name",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        "_p",
        "_n",
    )
    pts = cum.unionByName(start)

    def start_or(found, total):
        """The start is at 0 even if a class has no rows, which leaves the other rates unknown."""
        return F.when(F.col("threshold").isNull(), 0.0).when(total > 0, found / total)

    return pts.select(
        "model_name",
        "threshold",
        "tp",
        "fp",
        start_or(F.col("tp"), F.col("_p")).alias("tpr"),
        start_or(F.col("fp"), F.col("_n")).alias("fpr"),
    )


def calibration_bins(log: DataFrame, bins: int = 10) -> DataFrame:
    """Per model and equal-width score bin: rows, mean score and observed delay rate.

    A well calibrated model has an observed rate close to the mean score in
    every bin; ``gap`` is observed minus predicted.  Bins are [i/bins,
    (i+1)/bins), the last one closed, so the output has at most ``bins`` rows
    per model however large the log is.
    """
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    cells = labelled(log).groupBy("model_name", b.alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    )
    return cells.select(
        "model_name",
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_upper"),
        "n",
        "mean_score",
        "observed_rate",
        (F.col("observed_rate") - F.col("mean_score")).alias("gap"),
    )


def confusion_counts(log: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per model with the four confusion cells (tn, fp, fn, tp)."""
    pred = F.col("score") >= threshold
    lab = F.col("label") == 1
    return labelled(log).groupBy("model_name").agg(
        F.count(F.when(~lab & ~pred, 1)).alias("tn"),
        F.count(F.when(~lab & pred, 1)).alias("fp"),
        F.count(F.when(lab & ~pred, 1)).alias("fn"),
        F.count(F.when(lab & pred, 1)).alias("tp"),
    )


def confusion_matrix_by_model(log: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """All four (actual, predicted) cells per model, empty cells as 0."""
    c = confusion_counts(log, threshold)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return c.select(
        "model_name",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).cast("long").alias("n")
                    )
                    for a, p, n in cells
                ]
            )
        ),
    )


def _ratio(num, den):
    """num / den with 0/0 (and x/0) reported as 0."""
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def _f1(precision, recall):
    """Harmonic mean of precision and recall, 0 when both are 0."""
    return _ratio(2 * precision * recall, precision + recall)


def classification_report_by_model(log: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    c = confusion_counts(log, threshold)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    m = c.select(
        "model_name",
        p0.alias("p0"), r0.alias("r0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), s1.alias("s1"),
        total.alias("n"),
        _ratio(tn + tp, total).alias("acc"),
    )
    m = m.withColumn("f0", _f1(F.col("p0"), F.col("r0"))).withColumn(
        "f1", _f1(F.col("p1"), F.col("r1"))
    )
    w0 = _ratio(F.col("s0"), F.col("n"))
    w1 = _ratio(F.col("s1"), F.col("n"))

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    P0, R0, F0, P1, R1, F1 = (F.col(x) for x in ("p0", "r0", "f0", "p1", "r1", "f1"))
    rows = F.array(
        row("On-time", P0, R0, F0, F.col("s0")),
        row("Delayed", P1, R1, F1, F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, F.col("n")),
        row("weighted avg", P0 * w0 + P1 * w1, R0 * w0 + R1 * w1, F0 * w0 + F1 * w1, F.col("n")),
    )
    return m.select("model_name", F.inline(rows))


def model_comparison(log: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """AUC, accuracy, recall and precision of the delayed class per model; best AUC flagged."""
    auc = roc_auc_by_model(log).select("model_name", "auc")
    c = confusion_counts(log, threshold)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    metrics = c.select(
        "model_name",
        total.cast("long").alias("n_rows"),
        _ratio(tn + tp, total).alias("accuracy"),
        _ratio(tp, tp + fn).alias("recall_delayed"),
        _ratio(tp, tp + fp).alias("precision_delayed"),
    ).join(auc, "model_name", "left")
    best = F.coalesce(F.col("auc") == F.max("auc").over(Window.partitionBy()), F.lit(False))
    return metrics.select(
        "model_name", "n_rows", "auc", "accuracy", "recall_delayed", "precision_delayed", best.alias("best")
    )


def logged_label_mismatch(log: DataFrame, flights: DataFrame) -> DataFrame:
    """Logged predictions whose stored label differs from the fact's current label.

    A sort-merge (or, when one side is small, broadcast) join on the record id;
    a record appears once per model in the log, so no key is hot.
    """
    fact = flights.select(F.col("flight_id").alias("record_id"), F.col("is_delayed_15").alias("fact_label"), F.lit(True).alias("_in_fact"))
    j = log.join(fact, "record_id", "left")
    differs = ~F.col("label").eqNullSafe(F.col("fact_label"))
    return j.filter(F.col("_in_fact").isNull() | differs).select(
        "pred_id",
        "record_id",
        "model_name",
        F.col("label").alias("logged_label"),
        "fact_label",
        F.when(F.col("_in_fact").isNull(), F.lit("no_flight")).otherwise(F.lit("label_differs")).alias("reason"),
    )


# SQL statements of the exact evaluation metrics over ``prediction_log``.
ROC_AUC_BY_MODEL_SQL = """
WITH l AS (SELECT model_name, label, score FROM prediction_log WHERE label IS NOT NULL),
h AS (
  SELECT model_name, score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM l GROUP BY model_name, score
), c AS (
  SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model_name ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM h
)
SELECT model_name, CAST(SUM(pos) AS BIGINT) AS n_pos, CAST(SUM(neg) AS BIGINT) AS n_neg,
  CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
       THEN SUM(pos * (neg_below + 0.5 * neg)) / (CAST(SUM(pos) AS DOUBLE) * SUM(neg)) END AS auc
FROM c GROUP BY model_name
"""

CALIBRATION_BINS_SQL = """
SELECT model_name, bin, bin / 10.0 AS bin_lower, (bin + 1) / 10.0 AS bin_upper,
  COUNT(*) AS n, AVG(score) AS mean_score, AVG(CAST(label AS DOUBLE)) AS observed_rate,
  AVG(CAST(label AS DOUBLE)) - AVG(score) AS gap
FROM (
  SELECT *, CAST(least(greatest(floor(score * 10), 0), 9) AS INTEGER) AS bin
  FROM prediction_log WHERE label IS NOT NULL
) GROUP BY model_name, bin
"""

CONFUSION_MATRIX_BY_MODEL_SQL = """
WITH m AS (SELECT DISTINCT model_name FROM prediction_log WHERE label IS NOT NULL),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT m.model_name, c.actual, c.predicted,
  (SELECT COUNT(*) FROM prediction_log p
   WHERE p.model_name = m.model_name AND p.label = c.actual
     AND (CASE WHEN p.score >= 0.5 THEN 1 ELSE 0 END) = c.predicted) AS n
FROM m, cells c
"""
