"""Evaluation metrics against brute-force computations on made-up scores."""

import random

import pytest

from tarmac.operators import evaluation


def log(spark, rows):
    return spark.createDataFrame(
        [(i, i, m, lab, s) for i, (m, lab, s) in enumerate(rows)],
        "pred_id long, record_id long, model_name string, label int, score double",
    )


def scores():
    rnd = random.Random(11)
    rows = []
    for m in ("m1", "m2"):
        for _ in range(300):
            lab = 1 if rnd.random() < 0.3 else 0
            rows.append((m, lab, float(round(min(max(rnd.gauss(0.4 + 0.2 * lab, 0.2), 0.0), 1.0), 2))))
    rows += [("m1", None, 0.9), ("m3", 1, 0.5)]
    return rows


def brute_auc(pairs):
    pos = [s for lab, s in pairs if lab == 1]
    neg = [s for lab, s in pairs if lab == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_exact_and_binned(spark):
    rows = scores()
    df = log(spark, rows)
    exact = {r.model_name: r for r in evaluation.roc_auc_by_model(df).collect()}
    binned = {r.model_name: r for r in evaluation.binned_roc_auc(df).collect()}
    for m in ("m1", "m2"):
        want = brute_auc([(lab, s) for mm, lab, s in rows if mm == m and lab is not None])
        assert exact[m].auc == pytest.approx(want, abs=1e-12)
        assert abs(binned[m].auc - want) < 0.005
    assert exact["m3"].auc is None and exact["m3"].n_pos == 1


def test_roc_points_and_confusion(spark):
    rows = scores()
    df = log(spark, rows)
    pts = [r for r in evaluation.roc_curve_points(df).collect() if r.model_name == "m1"]
    labelled = [(lab, s) for m, lab, s in rows if m == "m1" and lab is not None]
    P = sum(lab for lab, _ in labelled)
    for r in pts:
        if r.threshold is None:
            assert (r.tp, r.fp, r.tpr, r.fpr) == (0, 0, 0.0, 0.0)
            continue
        assert r.tp == sum(1 for lab, s in labelled if s >= r.threshold and lab == 1)
        assert r.tpr == pytest.approx(r.tp / P)
    assert len(pts) == len({s for _, s in labelled}) + 1
    cm = {(r.model_name, r.actual, r.predicted): r.n for r in evaluation.confusion_matrix_by_model(df).collect()}
    assert cm[("m3", 0, 0)] == 0 and cm[("m3", 1, 1)] == 1
    assert sum(v for k, v in cm.items() if k[0] == "m1") == len(labelled)


def test_classification_report(spark):
    rows = scores()
    df = log(spark, rows)
    rep = {(r.model_name, r.row_name): r for r in evaluation.classification_report_by_model(df).collect()}
    labelled = [(lab, 1 if s >= 0.5 else 0) for m, lab, s in rows if m == "m2"]
    tp = sum(1 for lab, p in labelled if lab == 1 and p == 1)
    fp = sum(1 for lab, p in labelled if lab == 0 and p == 1)
    fn = sum(1 for lab, p in labelled if lab == 1 and p == 0)
    prec, rec = tp / (tp + fp), tp / (tp + fn)
    d = rep[("m2", "Delayed")]
    assert d.precision == pytest.approx(prec) and d.recall == pytest.approx(rec)
    assert d.f1 == pytest.approx(2 * prec * rec / (prec + rec))
    assert rep[("m2", "accuracy")].precision is None
    assert rep[("m3", "On-time")].precision == 0.0 and rep[("m3", "On-time")].support == 0
    comp = {r.model_name: r for r in evaluation.model_comparison(df).collect()}
    assert sum(r.best for r in comp.values()) >= 1
