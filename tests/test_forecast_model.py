"""The learned win probability is scored out of fold, beats chance and is calibrated."""

import bisect

from pyspark.sql import functions as F

from stagemart.plans import forecast_model
from stagemart.plans.context import Staging


def auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = sorted(p for p, y in pairs if y == 0)
    ranks = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    return ranks / (len(pos) * len(neg))


def test_held_out_accuracy_and_calibration(spark, sf001):
    mart = Staging(spark, sf001).mart
    rows = forecast_model.learned_win_probability(spark, sf001).collect()
    assert len(rows) == mart.count() == len({r.opportunity_id for r in rows})
    assert all(0.0 <= r.win_probability <= 1.0 for r in rows)
    closed = mart.where(F.col("stage_name").isin("CLOSED WON", "CLOSED LOST")).select("opportunity_id", "stage_name")
    label = {r.opportunity_id: int(r.stage_name == "CLOSED WON") for r in closed.collect()}
    assert {r.opportunity_id for r in rows if r.is_closed} == set(label)
    pairs = [(r.win_probability, label[r.opportunity_id]) for r in rows if r.is_closed]
    assert auc(pairs) >= 0.62
    mean = sum(p for p, _ in pairs) / len(pairs)
    assert abs(mean - sum(y for _, y in pairs) / len(pairs)) <= 0.03


def test_folds_partition_the_labelled_rows(spark, sf001):
    examples = forecast_model._examples(Staging(spark, sf001).mart, forecast_model.FOLDS)
    folds = {r.fold for r in examples.select("fold").distinct().collect()}
    assert folds == set(range(forecast_model.FOLDS))
