"""The cancellation model: unpenalised maximum likelihood."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from routeweather.operators import models
from routeweather.plans import analysis
from routeweather.plans.study import Study


def test_mean_fitted_probability_equals_mean_label(spark):
    # Invented training rows: cancellations grow with precipitation.
    rows = []
    for i in range(400):
        dep = (i % 20) / 10.0
        arr = ((i * 7) % 15) / 10.0
        label = 1.0 if (i % 11 == 0 or (dep > 1.5 and i % 3 == 0) or (arr > 1.2 and i % 4 == 0)) else 0.0
        rows.append((dep, arr, label))
    training = spark.createDataFrame(rows, "pcpn_dep double, pcpn_arr double, label double")
    model = models.fit_cancellation_model(training)
    terms = {r.term: r.coefficient for r in models.model_terms(model, len(rows), spark).collect()}
    assert terms["pcpn_dep"] > 0
    fitted = [
        1 / (1 + math.exp(-(terms["intercept"] + terms["pcpn_dep"] * d + terms["pcpn_arr"] * a)))
        for d, a, _ in rows
    ]
    mean_label = training.agg(F.avg("label")).first()[0]
    assert abs(sum(fitted) / len(fitted) - mean_label) < 1e-8


def test_forecast_scores_later_flights_with_the_earlier_model(spark, sf001):
    rows = analysis.cancellation_forecast(spark, sf001).collect()
    study = Study(spark, sf001)
    scored = models.cancellation_training_rows(study.clean, study.precip).where("fl_date > '2017-03-31'")
    assert sum(r.flights for r in rows) == scored.count()
    assert sum(r.cancelled for r in rows) == scored.agg(F.sum("label")).first()[0]
    assert all(0 < r.expected_cancelled < r.flights for r in rows)
