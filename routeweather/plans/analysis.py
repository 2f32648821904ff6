"""Analysis jobs over the clean flights, the precipitation and the fact."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.operators import analysis, approx, effects, graph, inbound, incremental, models
from routeweather.plans.study import Study
from routeweather.workspace import fresh_dir


def weekday_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.weekday_delay_profile(Study(spark, data_dir).clean)


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.delay_cause_totals(Study(spark, data_dir).clean)


def monthly_route_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.monthly_route_rollup(Study(spark, data_dir).fact())


def state_day_weather_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return analysis.state_day_weather_delay(study.fact(), study.airports_table)


def top_weather_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.top_weather_delay_routes(Study(spark, data_dir).fact())


def precip_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.precip_delay_correlation(Study(spark, data_dir).fact())


def precip_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.precip_delay_regression(Study(spark, data_dir).fact())


def precip_band_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return analysis.precip_band_cancellation_rate(study.clean, study.precip)


def carrier_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return analysis.carrier_weather_sensitivity(study.clean, study.precip)


def airport_wet_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return analysis.airport_wet_spells(study.precip, study.clean)


def route_delay_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.route_delay_moving_average(Study(spark, data_dir).route_days)


def airport_day_traffic_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    study = Study(spark, data_dir)
    return analysis.airport_day_traffic_weather(study.flights("cancelled"), study.precip)


def approx_airport_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_airport_distinct_flights(Study(spark, data_dir).in_range)


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_route_delay_quantiles(Study(spark, data_dir).clean)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_routes(Study(spark, data_dir).clean)


def airport_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.connected_components(Study(spark, data_dir).in_range)


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.hub_rank(Study(spark, data_dir).clean)


def cancellation_risk_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Logistic model of cancellation on precipitation at both ends.

    The fitted model is saved (to `model_dir`, else a fresh work folder) for
    scoring new flights; the job returns its terms.
    """
    study = Study(spark, data_dir)
    training = models.cancellation_training_rows(study.flights("cancelled"), study.precip).persist()
    n = training.count()
    model = models.fit_cancellation_model(training)
    training.unpersist()
    model.write().overwrite().save(model_dir or fresh_dir(spark, "cancellation_model"))
    return models.model_terms(model, n, spark)


def cancellation_forecast(
    spark: SparkSession, data_dir: str, last_fitted_day: str = "2017-03-31"
) -> DataFrame:
    """Cancellations that a model of the earlier flights expects among the later ones.

    The model is fitted on flights up to `last_fitted_day` and stored; the
    stored model scores every later flight.
    """
    study = Study(spark, data_dir)
    path = fresh_dir(spark, "cancellation_rows")
    models.cancellation_training_rows(study.flights("cancelled"), study.precip).write.parquet(path)
    rows = spark.read.parquet(path)
    earlier = F.col("fl_date") <= F.lit(last_fitted_day).cast("date")
    stored = fresh_dir(spark, "cancellation_model")
    models.fit_cancellation_model(rows.where(earlier)).save(stored)
    return models.expected_cancellations(GeneralizedLinearRegressionModel.load(stored), rows.where(~earlier))


def airport_weather_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped by seasonal precipitation and delay profiles."""
    return models.cluster_airports(Study(spark, data_dir).fact())


def controlled_precip_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an inch of precipitation at either airport adds to a flight's delay, all else being equal."""
    study = Study(spark, data_dir)
    return effects.precip_effect(study.clean, study.precip)


def inbound_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight's latest version with the delay of the carrier's last arrival at its airport."""
    return inbound.inbound_delays(incremental.latest_versions(Study(spark, data_dir).clean))


def stored_delay_quantiles(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[tuple[str, str]] = (
        ("2016-07-04", "2017-01-15"), ("2016-12-01", "2017-02-28"), ("2017-01-01", "2017-03-31"),
    ),
) -> DataFrame:
    """Delay quantiles of several periods, all answered from one stored table of daily summaries."""
    path = fresh_dir(spark, "delay_summaries")
    clean = Study(spark, data_dir).flights("arr_delay")
    approx.route_day_delay_summaries(clean).sortWithinPartitions("fl_date").write.parquet(path)
    stored = spark.read.parquet(path)
    return reduce(DataFrame.unionByName, [approx.period_delay_quantiles(stored, *period) for period in periods])
