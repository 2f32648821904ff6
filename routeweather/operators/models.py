"""Statistical models fitted with Spark MLlib on the executors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeweather.functions.numbers import safe_ratio
from routeweather.workspace import ensure_checkpoint_dir


def cancellation_training_rows(clean: DataFrame, precip: DataFrame) -> DataFrame:
    """Flights with precipitation at both ends: fl_date, origin, pcpn_dep, pcpn_arr, label."""
    dep = precip.select(
        F.col("date").alias("fl_date"), F.col("faa").alias("origin"), F.col("cumulative_pcpn").alias("pcpn_dep")
    )
    arr = precip.select(
        F.col("date").alias("fl_date"), F.col("faa").alias("dest"), F.col("cumulative_pcpn").alias("pcpn_arr")
    )
    return (
        clean.join(dep, ["fl_date", "origin"])
        .join(arr, ["fl_date", "dest"])
        .where(F.col("pcpn_dep").isNotNull() & F.col("pcpn_arr").isNotNull())
        .select("fl_date", "origin", "pcpn_dep", "pcpn_arr", F.col("cancelled").alias("label"))
    )


def _with_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["pcpn_dep", "pcpn_arr"], outputCol="features").transform(rows)


def fit_cancellation_model(training: DataFrame, max_iter: int = 100, tol: float = 1e-10) -> GeneralizedLinearRegressionModel:
    """Unpenalised logistic regression of `label` on pcpn_dep and pcpn_arr.

    Fitted by iteratively reweighted least squares; each iteration is one
    distributed pass that sums a 3x3 normal-equation system.
    """
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", maxIter=max_iter, tol=tol, regParam=0.0,
        featuresCol="features", labelCol="label",
    )
    return glm.fit(_with_features(training))


def expected_cancellations(model: GeneralizedLinearRegressionModel, rows: DataFrame) -> DataFrame:
    """Expected beside actual cancellations per airport and day of departure."""
    return (
        model.transform(_with_features(rows))
        .groupBy("fl_date", "origin")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("prediction").alias("expected_cancelled"),
            F.sum("label").alias("cancelled"),
        )
    )


def model_terms(model: GeneralizedLinearRegressionModel, n: int, spark) -> DataFrame:
    """term, coefficient, n for the intercept and both precipitation terms."""
    coef = model.coefficients.toArray().tolist()
    rows = [("intercept", float(model.intercept), n), ("pcpn_dep", coef[0], n), ("pcpn_arr", coef[1], n)]
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint")


def airport_profiles(fact: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per origin: mean departure precipitation per season, mean arrival
    delay per flight and cancellation rate."""
    season = (
        F.when(F.month("fl_date").isin(12, 1, 2), "winter")
        .when(F.month("fl_date").isin(3, 4, 5), "spring")
        .when(F.month("fl_date").isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )
    seasons = ["winter", "spring", "summer", "autumn"]
    profile = fact.groupBy("origin").agg(
        *[F.avg(F.when(season == s, F.col("pcpn_dep"))).alias(f"pcpn_{s}") for s in seasons],
        safe_ratio(F.sum("sum_delays_arrival"), F.sum("qty_flights")).alias("delay_per_flight"),
        safe_ratio(F.sum("sum_cancelled"), F.sum("qty_flights")).alias("cancel_rate"),
        F.sum("qty_flights").alias("flights"),
    )
    cols = [f"pcpn_{s}" for s in seasons] + ["delay_per_flight", "cancel_rate"]
    return profile.fillna(0.0, subset=cols).withColumnRenamed("origin", "faa"), cols


def cluster_airports(fact: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """faa, cluster and the profile features, from k-means on scaled profiles."""
    profiles, cols = airport_profiles(fact)
    # One row per airport, read by every pass of the fits.
    ensure_checkpoint_dir(fact.sparkSession)
    profiles = profiles.checkpoint()
    vec = VectorAssembler(inputCols=cols, outputCol="_raw").transform(profiles)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    n = scaled.count()
    out = ["faa", F.col("cluster").cast("int").alias("cluster"), "flights", *cols]
    if n < 2:
        return scaled.withColumn("cluster", F.lit(0)).select(*out)
    kmeans = KMeans(k=min(k, n), seed=seed, featuresCol="_features", predictionCol="cluster")
    model = kmeans.fit(scaled)
    return model.transform(scaled).select(*out)
