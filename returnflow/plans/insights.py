"""Forward-looking and unsupervised views of the returns.

* ``atm_value_forecast``: next months of ATM value per region from a linear
  trend plus a month-of-year seasonal offset, fitted with Spark's regression
  aggregates (``regr_slope``/``regr_intercept``), all on the JVM.
* ``filing_anomaly_scores``: modified z-scores (Iglewicz and Hoaglin) of each
  filing's measures against the filer's own filings and against its peers in
  the same month, using exact medians that never sort a whole group in one task.
* ``filer_segments``: k-means (Spark ML) over each institution's activity mix
  and size across the seven datasets.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnflow.contracts import ATM, CONTRACTS, DatasetContract
from returnflow.functions.parsing import month_start
from returnflow.operators.joins import join_on_keys
from returnflow.operators.quantiles import lower_quantile
from returnflow.plans.common import union_all
from returnflow.plans.datasets import gold_of, silver_of
from returnflow.session import materialize

Z_FACTOR = 0.6745     # modified z-score scale (median absolute deviation to sigma)
Z_THRESHOLD = 3.5     # modified z-scores above this are flagged
Z_INTERVAL = 1.2816   # two-sided 80% normal interval
MEAN_FACTOR = 1.2533  # mean absolute deviation to sigma, where more than half the values are equal

FEATURES = [f"{c.name}_{m}" for c in CONTRACTS for m in c.measure_names]


def _month_index(c):
    return F.year(c) * 12 + F.month(c) - 1


def _month_of_index(c):
    return F.make_date((c / 12).cast("int"), (c % 12 + 1).cast("int"), F.lit(1))


def value_forecast(series: DataFrame, key: str, horizon: int = 3) -> DataFrame:
    """Forecast ``value`` per ``key`` for ``horizon`` months after its last month.

    ``series`` has columns ``key``, ``month`` (first of month) and ``value``.
    """
    s = series.where(F.col("value").isNotNull()).withColumn("t", _month_index(F.col("month")))
    s = s.withColumn("y", F.col("value").cast("double"))
    fit = s.groupBy(key).agg(
        F.regr_slope("y", "t").alias("b"), F.regr_intercept("y", "t").alias("a"),
        F.avg("y").alias("mean_y"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"))
    fit = fit.withColumn("b", F.coalesce("b", F.lit(0.0))).withColumn(
        "a", F.coalesce("a", F.col("mean_y")))
    resid = join_on_keys(s, fit.select(key, "a", "b"), [key]).withColumn(
        "r", F.col("y") - (F.col("a") + F.col("b") * F.col("t"))).withColumn("moy", F.col("t") % 12)
    seasonal = resid.groupBy(key, "moy").agg(F.avg("r").alias("season"))
    spread = (join_on_keys(resid, seasonal, [key, "moy"])
              .groupBy(key).agg(F.stddev_samp(F.col("r") - F.col("season")).alias("sigma")))
    ahead = fit.select(key, "a", "b", "last_t", "n",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.withColumn("t", F.col("last_t") + F.col("h")).withColumn("moy", F.col("t") % 12)
    out = (join_on_keys(join_on_keys(ahead, seasonal, [key, "moy"], "left"), spread, [key], "left")
           .withColumn("forecast", F.col("a") + F.col("b") * F.col("t")
                       + F.coalesce("season", F.lit(0.0))))
    width = F.coalesce(F.col("sigma"), F.lit(0.0)) * Z_INTERVAL
    return out.select(key, _month_of_index(F.col("t")).alias("month"), F.col("h").alias("horizon"),
                      "forecast", (F.col("forecast") - width).alias("lower"),
                      (F.col("forecast") + width).alias("upper"),
                      F.col("n").alias("history_months"))


def atm_value_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of ATM transaction value per region."""
    gold = gold_of(spark, folder, ATM)
    series = gold.groupBy("region", "month").agg(F.sum("total_amount_value").alias("value"))
    return value_forecast(series, "region", horizon)


def filings(spark: SparkSession, folder: str) -> DataFrame:
    """(dataset_type, institution_id, month, measure, value): every measure of every filing, from Silver."""
    return union_all(
        silver_of(spark, folder, c).groupBy("institution_id", month_start("date").alias("month"))
        .agg(*[F.sum(m).cast("double").alias(m) for m in c.measure_names])
        .select(F.lit(c.name).alias("dataset_type"), "institution_id", "month", F.inline(F.array(
            *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in c.measure_names])))
        for c in CONTRACTS)


def _robust_z(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Median of ``lv`` per group of ``keys``, and the median and mean distance from it."""
    med = lower_quantile(df, keys, "lv", 0.5).select(*keys, F.col("value").alias(f"{name}_median"))
    dev = df.join(med, keys).withColumn("dev", F.abs(F.col("lv") - F.col(f"{name}_median")))
    mad = lower_quantile(dev, keys, "dev", 0.5).select(*keys, F.col("value").alias(f"{name}_mad"))
    mean = dev.groupBy(*keys).agg(F.avg("dev").alias(f"{name}_mean"))
    return med.join(mad, keys).join(mean, keys)


def anomaly_scores(filed: DataFrame) -> DataFrame:
    """Modified z-scores of each filed figure's log value against own history and peers.

    Where most values are equal the median deviation is zero and the mean
    deviation takes its place, so a jump after a constant history stands out.
    ``filed`` is computed once and stored, as every median reads it several times.
    """
    f = materialize(filed.where(F.col("value").isNotNull()).withColumn(
        "lv", F.signum("value") * F.log1p(F.abs("value"))))
    history, peers = ["dataset_type", "measure", "institution_id"], ["dataset_type", "measure", "month"]
    scored = f.join(_robust_z(f, history, "own"), history).join(_robust_z(f, peers, "peer"), peers)

    def z(name: str):
        mad, mean = F.col(f"{name}_mad"), F.col(f"{name}_mean")
        away = F.col("lv") - F.col(f"{name}_median")
        return F.when(mad > 0, Z_FACTOR * away / mad).when(mean > 0, away / (MEAN_FACTOR * mean))

    scored = scored.withColumn("own_score", z("own")).withColumn("peer_score", z("peer"))
    score = F.greatest(F.abs(F.coalesce("own_score", F.lit(0.0))),
                       F.abs(F.coalesce("peer_score", F.lit(0.0))))
    return scored.select("dataset_type", "institution_id", "month", "measure", "value",
                         "own_score", "peer_score", score.alias("score"),
                         (score > Z_THRESHOLD).alias("flagged"))


def filing_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each figure of a filing is against the filer's history and its peers."""
    return anomaly_scores(filings(spark, folder))


def activity_features(filed: DataFrame) -> DataFrame:
    """Per institution: mean log value of each measure (0 when never filed) and number of filings."""
    named = filed.withColumn("feature", F.concat_ws("_", "dataset_type", "measure"))
    wide = named.groupBy("institution_id").pivot("feature", FEATURES).agg(
        F.avg(F.log1p(F.greatest(F.col("value"), F.lit(0.0)))))
    months = filed.select("institution_id", "dataset_type", "month").distinct().groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("filings"))
    return wide.join(months, "institution_id").fillna(0.0, subset=FEATURES)


def segment_filers(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    cols = [*FEATURES, "filings"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw_features").transform(
        features.withColumn("filings", F.log1p("filings")))
    scaled = StandardScaler(inputCol="raw_features", outputCol="features",
                            withMean=True, withStd=True).fit(assembled).transform(assembled)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="segment").fit(scaled)
    out = model.transform(scaled)
    return out.select("institution_id", F.col("segment").cast("int").alias("segment"),
                      *[F.col(c) for c in cols[:-1]], F.expr("cast(round(exp(filings) - 1) as bigint)").alias("filings"))


def filer_segments(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Cluster institutions by the mix and size of their monthly activity."""
    return segment_filers(materialize(activity_features(filings(spark, folder))), k)  # read many times
