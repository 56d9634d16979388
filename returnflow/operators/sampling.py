"""Exact stratified sampling without replacement that tolerates huge strata.

Every row gets a deterministic pseudo-random key ``u`` in [0, 1) (a seeded
hash of its content, so a recomputed task draws the same rows).  A stratum
of ``n`` rows must yield exactly ``k`` rows: the ``k`` smallest keys.  Rows
below a threshold a few standard deviations above ``k / n`` are kept as
candidates; then only the candidates near the threshold (a few standard
deviations wide) are ranked, per hash bucket first, to find the exact cut, so
no task ever ranks a whole stratum.  Strata whose candidates fall short, which the margin makes
vanishingly rare, take all their rows as candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnflow.operators.joins import join_on_keys

_BUCKETS = 64


def stratified_sample(df: DataFrame, strata: Sequence[str], fraction: float,
                      seed: int = 17, minimum: int = 1) -> DataFrame:
    """Exactly ``max(minimum, ceil(fraction * n))`` distinct rows of each stratum.

    Adds ``stratum_rows`` (n).  Equal rows are numbered, so that each has a key of its own.
    """
    cols = df.columns
    copy = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    hashed = F.xxhash64(F.lit(seed), F.col("__copy"), *[F.col(c) for c in cols])
    keyed = df.withColumn("__copy", copy).withColumn("__u", (F.abs(hashed) % F.lit(1 << 53)) / F.lit(float(1 << 53))).drop("__copy")

    counts = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_rows"))
    k = F.least(F.col("stratum_rows"),
                F.greatest(F.lit(minimum), F.ceil(F.col("stratum_rows") * F.lit(fraction))))
    counts = counts.select(*strata, "stratum_rows", k.alias("k"))
    margin = F.lit(6.0) * F.sqrt(F.col("k")) + F.lit(10.0)
    counts = counts.withColumn("t", F.least(F.lit(1.0), (F.col("k") + margin) / F.col("stratum_rows")))
    rows = join_on_keys(keyed, counts, strata)

    first = rows.where(F.col("__u") < F.col("t"))
    short = (first.groupBy(*strata).agg(F.count(F.lit(1)).alias("c"), F.first("k").alias("k"))
             .where(F.col("c") < F.col("k")).select(*strata))
    rescued = join_on_keys(rows.where(F.col("__u") >= F.col("t")), short, strata)
    cand = first.unionByName(rescued)

    # Exact cut: the k-th smallest key = the (c - k + 1)-th largest candidate key.
    # Those largest keys lie just below the threshold; rank only candidates
    # above a lower bound that leaves a few standard deviations of room, and
    # fall back to all candidates of a stratum where that bound is too tight.
    sizes = cand.groupBy(*strata).agg(F.count(F.lit(1)).alias("c"), F.first("k").alias("k"),
                                      F.first("stratum_rows").alias("n"))
    low = F.greatest(F.lit(0.0), (F.col("k") - margin) / F.col("n"))
    sizes = sizes.select(*strata, (F.col("c") - F.col("k") + 1).alias("top"), low.alias("low"))
    keyed_cand = join_on_keys(cand.select(*strata, "__u"), sizes, strata)
    near = keyed_cand.where(F.col("__u") >= F.col("low"))
    enough = (near.groupBy(*strata).agg(F.count(F.lit(1)).alias("m"), F.first("top").alias("top"))
              .select(*strata, (F.col("m") >= F.col("top")).alias("enough")))
    tops = join_on_keys(keyed_cand, enough, strata).where(
        ~F.col("enough") | (F.col("__u") >= F.col("low")))
    tops = tops.withColumn("__b", F.abs(F.xxhash64(F.col("__u"))) % _BUCKETS)
    per_bucket = tops.withColumn("__r", F.row_number().over(
        Window.partitionBy(*strata, "__b").orderBy(F.col("__u").desc()))).where(F.col("__r") <= F.col("top"))
    overall = per_bucket.withColumn("__r", F.row_number().over(
        Window.partitionBy(*strata).orderBy(F.col("__u").desc()))).where(F.col("__r") == F.col("top"))
    cuts = overall.select(*strata, F.col("__u").alias("cut"))

    picked = join_on_keys(cand, cuts, strata).where(F.col("__u") <= F.col("cut"))
    return picked.select(*cols, "stratum_rows")
