"""Business reports over the Silver and Gold layers of single datasets.

Each report starts from the lazy Silver or Gold plan of its dataset and
reduces it with grouped aggregation; windows only ever run over already
aggregated rows (one per institution, label or month), so no window holds
more rows than there are filers or months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnflow.contracts import ATM, CARD, INTERNET, MNO, MOBILE, POS, REMITTANCE
from returnflow.functions.parsing import TOTAL_TYPE, month_start
from returnflow.plans.datasets import gold_of, silver_of


def _total(c: str) -> Column:
    """Sum of non-NULL values as decimal(30,2); NULL when there are none."""
    return F.sum(c).cast(TOTAL_TYPE)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def atm_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each institution's monthly share of ATM value, with a dense rank by value."""
    gold = gold_of(spark, folder, ATM)
    per = (gold.groupBy("month", "institution_id")
           .agg(_total("total_amount_value").alias("amount"))
           .where(F.col("amount").isNotNull()))
    month = Window.partitionBy("month")
    return per.select(
        "month", "institution_id", "amount",
        (F.col("amount").cast("double") / F.sum("amount").over(month).cast("double")).alias("share"),
        F.dense_rank().over(month.orderBy(F.col("amount").desc())).alias("rank"))


def atm_region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """ATM totals by month and region, with month subtotals and a grand total."""
    silver = silver_of(spark, folder, ATM).withColumn("month", month_start("date"))
    rolled = silver.rollup("month", "region").agg(
        F.grouping_id().alias("gid"),
        _total("number_of_atm").alias("atms"),
        _total("trans_volume").alias("volume"),
        _total("amount_value").alias("value"),
        F.count(F.lit(1)).alias("rows"))
    level = (F.when(F.col("gid") == 0, "month_region")
             .when(F.col("gid") == 1, "month").otherwise("all"))
    return rolled.select(level.alias("level"), "month", "region", "atms", "volume", "value", "rows")


def atm_top_regions(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The ``top`` regions by ATM value in each month; ties share a rank."""
    silver = silver_of(spark, folder, ATM).where(
        F.col("region").isNotNull() & F.col("amount_value").isNotNull())
    per = silver.groupBy(month_start("date").alias("month"), "region").agg(
        _total("amount_value").alias("value"))
    ranked = per.withColumn(
        "rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("value").desc())))
    return ranked.where(F.col("rank") <= top)


def mobile_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Mobile banking value per category and month against the same month a year earlier."""
    gold = gold_of(spark, folder, MOBILE)
    per = gold.groupBy("category", "month").agg(_total("total_trans_value").alias("value"))
    year_ago = (Window.partitionBy("category").orderBy(_month_index(F.col("month")))
                .rangeBetween(-12, -12))
    with_prior = per.withColumn("prior_value", F.max("value").over(year_ago))
    growth = F.when(F.col("prior_value") != 0,
                    F.col("value").cast("double") / F.col("prior_value").cast("double") - 1.0)
    return with_prior.select("category", "month", "value", "prior_value", growth.alias("growth"))


def mobile_cumulative_value(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of mobile banking value per institution across months."""
    gold = gold_of(spark, folder, MOBILE)
    per = gold.groupBy("institution_id", "month").agg(
        F.coalesce(_total("total_trans_value"), F.lit(0).cast(TOTAL_TYPE)).alias("value"))
    upto = (Window.partitionBy("institution_id").orderBy("month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.withColumn("cumulative", F.sum("value").over(upto).cast(TOTAL_TYPE))


def remittance_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Net remittance inflow per company and month, ranked within the month."""
    gold = gold_of(spark, folder, REMITTANCE)
    zero = F.lit(0).cast(TOTAL_TYPE)
    per = gold.groupBy("company", "month").agg(
        F.coalesce(_total("total_inflow_value"), zero).alias("inflow"),
        F.coalesce(_total("total_outflow_value"), zero).alias("outflow"))
    per = per.withColumn("net", (F.col("inflow") - F.col("outflow")).cast(TOTAL_TYPE))
    return per.withColumn(
        "rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("net").desc())))


def card_activity_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Share of live cards that are active, domestic and international, per card type and month."""
    gold = gold_of(spark, folder, CARD)
    per = gold.groupBy("card_type", "month").agg(
        _total("total_domestic_live_card").alias("live_dom"),
        _total("total_domestic_active_card").alias("active_dom"),
        _total("total_int_live_card").alias("live_int"),
        _total("total_int_active_card").alias("active_int"))
    return per.withColumns({
        "dom_ratio": _ratio(F.col("active_dom"), F.col("live_dom")),
        "int_ratio": _ratio(F.col("active_int"), F.col("live_int"))})


def pos_forex_share(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-currency share of POS value per region and month."""
    gold = gold_of(spark, folder, POS)
    per = gold.groupBy("region", "month").agg(
        _total("total_forex_amount_value").alias("forex_value"),
        _total("total_local_amount_value").alias("local_value"),
        _total("total_forex_no_of_pos").alias("forex_pos"),
        _total("total_local_no_of_pos").alias("local_pos"))
    zero = F.lit(0).cast(TOTAL_TYPE)
    terminals = F.when(F.col("forex_pos").isNotNull() | F.col("local_pos").isNotNull(),
                       (F.coalesce("forex_pos", zero) + F.coalesce("local_pos", zero)).cast(TOTAL_TYPE))
    both = F.col("forex_value") + F.col("local_value")
    return per.select("region", "month", "forex_value", "local_value",
                      terminals.alias("terminals"),
                      _ratio(F.col("forex_value"), both).alias("forex_share"))


def internet_international_share(spark: SparkSession, folder: str) -> DataFrame:
    """International share of internet banking value and customers per category and month."""
    gold = gold_of(spark, folder, INTERNET)
    per = gold.groupBy("category", "month").agg(
        _total("total_domestic_value").alias("dom_value"),
        _total("total_int_value").alias("int_value"),
        _total("total_domestic_customer").alias("dom_customers"),
        _total("total_int_customer").alias("int_customers"))
    return per.withColumns({
        "value_share": _ratio(F.col("int_value"), F.col("dom_value") + F.col("int_value")),
        "customer_share": _ratio(F.col("int_customers"),
                                 F.col("dom_customers") + F.col("int_customers"))})


def mno_interest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Interest earned relative to trust balances per mobile operator and month."""
    gold = gold_of(spark, folder, MNO)
    per = gold.groupBy("company", "month").agg(
        _total("total_account_balance").alias("balance"),
        _total("total_interest").alias("interest"))
    return per.withColumn("rate", _ratio(F.col("interest"), F.col("balance")))


def atm_month_over_month_jumps(spark: SparkSession, folder: str, factor: int = 3) -> DataFrame:
    """ATM value totals that rise or fall ``factor``-fold from the previous filed month."""
    gold = gold_of(spark, folder, ATM)
    w = Window.partitionBy("institution_id", "region").orderBy("month")
    prev = gold.select("institution_id", "region", "month", "total_amount_value",
                       F.lag("month").over(w).alias("prev_month"),
                       F.lag("total_amount_value").over(w).alias("prev_total"))
    cur, before = F.col("total_amount_value"), F.col("prev_total")
    jump = (cur >= before * factor) | (cur * factor <= before)
    return (prev.where((before > 0) & (cur > 0) & jump)
            .select("institution_id", "region", "month", "prev_month", "prev_total",
                    "total_amount_value", (cur.cast("double") / before.cast("double")).alias("ratio")))
