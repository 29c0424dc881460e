"""Reports over the fee ledger: who earned what, per day, per publication, per currency.

All are aggregations of the ledger table. Spark combines partial sums map-side, so a
hot publication or collector adds one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.functions.numbers import utc_date
from feeledger.plans.ledger import fee_ledger


def _day(ts_seconds: str = "timestamp"):
    """The UTC date of an epoch time, whatever the session's time zone."""
    return utc_date(F.col(ts_seconds)).alias("day")


def author_earnings_of(ledger: DataFrame) -> DataFrame:
    """Gross sales and author share per author address and currency."""
    return ledger.groupBy("origin_addr", "currency").agg(
        F.count(F.lit(1)).alias("n_collects"),
        F.sum("amount").alias("gross"),
        F.sum("origin_amount").alias("author_total"))


def author_earnings(spark: SparkSession, folder: str) -> DataFrame:
    return author_earnings_of(fee_ledger(spark, folder))


def platform_revenue_daily_of(ledger: DataFrame) -> DataFrame:
    """Platform income per UTC day, treasury address and currency."""
    return ledger.groupBy(_day(), "pform_addr", "currency").agg(
        F.count(F.lit(1)).alias("n_collects"),
        F.sum("plt_amount").alias("platform_total"),
        F.avg("pform_rate").alias("mean_rate"))


def platform_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    return platform_revenue_daily_of(fee_ledger(spark, folder))


def referral_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """What re-posters earned through mirror collects, per referral address and currency."""
    mirrors = fee_ledger(spark, folder).where(F.col("recipient_type") == 1)
    return mirrors.groupBy("mirr_addr", "currency").agg(
        F.count(F.lit(1)).alias("n_collects"), F.sum("mirr_amount").alias("referral_total"))


def publication_revenue_of(ledger: DataFrame) -> DataFrame:
    """Revenue of each root publication per currency, and how it was split."""
    return ledger.groupBy("root_pro_id", "root_pub_id", "currency").agg(
        F.count(F.lit(1)).alias("n_collects"),
        F.count(F.when(F.col("recipient_type") == 1, 1)).alias("n_mirror"),
        F.sum("amount").alias("gross"),
        F.sum("plt_amount").alias("platform_total"),
        F.sum("mirr_amount").alias("referral_total"),
        F.sum("origin_amount").alias("author_total"))


def publication_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return publication_revenue_of(fee_ledger(spark, folder))


def top_publications_by_revenue(spark: SparkSession, folder: str, k: int = 10,
                                salts: int = 64) -> DataFrame:
    """The k root publications with the highest gross sales in each currency.

    One currency can hold nearly every publication, so ranking runs in two stages: first
    within (currency, salt) buckets, where the salt is a hash of the publication, then over
    the at most k x salts survivors of each currency. Ties go to the smaller root ids.
    """
    revenue = publication_revenue(spark, folder)
    order = [F.col("gross").desc(), F.col("root_pro_id"), F.col("root_pub_id")]
    salted = revenue.withColumn(
        "_salt", F.pmod(F.xxhash64("root_pro_id", "root_pub_id"), F.lit(salts)))
    local = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("currency", "_salt").orderBy(*order)))
    candidates = local.where(F.col("_r") <= k)
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("currency").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "currency", F.col("rank").cast("int").alias("rank"), "root_pro_id", "root_pub_id",
        "gross")


def collector_spend(spark: SparkSession, folder: str) -> DataFrame:
    """What each collector paid per currency, and how many publications they bought."""
    ledger = fee_ledger(spark, folder)
    return ledger.groupBy("collector", "currency").agg(
        F.count(F.lit(1)).alias("n_collects"),
        F.sum("amount").alias("spent"),
        F.count_distinct("root_pro_id", "root_pub_id").alias("n_publications"))


def daily_collects_by_fee_type(spark: SparkSession, folder: str) -> DataFrame:
    """Daily paid collects per fee scheme, with distinct collectors and mirrors."""
    ledger = fee_ledger(spark, folder)
    return ledger.groupBy(_day(), "fee_type").agg(
        F.count(F.lit(1)).alias("n_collects"),
        F.count_distinct("collector").alias("n_collectors"),
        F.count(F.when(F.col("recipient_type") == 1, 1)).alias("n_mirror"))


def mirror_share_by_root(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each root publication's collects that came through mirrors."""
    ledger = fee_ledger(spark, folder)
    out = ledger.groupBy("root_pro_id", "root_pub_id").agg(
        F.count(F.lit(1)).alias("n_collects"),
        F.count(F.when(F.col("recipient_type") == 1, 1)).alias("n_mirror"),
        F.count_distinct("mirr_addr").alias("n_referrers"))
    return out.select("root_pro_id", "root_pub_id", "n_collects", "n_mirror",
                      (F.col("n_mirror") / F.col("n_collects")).alias("mirror_share"),
                      "n_referrers")


def currency_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales volume per currency with the three-way split and the largest sale."""
    ledger = fee_ledger(spark, folder)
    return ledger.groupBy(_day(), "currency").agg(
        F.count(F.lit(1)).alias("n_collects"),
        F.sum("amount").alias("volume"),
        F.sum("plt_amount").alias("platform_total"),
        F.sum("mirr_amount").alias("referral_total"),
        F.sum("origin_amount").alias("author_total"),
        F.max("amount").alias("max_amount"))


def author_cumulative_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Per author, currency and day: the day's author share and the running total.

    The running sum is a window over the daily totals (one row per author, currency
    and day), so even the busiest author's partition holds one row per active day.
    """
    daily = fee_ledger(spark, folder).groupBy("origin_addr", "currency", _day()).agg(
        F.sum("origin_amount").alias("day_total"))
    w = (Window.partitionBy("origin_addr", "currency").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_total", F.sum("day_total").over(w))


def negative_author_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose platform and referral shares exceed the price."""
    return fee_ledger(spark, folder).where(F.col("origin_amount") < 0).select(
        "pro_id", "hash", "log_idx", "amount", "pform_rate", "referralFee", "recipient_type",
        "origin_amount")


def mirror_without_referral(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror collects paid a referral share although no referral address was given."""
    return (fee_ledger(spark, folder)
            .where((F.col("recipient_type") == 1) & F.col("mirr_addr").isNull())
            .select("pro_id", "hash", "log_idx", "currency", "mirr_amount"))


def approx_distinct_collectors(spark: SparkSession, folder: str,
                               relative_error: float = 0.01, exact_below: int = 1000
                               ) -> DataFrame:
    """Estimated distinct collectors per root publication.

    A HyperLogLog++ sketch (fixed size per group, merged map-side) gives the estimate,
    so the hot publication and the whole history cost the same memory per group.
    Publications whose estimate is below ``exact_below`` are small by definition; for
    them the count is replaced by an exact distinct count over their rows only, since a
    sketch can be off by one even for tiny groups.
    """
    ledger = fee_ledger(spark, folder)
    keys = ["root_pro_id", "root_pub_id"]
    est = ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_collects"),
        F.approx_count_distinct("collector", relative_error).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*keys)
    exact = (ledger.join(small, keys, "left_semi").where(F.col("collector").isNotNull())
             .select(*keys, "collector").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact")))
    out = est.join(exact, keys, "left")
    value = F.when(F.col("_est") < exact_below, F.coalesce(F.col("_exact"), F.lit(0)))\
        .otherwise(F.col("_est"))
    return out.select(*keys, "n_collects", value.cast("double").alias("n_collectors_est"))


def approx_amount_quantiles(spark: SparkSession, folder: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid prices per currency.

    ``percentile_approx`` keeps a bounded quantile sketch per group; the returned values
    are amounts of the group whose rank error is at most about n / accuracy.
    """
    ledger = fee_ledger(spark, folder)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = ledger.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


# The same reports in plain SQL over a relation ``ledger`` with the 24 ledger columns,
# used to check the Spark aggregations.
AUTHOR_EARNINGS_SQL = """
SELECT origin_addr, currency, count(*) AS n_collects, sum(amount) AS gross,
       sum(origin_amount) AS author_total
FROM ledger GROUP BY origin_addr, currency
"""
PLATFORM_REVENUE_DAILY_SQL = """
SELECT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, pform_addr, currency,
       count(*) AS n_collects, sum(plt_amount) AS platform_total, avg(pform_rate) AS mean_rate
FROM ledger GROUP BY ALL
"""
REFERRAL_EARNINGS_SQL = """
SELECT mirr_addr, currency, count(*) AS n_collects, sum(mirr_amount) AS referral_total
FROM ledger WHERE recipient_type = 1 GROUP BY mirr_addr, currency
"""
PUBLICATION_REVENUE_SQL = """
SELECT root_pro_id, root_pub_id, currency, count(*) AS n_collects,
       count(*) FILTER (WHERE recipient_type = 1) AS n_mirror, sum(amount) AS gross,
       sum(plt_amount) AS platform_total, sum(mirr_amount) AS referral_total,
       sum(origin_amount) AS author_total
FROM ledger GROUP BY root_pro_id, root_pub_id, currency
"""
COLLECTOR_SPEND_SQL = """
SELECT collector, currency, count(*) AS n_collects, sum(amount) AS spent,
       count(DISTINCT (root_pro_id, root_pub_id)) AS n_publications
FROM ledger GROUP BY collector, currency
"""
DAILY_COLLECTS_BY_FEE_TYPE_SQL = """
SELECT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, fee_type,
       count(*) AS n_collects, count(DISTINCT collector) AS n_collectors,
       count(*) FILTER (WHERE recipient_type = 1) AS n_mirror
FROM ledger GROUP BY ALL
"""
MIRROR_SHARE_BY_ROOT_SQL = """
SELECT root_pro_id, root_pub_id, count(*) AS n_collects,
       count(*) FILTER (WHERE recipient_type = 1) AS n_mirror,
       (count(*) FILTER (WHERE recipient_type = 1)) / count(*) AS mirror_share,
       count(DISTINCT mirr_addr) AS n_referrers
FROM ledger GROUP BY root_pro_id, root_pub_id
"""
CURRENCY_VOLUME_DAILY_SQL = """
SELECT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, currency,
       count(*) AS n_collects, sum(amount) AS volume, sum(plt_amount) AS platform_total,
       sum(mirr_amount) AS referral_total, sum(origin_amount) AS author_total,
       max(amount) AS max_amount
FROM ledger GROUP BY ALL
"""
NEGATIVE_AUTHOR_SHARES_SQL = """
SELECT pro_id, hash, log_idx, amount, pform_rate, "referralFee", recipient_type, origin_amount
FROM ledger WHERE origin_amount < 0
"""
MIRROR_WITHOUT_REFERRAL_SQL = """
SELECT pro_id, hash, log_idx, currency, mirr_amount
FROM ledger WHERE recipient_type = 1 AND mirr_addr IS NULL
"""
REPORT_SQL = {
    "author_earnings": AUTHOR_EARNINGS_SQL,
    "platform_revenue_daily": PLATFORM_REVENUE_DAILY_SQL,
    "referral_earnings": REFERRAL_EARNINGS_SQL,
    "publication_revenue": PUBLICATION_REVENUE_SQL,
    "collector_spend": COLLECTOR_SPEND_SQL,
    "daily_collects_by_fee_type": DAILY_COLLECTS_BY_FEE_TYPE_SQL,
    "mirror_share_by_root": MIRROR_SHARE_BY_ROOT_SQL,
    "currency_volume_daily": CURRENCY_VOLUME_DAILY_SQL,
    "negative_author_shares": NEGATIVE_AUTHOR_SHARES_SQL,
    "mirror_without_referral": MIRROR_WITHOUT_REFERRAL_SQL,
}


def collector_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector, UTC day and currency: paid collects, distinct root publications,
    mirror collects and spend, to spot bulk collecting."""
    ledger = fee_ledger(spark, folder)
    return ledger.groupBy("collector", _day(), "currency").agg(
        F.count(F.lit(1)).alias("n_collects"),
        F.count_distinct("root_pro_id", "root_pub_id").alias("n_publications"),
        F.count(F.when(F.col("recipient_type") == 1, 1)).alias("n_mirror"),
        F.sum("amount").alias("spent"))


COLLECTOR_DAILY_ACTIVITY_SQL = """
SELECT collector, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, currency,
       count(*) AS n_collects, count(DISTINCT (root_pro_id, root_pub_id)) AS n_publications,
       count(*) FILTER (WHERE recipient_type = 1) AS n_mirror, sum(amount) AS spent
FROM ledger GROUP BY ALL
"""
REPORT_SQL["collector_daily_activity"] = COLLECTOR_DAILY_ACTIVITY_SQL
