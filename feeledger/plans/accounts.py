"""Reports about the people and discussions behind the sales.

Each first adds up the ledger per account, publication or week, so that busy ones reach the
later steps as few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.functions.numbers import utc_date
from feeledger.plans.chains import ROOT, publication_root_chains
from feeledger.plans.ledger import fee_ledger

ROLES = {"paid": ("collector", "amount"), "author_earned": ("origin_addr", "origin_amount"),
         "platform_earned": ("pform_addr", "plt_amount"), "referral_earned": ("mirr_addr", "mirr_amount")}


def statements(ledger: DataFrame) -> DataFrame:
    """Monthly account statements per address and currency, with the balance carried forward.

    Addresses are compared in lower case; what has no address is on one account without any.
    """
    def posting(role: str) -> Column:
        address, value = ROLES[role]
        sums = [(F.col(value) if other == role else F.lit(0.0)).alias(other) for other in ROLES]
        return F.struct(F.lower(address).alias("address"), *sums)

    always = F.array(*[posting(r) for r in ROLES if r != "referral_earned"])
    postings = F.when(F.col("recipient_type") == 1, F.concat(always, F.array(posting("referral_earned")))).otherwise(always)
    months = (ledger.select("currency", F.trunc(utc_date(F.col("timestamp")), "month").alias("month"), F.inline(postings))
              .groupBy("address", "currency", "month").agg(*[F.sum(r).alias(r) for r in ROLES]))
    balance = F.col("author_earned") + F.col("platform_earned") + F.col("referral_earned") - F.col("paid")
    upto = Window.partitionBy("address", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("address", "currency", "month", *ROLES, F.sum(balance).over(upto).alias("closing"))


def wallet_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly account statement of every address."""
    return statements(fee_ledger(spark, folder))


def retention(ledger: DataFrame) -> DataFrame:
    """How many collectors of each weekly cohort buy again in later weeks (from Monday, UTC)."""
    weeks = (ledger.where(F.col("collector").isNotNull())
             .select("collector", F.trunc(utc_date(F.col("timestamp")), "week").alias("week")).distinct())
    since = F.min("week").over(Window.partitionBy("collector"))
    active = (weeks.withColumn("cohort_week", since)
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    size = F.max(F.when(F.col("week_no") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("n_active") / F.col("cohort_size"))


def collector_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts of collectors and the share of each that comes back."""
    return retention(fee_ledger(spark, folder))


def thread_sales(ledger: DataFrame, chains: DataFrame) -> DataFrame:
    """Sales of original posts together with everything below them.

    ``chains`` tells each publication's top; sales whose chain has none share a row.
    """
    publications = ledger.groupBy("root_pro_id", "root_pub_id", "currency", "origin_addr").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("sales"))
    tops = chains.where(F.col("status") == ROOT).select(
        F.col("profile_id").alias("root_pro_id"), F.col("pub_id").alias("root_pub_id"), "top_profile_id", "top_pub_id")
    itself = (F.col("root_pro_id").eqNullSafe(F.col("top_profile_id"))
              & F.col("root_pub_id").eqNullSafe(F.col("top_pub_id")))
    return (publications.join(tops, ["root_pro_id", "root_pub_id"], "left")
            .groupBy("top_profile_id", "top_pub_id", "currency").agg(
                F.sum("n").alias("n_collects"), F.count_distinct("root_pro_id", "root_pub_id").alias("n_publications"),
                F.count_distinct("origin_addr").alias("n_authors"), F.sum("sales").alias("gross"),
                F.sum(F.when(itself, 0.0).otherwise(F.col("sales"))).alias("reply_gross")))


def thread_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of whole discussions."""
    return thread_sales(fee_ledger(spark, folder), publication_root_chains(spark, folder))


def referrals(ledger: DataFrame) -> DataFrame:
    """What each referral address sold for each author, and its share of their mirror sales."""
    publications = (ledger.where(F.col("recipient_type") == 1)
                    .groupBy("mirr_addr", "origin_addr", "currency", "root_pro_id", "root_pub_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("sales"), F.sum("mirr_amount").alias("fees")))
    listed = F.transform(F.sort_array(F.collect_list(F.struct("root_pro_id", "root_pub_id"))),
                         lambda p: F.concat_ws("-", p["root_pro_id"].cast("string"), p["root_pub_id"].cast("string")))
    pairs = publications.groupBy("mirr_addr", "origin_addr", "currency").agg(
        F.sum("n").alias("n_collects"), listed.alias("root_publications"), F.sum("sales").alias("mirror_sales"),
        F.sum("fees").alias("referral_total"))
    authors = publications.groupBy("origin_addr", "currency").agg(F.sum("sales").alias("_all"))
    return (pairs.where(F.col("mirr_addr").isNotNull()).join(authors, ["origin_addr", "currency"])
            .select("mirr_addr", "origin_addr", "currency", "n_collects", "root_publications", "mirror_sales",
                    "referral_total", F.when(F.col("_all") != 0, F.col("mirror_sales") / F.col("_all")).alias("author_share")))


def referral_network(spark: SparkSession, folder: str) -> DataFrame:
    """Which authors and publications each referral address brought sales to."""
    return referrals(fee_ledger(spark, folder))


# The same in plain SQL over a relation ``ledger`` with the 24 ledger columns.
WALLET_STATEMENTS_SQL = """
WITH postings AS (
    SELECT lower(collector) AS address, currency, timestamp, amount AS paid, 0.0::DOUBLE AS author_earned,
           0.0::DOUBLE AS platform_earned, 0.0::DOUBLE AS referral_earned FROM ledger
    UNION ALL SELECT lower(origin_addr), currency, timestamp, 0.0, origin_amount, 0.0, 0.0 FROM ledger
    UNION ALL SELECT lower(pform_addr), currency, timestamp, 0.0, 0.0, plt_amount, 0.0 FROM ledger
    UNION ALL SELECT lower(mirr_addr), currency, timestamp, 0.0, 0.0, 0.0, mirr_amount FROM ledger
    WHERE recipient_type = 1),
months AS (
    SELECT address, currency,
           CAST(date_trunc('month', to_timestamp(timestamp) AT TIME ZONE 'UTC') AS DATE) AS month,
           sum(paid) AS paid, sum(author_earned) AS author_earned, sum(platform_earned) AS platform_earned,
           sum(referral_earned) AS referral_earned
    FROM postings GROUP BY ALL)
SELECT *, sum(author_earned + platform_earned + referral_earned - paid)
              OVER (PARTITION BY address, currency ORDER BY month) AS closing
FROM months
"""
COLLECTOR_RETENTION_SQL = """
WITH weeks AS (
    SELECT DISTINCT collector, CAST(date_trunc('week', to_timestamp(timestamp) AT TIME ZONE 'UTC') AS DATE) AS week
    FROM ledger WHERE collector IS NOT NULL),
cohorts AS (SELECT collector, min(week) AS cohort_week FROM weeks GROUP BY collector),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_no, count(*) AS n_active,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM weeks JOIN cohorts USING (collector) JOIN sizes USING (cohort_week) GROUP BY ALL
"""
REFERRAL_NETWORK_SQL = """
WITH mirrors AS (SELECT * FROM ledger WHERE recipient_type = 1),
authors AS (SELECT origin_addr, currency, sum(amount) AS everything FROM mirrors GROUP BY ALL),
places AS (SELECT DISTINCT mirr_addr, origin_addr, currency, root_pro_id, root_pub_id FROM mirrors),
lists AS (
    SELECT mirr_addr, origin_addr, currency,
           list(root_pro_id || '-' || root_pub_id ORDER BY root_pro_id, root_pub_id) AS root_publications
    FROM places GROUP BY ALL)
SELECT mirr_addr, origin_addr, currency, count(*) AS n_collects, any_value(root_publications) AS root_publications,
       sum(amount) AS mirror_sales, sum(mirr_amount) AS referral_total,
       sum(amount) / nullif(any_value(everything), 0) AS author_share
FROM mirrors JOIN lists USING (mirr_addr, origin_addr, currency) JOIN authors USING (origin_addr, currency)
GROUP BY mirr_addr, origin_addr, currency
"""
ACCOUNT_SQL = {"wallet_statements": WALLET_STATEMENTS_SQL, "collector_retention": COLLECTOR_RETENTION_SQL,
               "referral_network": REFERRAL_NETWORK_SQL}
