"""Influence of authors: who is re-posted by people who are themselves re-posted.

A sale made through a mirror is a recommendation of the author by the re-poster. Influence
flows along recommendations: everyone passes on 85 % of their own, in proportion to the
recommendations they gave, and the rest is shared out equally, as is what comes from people
who recommend no one.

What is shared out equally is the same amount for every address, so it only scales the
result. The influence is therefore found by sending one unit from every address along the
recommendations, adding up what arrives after one step, two steps and so on, and dividing
by the sum over all addresses in the end. What arrives fades quickly where chains of
re-posters are short, and by at least 15 % a step anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.plans.ledger import fee_ledger
from feeledger.session import new_run_dir

PASSED_ON = 0.85
TOLERANCE = 1e-5  # share of each value that may be missing
_STEPS = 4  # steps between two written tables


def recommendations(ledger: DataFrame) -> DataFrame:
    """(giver, author, n): how many sales each re-poster brought each other author."""
    return (ledger.where(F.col("recipient_type") == 1)
            .select(F.lower("mirr_addr").alias("giver"), F.lower("origin_addr").alias("author"))
            .where(F.col("giver") != F.col("author"))
            .groupBy("giver", "author").agg(F.count(F.lit(1)).alias("n")))


def _step(state: DataFrame, shares: DataFrame) -> DataFrame:
    """Send what arrived last (``moving``) one recommendation further."""
    arriving = (state.where(F.col("moving") > 0).join(shares, state["address"] == shares["giver"])
                .select(F.col("author").alias("address"), F.lit(0.0).alias("before"), F.lit(0.0).alias("total"),
                        (F.col("moving") * F.col("share")).alias("moving")))
    staying = state.select("address", F.col("moving").alias("before"), "total", F.lit(0.0).alias("moving"))
    return (staying.unionByName(arriving).groupBy("address")
            .agg(F.sum("before").alias("before"), F.sum("total").alias("total"), F.sum("moving").alias("moving"))
            .withColumn("total", F.col("total") + F.col("moving")))


def _is_settled(state: DataFrame) -> bool:
    """Whether all that is still to come is below TOLERANCE of every address's total.

    No later step multiplies what arrives anywhere by more than ``growth``, the largest factor
    of the last one; and all later steps together carry at most ``PASSED_ON / (1 - PASSED_ON)``
    times what is moving now. Either bound will do.
    """
    found = state.agg(F.sum("moving").alias("moving"), F.min("total").alias("least"),
                      F.max(F.when(F.col("moving") > 0, F.col("moving") / F.col("before"))).alias("growth"),
                      F.max(F.col("moving") / F.col("total")).alias("part")).first()
    if not found["moving"]:
        return True
    if found["moving"] * PASSED_ON / (1 - PASSED_ON) <= TOLERANCE * found["least"]:
        return True
    growth = found["growth"]
    return growth < 1 and found["part"] * growth / (1 - growth) <= TOLERANCE


def influence(given: DataFrame) -> DataFrame:
    """Influence of every address in a (giver, author, n) table; all values add up to 1.

    An empty table gives no rows. Multiplying every ``n`` by the same number changes nothing.
    """
    spark, run = given.sparkSession, new_run_dir(given.sparkSession, "influence")
    given.write.parquet(f"{run}/given")
    given = spark.read.parquet(f"{run}/given")
    roles = given.select(F.explode(F.array(
        F.struct(F.col("author").alias("address"), F.col("n").alias("n_received"), F.lit(0).cast("bigint").alias("n_given")),
        F.struct(F.col("giver").alias("address"), F.lit(0).cast("bigint").alias("n_received"), F.col("n").alias("n_given")),
    )).alias("role")).select("role.*")
    roles.groupBy("address").agg(F.sum("n_received").alias("n_received"), F.sum("n_given").alias("n_given")
                                 ).write.parquet(f"{run}/addresses")
    addresses = spark.read.parquet(f"{run}/addresses")
    (given.join(addresses.select(F.col("address").alias("giver"), "n_given"), "giver")
     .select("giver", "author", (PASSED_ON * F.col("n") / F.col("n_given")).alias("share"))
     .write.parquet(f"{run}/shares"))
    shares = spark.read.parquet(f"{run}/shares")
    state = addresses.select("address", F.lit(0.0).alias("before"), F.lit(1.0).alias("total"), F.lit(1.0).alias("moving"))
    done, settled = 0, False
    while not settled:
        for _ in range(_STEPS):
            state = _step(state, shares)
        done += _STEPS
        state.write.parquet(f"{run}/after-{done}")
        state = spark.read.parquet(f"{run}/after-{done}")
        settled = _is_settled(state)
    everything = state.agg(F.sum("total").alias("everything"))  # one row
    return (addresses.join(state.select("address", "total"), "address").crossJoin(F.broadcast(everything))
            .select("address", "n_received", "n_given", (F.col("total") / F.col("everything")).alias("influence")))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Influence of every author and re-poster in the ledger."""
    return influence(recommendations(fee_ledger(spark, folder)))
