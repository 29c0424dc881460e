"""New data in a folder reaches every job, also in a session that has seen the folder."""

import os

from pyspark.sql import functions as F

from feeledger.functions.numbers import integer_or_null, utc_date
from feeledger.operators.envelopes import envelope_checks, parse_envelope
from feeledger.plans.ledger import fee_ledger

SIDE_TABLES = ("publication_snapshot", "currency_snapshot", "treasury_snapshot", "treasury_fee_snapshot", "ledger_target")


def test_envelopes_are_single_objects_with_a_text_type(spark):
    # Deliberately broken envelopes, made up for this test.
    values = {'{"type":"a","data":{}}': True, '{"type":"a","data":{}} garbage': False, '{"type":5,"data":{}}': False,
              '{"type":"5","data":{}}': True, '{"type":"a","data":{}},{"type":"a","data":{}}': False, '{"type":true,"data":{}}': False}
    df = spark.createDataFrame([(v,) for v in values], "value string").withColumn("env", parse_envelope(F.col("value")))
    found = df.select("value", envelope_checks(F.col("env"), F.col("value"))[0].alias("ok")).collect()
    assert {r.value: r.ok for r in found} == values


def test_ids_end_where_their_text_ends(spark):
    df = spark.createDataFrame([("7",), ("7\n",)], "t string").select(integer_or_null(F.col("t")).alias("i"))
    assert [r.i for r in df.collect()] == [7, None]


def test_days_do_not_follow_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = spark.range(1).select(utc_date(F.lit(1669856400)).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == "2022-12-01"
