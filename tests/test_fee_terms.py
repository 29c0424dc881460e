"""Decoding of the fee-terms payload and the paid-module rule."""

from pyspark.sql import functions as F

from feeledger.operators.terms import (
    fee_terms_columns,
    fee_type_of,
    is_paid,
    normalized_payload,
    payload_well_formed,
)

MODULE_1 = "0x1292e6df9a4697daafddbd61d5a7545a634af33d"
MODULE_4 = "0x7b94f57652cc1e5631532904a4a038435694636b"


def word(value: int) -> str:
    return format(value, "064x")


def addr_word(addr: str) -> str:
    return "0" * 24 + addr[2:]


CURRENCY = "0x0d500b1d8e8ef31e21c99d1db9a6444d3adf1270"
RECIPIENT = "0xa7324ea37c1e954513ce826d147a3b6da4bb9cb3"
SAMPLE = "0x" + word(0x5AF3107A4000) + addr_word(CURRENCY) + addr_word(RECIPIENT) + word(200) \
    + word(0)


def decode(spark, payload, module):
    df = spark.createDataFrame([(payload, module)], "p string, m string")
    norm = normalized_payload(F.col("p"))
    ft = fee_type_of(F.col("m"))
    cols = fee_terms_columns(norm, ft)
    return df.select(payload_well_formed(norm, ft).alias("ok"), ft.alias("fee_type"),
                     *[c.alias(n) for n, c in cols.items()]).first()


def test_sample_publication(spark):
    r = decode(spark, SAMPLE, MODULE_1)
    assert r.ok and r.fee_type == 1
    assert r.amount_raw == "100000000000000"
    assert r.currency == CURRENCY and r.recipient == RECIPIENT
    assert r.referral_fee == 200


def test_upper_case_and_white_space(spark):
    messy = SAMPLE[:10].upper().replace("0X", "0x") + " \n" + SAMPLE[10:].upper() + "\t"
    r = decode(spark, messy, MODULE_1)
    assert r.ok and r.amount_raw == "100000000000000" and r.currency == CURRENCY


def test_layout_with_leading_limit_word(spark):
    payload = ("0x" + word(100) + word(2**70) + addr_word(CURRENCY) + addr_word(RECIPIENT)
               + word(0) + word(1) + word(1700000000))
    r = decode(spark, payload, MODULE_4)
    assert r.ok and r.fee_type == 4 and r.amount_raw == str(2**70) and r.referral_fee == 0


def test_malformed_payloads(spark):
    short = SAMPLE[:-64]
    no_prefix = SAMPLE[2:]
    bad_digit = SAMPLE[:-1] + "g"
    for payload in (short, no_prefix, bad_digit, None):
        assert not decode(spark, payload, MODULE_1).ok


def test_referral_fee_too_wide(spark):
    payload = SAMPLE[:2 + 64 * 3] + word(2**63) + word(0)
    r = decode(spark, payload, MODULE_1)
    assert r.ok and r.referral_fee is None


def test_mixed_case_module_is_free(spark):
    df = spark.createDataFrame([(MODULE_1.upper().replace("0X", "0x"),), (None,), (MODULE_1,)],
                               "m string")
    got = [r[0] for r in df.select(is_paid(F.col("m"))).collect()]
    assert got == [False, False, True]
