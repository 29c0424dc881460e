"""Scaling and the three-way split, compared exactly."""

from feeledger.operators.fees import scale_amount, split_fees

# raw, decimals, rate, referral fee, mirror -> amount, plt, mirr, origin
VECTORS = [
    ("100000000000000", 18, 500, 200, 0, 0.0001, 5e-06, 0.0, 9.5e-05),
    ("100000000000000", 18, 500, 200, 1, 0.0001, 5e-06, 2e-06, 9.300000000000001e-05),
    ("20000000000000000000", 18, 500, 200, 1, 20.0, 1.0, 0.4, 18.6),
    ("1500000", 6, 500, 10000, 1, 1.5, 0.075, 1.5, -0.07499999999999996),
    ("123", 0, 0, 0, 0, 123.0, 0.0, 0.0, 123.0),
]


def test_split_vectors(spark):
    df = spark.createDataFrame(
        VECTORS, "amount_raw string, decimals int, pform_rate bigint, referral_fee bigint, "
                 "recipient_type int, e_amount double, e_plt double, e_mirr double, "
                 "e_origin double")
    out = split_fees(scale_amount(df)).collect()
    for r in out:
        assert (r.amount, r.plt_amount, r.mirr_amount, r.origin_amount) == \
            (r.e_amount, r.e_plt, r.e_mirr, r.e_origin)
