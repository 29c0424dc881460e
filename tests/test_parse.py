"""Envelope parsing and validation on hand-made records (all made up for the test)."""

from feeledger.constants import (
    BAD_ENVELOPE,
    BAD_FIELD,
    BAD_PAYLOAD,
    UNKNOWN_TYPE,
)
from feeledger.operators.envelopes import parse_events

MODULE_1 = "0x1292e6df9a4697daafddbd61d5a7545a634af33d"
PAYLOAD = "0x" + "0" * 60 + "0064" + "0" * 24 + "ab" * 20 + "0" * 24 + "cd" * 20 + \
    "0" * 62 + "c8" + "0" * 64

COLLECT = ('{"type":"polygon_lens_collect","timestamp":"1669811638","data":{'
           '"collector":"0xAa","profileId":"007","pubId":2,"rootProfileId":"7",'
           '"rootPubId":"2","timestamp":"1669811638","transactionHash":"0xH1",'
           '"transactionIndex":3,"blockNumber":"36253074","logIndex":66,"chainId":137}}')


def run(spark, values):
    rows = [("topic", "feed_messages", 0, i, None, v, v, 1, None, 0, i)
            for i, v in enumerate(values)]
    df = spark.createDataFrame(
        rows, "origin string, source string, topic_partition int, topic_offset bigint, "
              "kafka_ts timestamp, value string, record string, arr_src int, "
              "arr_ts timestamp, arr_part int, arr_off bigint")
    return {r.topic_offset: r for r in parse_events(df).collect()}


def test_valid_collect_types_its_fields(spark):
    r = run(spark, [COLLECT])[0]
    assert r.status == "ok" and r.reject_reason is None
    assert (r.profile_id, r.pub_id, r.root_profile_id, r.root_pub_id) == (7, 2, 7, 2)
    assert r.block_number == 36253074 and r.log_index == 66 and r.ts_ms == 1669811638000
    assert r.hash == "0xH1" and r.collector == "0xAa"


def test_bad_envelopes(spark):
    values = [None, "not json", '{"type":"polygon_lens_collect","data":{"a":1}',
              '{"type":"polygon_lens_collect","data":"text"}',
              '{"type":"polygon_lens_collect"}',
              COLLECT.replace('"timestamp":"1669811638","data"', '"timestamp":"1669811638.5","data"'),
              "[1,2]"]
    out = run(spark, values)
    assert all(out[i].reject_reason == BAD_ENVELOPE for i in range(len(values)))


def test_type_case_and_unknown(spark):
    upper = COLLECT.replace("polygon_lens_collect", "POLYGON_LENS_COLLECT")
    other = '{"type":"polygon_lens_follow","data":{"profileId":"1"}}'
    out = run(spark, [upper, other])
    assert out[0].status == "ok" and out[0].event_type == "polygon_lens_collect"
    assert out[1].reject_reason == UNKNOWN_TYPE


def test_bad_fields(spark):
    missing_log = COLLECT.replace('"logIndex":66,', "")
    null_hash = COLLECT.replace('"0xH1"', "null")
    hex_id = COLLECT.replace('"profileId":"007"', '"profileId":"0x1f"')
    too_big = COLLECT.replace('"pubId":2', '"pubId":"99999999999"')
    out = run(spark, [missing_log, null_hash, hex_id, too_big])
    assert [out[i].reject_reason for i in range(4)] == [BAD_FIELD] * 4


def pub(module, payload, pub_type='"Post"'):
    mod = "null" if module is None else f'"{module}"'
    pay = "null" if payload is None else f'"{payload}"'
    return ('{"type":"polygon_lens_publication","data":{"profileId":"9","pubId":"1",'
            f'"type":{pub_type},"collectModule":{mod},"collectModuleReturnData":{pay}}}}}')


def test_publications(spark):
    out = run(spark, [pub(MODULE_1, PAYLOAD), pub(MODULE_1.upper(), PAYLOAD),
                      pub(None, None), pub(MODULE_1, PAYLOAD[:-64]),
                      pub(MODULE_1, PAYLOAD, "null")])
    assert out[0].status == "ok" and out[0].fee_type == 1 and out[0].pub_type == "post"
    assert out[0].amount_raw == "100" and out[0].referral_fee == 200
    assert out[1].status == "free" and out[1].reject_reason is None
    assert out[2].status == "free"
    assert out[3].reject_reason == BAD_PAYLOAD
    assert out[4].reject_reason == BAD_FIELD


def test_currency_lower_cased(spark):
    cur = ('{"type":"polygon_lens_currency","data":{"currency":"0xABcd","decimals":"-1",'
           '"transactionHash":"0xT","logIndex":"0","timestamp":1}}')
    r = run(spark, [cur])[0]
    assert r.status == "ok" and r.currency == "0xabcd" and r.decimals == -1
