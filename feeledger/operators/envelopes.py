"""Parsing, validation, identity and routing of events.

One ``from_json`` per record turns the envelope text into typed columns. Every check is
a built-in expression, and the first failing check becomes the record's reject reason,
so bad records leave the flow without stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feeledger.constants import (
    BAD_ENVELOPE,
    BAD_FIELD,
    BAD_PAYLOAD,
    COLLECT,
    CURRENCY,
    KNOWN_TYPES,
    PUBLICATION,
    TREASURY,
    TREASURY_FEE,
    UNKNOWN_TYPE,
)
from feeledger.functions.numbers import integer_or_null, is_integer
from feeledger.operators.terms import (
    fee_terms_columns,
    fee_type_of,
    is_paid,
    normalized_payload,
    payload_well_formed,
)

# Payload fields read from any event type. All are read as text: a number may arrive as
# a JSON number or as a string, and integers are checked and cast afterwards.
DATA_FIELDS = (
    "collector", "profileId", "pubId", "rootProfileId", "rootPubId", "timestamp",
    "transactionHash", "transactionIndex", "blockNumber", "logIndex", "referral",
    "type", "collectModule", "collectModuleReturnData", "profileIdPointed", "pubIdPointed",
    "currency", "decimals", "newTreasury", "newTreasuryFee",
)
CORRUPT = "_corrupt_record"
ENVELOPE_SCHEMA = StructType([
    StructField("type", StringType()),
    StructField("timestamp", StringType()),
    StructField("data", StructType([StructField(f, StringType()) for f in DATA_FIELDS])),
    StructField(CORRUPT, StringType()),
])
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# Required payload fields per type, with the integer type each must fit (None = text).
REQUIRED = {
    COLLECT: {"profileId": "int", "pubId": "int", "rootProfileId": "int", "rootPubId": "int",
              "timestamp": "bigint", "transactionHash": None, "transactionIndex": "int",
              "blockNumber": "bigint", "logIndex": "int"},
    PUBLICATION: {"profileId": "int", "pubId": "int", "type": None,
                  "collectModuleReturnData": None},
    CURRENCY: {"currency": None, "decimals": "int", "transactionHash": None,
               "logIndex": "int", "timestamp": "bigint"},
    TREASURY: {"blockNumber": "bigint", "transactionIndex": "int", "newTreasury": None,
               "transactionHash": None, "logIndex": "int", "timestamp": "bigint"},
    TREASURY_FEE: {"blockNumber": "bigint", "transactionIndex": "int",
                   "newTreasuryFee": "bigint", "transactionHash": None, "logIndex": "int",
                   "timestamp": "bigint"},
}
# Free publications leave the flow by their module alone; of the others, the key is checked
# first. A free one with a valid key still tells that it exists.
PUBLICATION_KEY = {"profileId": "int", "pubId": "int"}

# Typed event columns shared by all event types; columns not of a type stay null.
EVENT_COLUMNS = (
    "event_type", "profile_id", "pub_id", "root_profile_id", "root_pub_id", "collector",
    "referral", "hash", "log_index", "tx_index", "block_number", "ts", "pub_type",
    "collect_module", "payload", "amount_raw", "currency", "recipient", "referral_fee",
    "fee_type", "pointed_profile_id", "pointed_pub_id", "decimals", "new_treasury",
    "new_treasury_fee", "raw_type",
)
IDENTITY_COLUMNS = ("event_type", "id_profile_id", "id_pub_id", "id_hash", "id_log_index")

# Status of a parsed record: kept, dropped as a free publication, or rejected.
OK, FREE, REJECTED = "ok", "free", "rejected"


def parse_envelope(value: Column) -> Column:
    """The envelope struct; null fields or a set corrupt column mark invalid input."""
    return F.from_json(value, ENVELOPE_SCHEMA, JSON_OPTIONS)


def envelope_checks(env: Column, value: Column) -> tuple[Column, Column]:
    """(valid, ts_ms): a valid envelope is one JSON object, with nothing after it, that has
    a string ``type`` and an object ``data``; its timestamp is absent, null or an integer
    (seconds)."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    # Numbers and other values reach a string field as their text; look closer at those.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.type", "variant"))
    text_type = F.when(env["type"].rlike(r"\A([-0-9\[{]|true\z|false\z)"), kind == "STRING").otherwise(True)
    ts_seconds = integer_or_null(env["timestamp"], "bigint")
    ts_ms = F.try_multiply(ts_seconds, F.lit(1000).cast("bigint"))
    valid = (value.isNotNull() & env.isNotNull() & env[CORRUPT].isNull()
             & alone & text_type
             & env["type"].isNotNull() & env["data"].isNotNull()
             & (env["timestamp"].isNull() | ts_ms.isNotNull()))
    return F.coalesce(valid, F.lit(False)), ts_ms


def _fields_ok(data: Column, required: dict) -> Column:
    checks = [is_integer(data[f], kind) if kind else data[f].isNotNull()
              for f, kind in required.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def parse_events(union: DataFrame) -> DataFrame:
    """Parse, validate and type every record of the merged event table.

    Adds ``status`` (ok, free or rejected), ``reject_reason`` (first failing check among
    bad_envelope, unknown_type, bad_field, bad_payload), ``ts_ms``, ``raw_type`` and the
    typed columns of ``EVENT_COLUMNS`` plus the identity columns. Carried columns are
    kept. The work is a short chain of projections so the plan stays small.
    """
    carried = [F.col(c) for c in union.columns]
    step = union.select(*carried, parse_envelope(F.col("value")).alias("_env"))

    d = F.col("_env.data")
    valid, ts_ms = envelope_checks(F.col("_env"), F.col("value"))
    etype = F.lower(F.col("_env.type"))
    module = d["collectModule"]
    step = step.select(
        *carried, "_env",
        valid.alias("_valid"),
        F.when(valid, ts_ms).alias("ts_ms"),
        F.when(valid, etype).alias("event_type"),
        is_paid(module).alias("_paid"),
        fee_type_of(module).alias("_fee_type"),
        normalized_payload(d["collectModuleReturnData"]).alias("_payload"),
        F.lower(F.coalesce(F.col("_env.type"),
                           F.get_json_object(F.col("value"), "$.type"))).alias("raw_type"))

    t = F.col("event_type")
    is_pub = F.coalesce(t == PUBLICATION, F.lit(False))
    key_ok = _fields_ok(d, PUBLICATION_KEY)
    paid_payload = F.when(is_pub & F.col("_paid"), F.col("_payload"))
    terms = fee_terms_columns(paid_payload, F.col("_fee_type"))
    payload_ok = payload_well_formed(paid_payload, F.col("_fee_type"))
    reason = (F.when(~F.col("_valid"), F.lit(BAD_ENVELOPE))
              .when(~t.isin(*KNOWN_TYPES), F.lit(UNKNOWN_TYPE))
              .when(is_pub & ~F.col("_paid"), F.lit(None))
              .when(is_pub & ~key_ok, F.lit(BAD_FIELD)))
    for etype_name, required in REQUIRED.items():
        reason = reason.when((t == etype_name) & ~_fields_ok(d, required), F.lit(BAD_FIELD))
    reason = reason.when(is_pub & (~payload_ok | terms["referral_fee"].isNull()),
                         F.lit(BAD_PAYLOAD))
    base = [*carried, "_env", "ts_ms", "event_type", "_paid", "_fee_type", "_payload",
            "raw_type", "_key_ok"]
    step = step.select(*carried, "_env", "ts_ms", "event_type", "_paid", "_fee_type",
                       "_payload", "raw_type", key_ok.alias("_key_ok"),
                       reason.alias("reject_reason"))
    status = (F.when(F.col("reject_reason").isNotNull(), F.lit(REJECTED))
              .when(is_pub & ~F.col("_paid"), F.lit(FREE))
              .otherwise(F.lit(OK)))
    step = step.select(*base, "reject_reason", status.alias("status"))

    good = F.col("status") == OK
    is_paid_pub = good & is_pub
    # Free and rejected publications keep their key (when valid) so waiting collects can
    # tell a free or rejected root from a missing one.
    has_key = F.coalesce(good | (is_pub & F.col("_key_ok")), F.lit(False)) & (
        ~is_pub | F.col("_key_ok"))
    kept_pub = has_key & is_pub & (F.col("status") != REJECTED)
    terms = fee_terms_columns(F.col("_payload"), F.col("_fee_type"))
    typed = {
        "profile_id": F.when(has_key & t.isin(COLLECT, PUBLICATION),
                             integer_or_null(d["profileId"])),
        "pub_id": F.when(has_key & t.isin(COLLECT, PUBLICATION), integer_or_null(d["pubId"])),
        "root_profile_id": F.when(good & (t == COLLECT), integer_or_null(d["rootProfileId"])),
        "root_pub_id": F.when(good & (t == COLLECT), integer_or_null(d["rootPubId"])),
        "collector": F.when(good & (t == COLLECT), d["collector"]),
        "referral": F.when(good & (t == COLLECT), d["referral"]),
        "hash": F.when(good & ~is_pub, d["transactionHash"]),
        "log_index": F.when(good & ~is_pub, integer_or_null(d["logIndex"])),
        "tx_index": F.when(good & t.isin(COLLECT, TREASURY, TREASURY_FEE),
                           integer_or_null(d["transactionIndex"])),
        "block_number": F.when(good & t.isin(COLLECT, TREASURY, TREASURY_FEE),
                               integer_or_null(d["blockNumber"], "bigint")),
        "ts": F.when(good & ~is_pub, integer_or_null(d["timestamp"], "bigint")),
        "pub_type": F.when(is_paid_pub, F.lower(d["type"])),
        "collect_module": F.when(kept_pub, module),
        "payload": F.when(kept_pub, F.col("_payload")),
        "amount_raw": F.when(is_paid_pub, terms["amount_raw"]),
        "currency": F.when(is_paid_pub, terms["currency"])
                     .when(good & (t == CURRENCY), F.lower(d["currency"])),
        "recipient": F.when(is_paid_pub, terms["recipient"]),
        "referral_fee": F.when(is_paid_pub, terms["referral_fee"]),
        "fee_type": F.when(is_paid_pub, F.col("_fee_type")),
        "pointed_profile_id": F.when(has_key & is_pub, integer_or_null(d["profileIdPointed"])),
        "pointed_pub_id": F.when(has_key & is_pub, integer_or_null(d["pubIdPointed"])),
        "decimals": F.when(good & (t == CURRENCY), integer_or_null(d["decimals"])),
        "new_treasury": F.when(good & (t == TREASURY), d["newTreasury"]),
        "new_treasury_fee": F.when(good & (t == TREASURY_FEE),
                                   integer_or_null(d["newTreasuryFee"], "bigint")),
    }
    step = step.select(*carried, "ts_ms", "event_type", "raw_type", "reject_reason", "status",
                       *[expr.alias(name) for name, expr in typed.items()])
    pub = F.coalesce(F.col("event_type") == PUBLICATION, F.lit(False))
    return step.select(
        "*",
        F.when(pub, F.col("profile_id")).alias("id_profile_id"),
        F.when(pub, F.col("pub_id")).alias("id_pub_id"),
        F.when(~pub, F.col("hash")).alias("id_hash"),
        F.when(~pub, F.col("log_index")).alias("id_log_index"))


def data_json(value: Column) -> Column:
    """The envelope's data object as JSON text."""
    return F.get_json_object(value, "$.data")
