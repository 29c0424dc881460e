"""Fixed values of the fee ledger: event types, paid collect modules, payload layouts,
ledger columns and reject reasons."""

# The five event types the ledger reads, as they appear (lower-cased) in the envelope.
COLLECT = "polygon_lens_collect"
PUBLICATION = "polygon_lens_publication"
CURRENCY = "polygon_lens_currency"
TREASURY = "polygon_lens_treasury"
TREASURY_FEE = "polygon_lens_treasury_fee"
KNOWN_TYPES = (COLLECT, PUBLICATION, CURRENCY, TREASURY, TREASURY_FEE)

# The four paid collect modules and the fee scheme each one selects
# (1 plain, 2 limited count, 3 limited time, 4 both). Compared exactly, case included.
FEE_MODULES = {
    "0x1292e6df9a4697daafddbd61d5a7545a634af33d": 1,
    "0xef13efa565fb29cd55ecf3de2beb6c69bd988212": 2,
    "0xbf4e6c28d7f37c867ce62cf6ccb9efa4c7676f7f": 3,
    "0x7b94f57652cc1e5631532904a4a038435694636b": 4,
}

# Word layout of the fee-terms payload per fee scheme: the words in payload order.
# Only amount, currency, recipient and referralFee are read; the others are ignored,
# so collect limits and end times are not enforced.
FEE_LAYOUTS = {
    1: ("amount", "currency", "recipient", "referralFee", "followerOnly"),
    2: ("collectLimit", "amount", "currency", "recipient", "referralFee", "followerOnly"),
    3: ("amount", "currency", "recipient", "referralFee", "followerOnly", "endTimestamp"),
    4: ("collectLimit", "amount", "currency", "recipient", "referralFee", "followerOnly",
        "endTimestamp"),
}
WORD_HEX_DIGITS = 64

# The 24 ledger columns in sink order, with their Spark SQL types.
LEDGER_COLUMNS = (
    ("collector", "string"),
    ("pub_type", "string"),
    ("pro_id", "int"),
    ("pub_id", "int"),
    ("root_pro_id", "int"),
    ("root_pub_id", "int"),
    ("fee_type", "int"),
    ("recipient_type", "int"),
    ("blk_num", "bigint"),
    ("hash", "string"),
    ("log_idx", "int"),
    ("idx", "int"),
    ("mirr_addr", "string"),
    ("timestamp", "bigint"),
    ("amount", "double"),
    ("currency", "string"),
    ("referralFee", "bigint"),
    ("origin_addr", "string"),
    ("decimals", "int"),
    ("pform_addr", "string"),
    ("pform_rate", "bigint"),
    ("plt_amount", "double"),
    ("mirr_amount", "double"),
    ("origin_amount", "double"),
)
LEDGER_NAMES = tuple(name for name, _ in LEDGER_COLUMNS)
LEDGER_DDL = ", ".join(f"{name} {kind}" for name, kind in LEDGER_COLUMNS)
LEDGER_KEY = ("pro_id", "hash", "log_idx")

# Reject reasons, in the order they are checked; the first that applies is recorded.
BAD_ENVELOPE = "bad_envelope"
UNKNOWN_TYPE = "unknown_type"
BAD_FIELD = "bad_field"
BAD_PAYLOAD = "bad_payload"
NO_CURRENCY = "no_currency"
NO_TREASURY_LOG = "no_treasury_log"
NO_FEE = "no_fee"
BAD_AMOUNT = "bad_amount"
REJECT_REASONS = (BAD_ENVELOPE, UNKNOWN_TYPE, BAD_FIELD, BAD_PAYLOAD, NO_CURRENCY,
                  NO_TREASURY_LOG, NO_FEE, BAD_AMOUNT)
REJECTS_DDL = ("reject_reason string, record string, source string, "
               "topic_partition int, topic_offset bigint")

# Names of the input tables.
TOPIC_TABLE = "feed_messages"
PUBLICATION_SNAPSHOT = "publication_snapshot"
CURRENCY_SNAPSHOT = "currency_snapshot"
TREASURY_SNAPSHOT = "treasury_snapshot"
TREASURY_FEE_SNAPSHOT = "treasury_fee_snapshot"
LEDGER_TARGET = "ledger_target"

# Seconds a collect identity stays blocked after it was admitted by the expiring dedup.
DEDUP_RETENTION_SECONDS = 7 * 24 * 3600

# Sink write batching: rows per batch, flush interval and retries per batch.
SINK_BATCH_ROWS = 5000
SINK_FLUSH_SECONDS = 20
SINK_RETRIES = 5

# Steps of a replayed topic that one micro-batch takes. Each step has SINK_BATCH_ROWS rows.
REPLAY_STEPS = 100
