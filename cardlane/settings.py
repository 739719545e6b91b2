"""Business constants shared by every job.

The values here define results (categories, risk weights, thresholds, table rules), so they
are kept together, in plain text, and passed as defaults to the operators that use them.
"""

from __future__ import annotations

# Merchant category code -> category name, exact match; anything else is OTHER.
MCC_CATEGORIES: dict[str, str] = {
    "5411": "GROCERY",
    "5812": "RESTAURANT",
    "5541": "GAS_STATION",
    "4111": "TRANSPORTATION",
    "5912": "PHARMACY",
    "5732": "ELECTRONICS",
    "7011": "HOTEL",
    "4511": "AIRLINE",
    "5999": "MISC_RETAIL",
    "6011": "ATM_CASH",
}
DEFAULT_CATEGORY = "OTHER"

# Category -> risk score used by the rule scorer; anything else scores DEFAULT_RISK.
CATEGORY_RISK: dict[str, float] = {
    "GROCERY": 0.10,
    "RESTAURANT": 0.15,
    "GAS_STATION": 0.20,
    "PHARMACY": 0.10,
    "HOTEL": 0.25,
    "AIRLINE": 0.30,
    "MISC_RETAIL": 0.40,
    "ATM_CASH": 0.70,
    "GAMBLING": 0.90,
    "CRYPTO": 0.85,
}
DEFAULT_RISK = 0.30

# Amount thresholds in cents.
HIGH_VALUE_CENTS = 100_000       # enrichment flag is_high_value (>=)
HIGH_RISK_AMOUNT_CENTS = 50_000  # scoring feature is_high_risk_amount (>=)

# Night hours (UTC, inclusive): 01:00:00 to 05:59:59.
NIGHT_START_HOUR = 1
NIGHT_END_HOUR = 5

# Rule weights, in the order they are summed and reported; the mcc risk term is always added.
RULE_WEIGHTS: list[tuple[str, float]] = [
    ("high_amount", 0.25),
    ("cross_border", 0.20),
    ("night", 0.10),
    ("new_merchant", 0.15),
    ("rapid_repeat", 0.20),
]
MCC_RISK_WEIGHT = 0.30
RAPID_REPEAT_DAYS = 0.01
NO_PREVIOUS_DAYS = 999.0

# Labels by score.
BLOCK_THRESHOLD = 0.95
REVIEW_THRESHOLD = 0.75
RULE_MODEL_VERSION = "rule_based_v1"

# Velocity window and the count that makes it suspicious.
VELOCITY_WINDOW_SECONDS = 300
HIGH_VELOCITY_COUNT = 5

# Card testing: tries of at most this amount, the longest pause between two of one series, and the
# accounts that make a series an attack.
CARD_TEST_MAX_CENTS = 200
CARD_TEST_GAP_SECONDS = 300
CARD_TEST_MIN_ACCOUNTS = 5

# Population stability index from which a model feature counts as drifted.
DRIFT_LIMIT = 0.2

# Raw table rules: columns that must be present, and maximum lengths in characters.
REQUIRED_COLUMNS = ["event_ts", "amount_cents", "currency", "merchant_id", "merchant_category_code", "event_type"]
MAX_LENGTHS: dict[str, int] = {
    "transaction_id": 36,
    "currency": 3,
    "merchant_id": 50,
    "merchant_category_code": 4,
    "event_type": 30,
    "card_last_four": 4,
}
MASKED_ACCOUNT_ID = "[TOKENIZED]"

# Dead-letter reasons.
PARSE_FAILURE = "PARSE_FAILURE"
CONSTRAINT_VIOLATION = "CONSTRAINT_VIOLATION"
UNPARSEABLE_FILE = "UNPARSEABLE_FILE"

# Event defaults used when republishing events.
EVENT_DEFAULTS: dict[str, object] = {
    "currency": "USD",
    "merchant_category_code": "5411",
    "event_type": "AUTHORIZATION",
    "card_last_four": "0000",
    "is_international": False,
}

# Service targets.
DLQ_RATE_TARGET_PCT = 0.01
P99_LATENCY_TARGET_S = 2.0
DLQ_SPIKE_PER_MINUTE = 10
CONSUMER_LAG_LIMIT = 500
RETENTION_DAYS = 90

# Stream defaults.
MAX_MESSAGES_PER_TRIGGER = 50_000
TRIGGER_INTERVAL = "10 seconds"
DLQ_TOPIC = "transactions-dlq"
EVENTS_TOPIC = "card-transactions"
INGEST_GROUP = "card-ingest"

# Framed binary records: magic byte 0, then a 4-byte big-endian schema id.
AVRO_SCHEMA_ID = 101
AVRO_SCHEMA_IDS = (101, 102)

# Public test key the sample tables were tokenized with. It is not a secret, so it may be evaluated
# natively. Jobs never fall back to it.
PUBLIC_TEST_KEY = "fixture-key-v1"
