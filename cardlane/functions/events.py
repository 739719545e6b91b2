"""The transaction event schema and the column functions that read and enrich it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlane import settings

METADATA_TYPE = T.MapType(T.StringType(), T.StringType())

# The 11 event fields, in wire order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_category_code", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("card_last_four", T.StringType()),
        T.StructField("is_international", T.BooleanType()),
        T.StructField("metadata", METADATA_TYPE),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# The same with the metadata as it was sent: numbers, flags and nested objects keep their type.
VARIANT_EVENT_SCHEMA = T.StructType([T.StructField("metadata", T.VariantType()) if f.name == "metadata" else f for f in EVENT_SCHEMA.fields])

# The newer event version adds two optional fields.
EVENT_SCHEMA_V2 = T.StructType(
    EVENT_SCHEMA.fields
    + [T.StructField("schema_version", T.IntegerType()), T.StructField("wallet_type", T.StringType())]
)

# Landing-file records carry the token instead of the raw id; the amount and the metadata are
# read as text first because the file feed may quote them.
LANDING_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id_token", T.StringType()),
        T.StructField("amount_cents", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_category_code", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("card_last_four", T.StringType()),
        T.StructField("is_international", T.BooleanType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# ISO-8601: date, 'T' or one space, time, optional fraction, optional Z or +-hh:mm.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"
_INTEGER_TEXT_PATTERN = r"^-?\d{1,19}$"


#: Spark's JSON reader otherwise takes text in single quotes, too.
STRICT_JSON = {"allowSingleQuotes": "false"}


def is_one_value(text: Column) -> Column:
    """True when the text is a single JSON value with nothing after it.

    Spark's reader stops at the end of the first value. So the text is read inside an array and
    inside an object; whatever follows the value breaks one of them or adds to it.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(in_array & in_object, F.lit(False))


def parse_event(text: Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """Parse JSON text into the event struct.

    Names match exactly; absent, null or mistyped fields are null; text fields take any JSON
    value as its JSON text. Null, empty, malformed or non-object text gives a struct whose
    fields are all null (or a null struct).
    """
    return F.from_json(text, schema, STRICT_JSON)


def evaluate_once(expensive: Column) -> Column:
    """Pin an expensive expression (a JSON parse) to the projection that computes it.

    The optimizer copies a projected expression into any filter it pushes below that
    projection, so a filter on parsed fields would parse every payload again (and before any
    repartition that spreads the work). A nondeterministic guard that is always true keeps
    filters above the projection, so each payload is parsed once.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), expensive)


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object.

    ``from_json`` keeps the fields parsed before a break inside a nested object (its partial
    results), so a payload cut off inside ``metadata`` would still show its id; this check
    reads the whole document and fails on any truncation, and on anything after the object.
    """
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & is_one_value(text)


def utf8_text(binary: Column) -> Column:
    """Binary payload read as UTF-8 text."""
    return binary.cast("string")


def event_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without an offset is UTC; anything else is null."""
    zoned = F.when(text.rlike(_ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(zoned))


def integer_text(text: Column) -> Column:
    """Text holding a whole number (optionally negative) as bigint; anything else is null."""
    return F.when(text.rlike(_INTEGER_TEXT_PATTERN), text.try_cast("bigint"))


def amount_dollars(cents: Column) -> Column:
    """Cents to dollars, exactly, as decimal(18,2)."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(18,2)")


def normalize_currency(col: Column) -> Column:
    """Trim U+0020 spaces (tabs stay) and upper-case."""
    return F.upper(F.trim(col))


def literal_map(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def mcc_category(code: Column, categories: dict[str, str] | None = None) -> Column:
    """Exact-match category of a merchant category code; unknown or null gives OTHER."""
    m = literal_map(categories or settings.MCC_CATEGORIES)
    return F.coalesce(F.when(code.isNotNull(), F.try_element_at(m, code)), F.lit(settings.DEFAULT_CATEGORY))


def high_value(cents: Column, threshold: int = settings.HIGH_VALUE_CENTS) -> Column:
    """Amount at or above the high-value threshold; null stays null."""
    return cents >= F.lit(threshold)


def metadata_json(metadata: Column) -> Column:
    """Metadata map as JSON object text; null stays null."""
    return F.to_json(metadata)


def metadata_from_text(text: Column) -> Column:
    """Text holding a JSON object to a map of text; anything else is null."""
    return F.from_json(text, METADATA_TYPE)


def metadata_variant(text: Column) -> Column:
    """Metadata JSON text as a semi-structured VARIANT value; text that is not JSON gives null."""
    return F.try_parse_json(text)
