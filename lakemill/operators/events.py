"""Event payload handling: click messages (JSON bytes) and buffered delivery records (base64
JSON). Everything is stateless per row, so it runs unchanged on batch and streaming frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.categories import item_category, item_category_from_int, item_category_of
from lakemill.operators.timelines import merge_runs

# Variant type names that count as a JSON number, and as a JSON integer.
_NUMBER_TYPES = r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"
_INTEGER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT)$"

# Event time text accepted by the hourly click reports.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _text(field: Column) -> Column:
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def _object_fields(obj: Column) -> Column:
    """Struct of the click fields from a variant that is a JSON object (or null).

    Text fields must be JSON strings, item_id a JSON integer and price a JSON number; a field that
    is missing or of another type is null. user_id takes any scalar as text.
    """
    price, item = _field(obj, "price"), _field(obj, "item_id")
    return F.struct(
        _text(_field(obj, "timestamp")).alias("timestamp"),
        F.try_variant_get(obj, "$.user_id", "string").alias("user_id"),
        _text(_field(obj, "session_id")).alias("session_id"),
        _text(_field(obj, "action")).alias("action"),
        F.when(F.schema_of_variant(item).rlike(_INTEGER_TYPES), F.try_variant_get(item, "$", "int"))
        .alias("item_id"),
        F.when(F.schema_of_variant(price).rlike(_NUMBER_TYPES), F.try_variant_get(price, "$", "double"))
        .alias("price"),
    )


def parse_json_objects(df: DataFrame, text: Column, keep=()) -> DataFrame:
    """``keep`` columns plus ``__o``: the text parsed once into a variant, null unless it is a
    JSON object. Later expressions refer to ``__o`` by name; fields are best unpacked behind a
    generator (see ``parse_click_events``) so filters on them are not pushed below the parse,
    which would repeat it.

    The JSON reader stops after the first value. To accept only whole texts, each is read as the
    first of two array elements, the other being its own hash, which no text can bring along."""
    mark = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = df.select(*keep, F.struct(whole.alias("v"), mark.alias("mark")).alias("__v"))
    first = F.try_variant_get("__v.v", "$[0]", "variant")
    closed = (F.try_variant_get("__v.v", "$[1]", "bigint") == F.col("__v.mark")) & F.try_variant_get("__v.v", "$[2]", "variant").isNull()
    return parsed.select(*keep, F.when(closed & F.schema_of_variant(first).startswith("OBJECT"), first).alias("__o"))


def parse_click_events(messages: DataFrame, column: str = "value", keep=()) -> DataFrame:
    """Message bytes -> flat click columns; ``timestamp`` becomes ``event_time`` (still text) and
    ``session_id`` is dropped. A value that is not a JSON object gives all nulls."""
    objects = parse_json_objects(messages, decode_utf8(F.col(column)), keep)
    fields = objects.select(*keep, F.inline(F.array(_object_fields(F.col("__o")))))
    return fields.select(*keep, F.col("timestamp").alias("event_time"), "user_id", "action", "item_id", "price")


def priced_events(messages: DataFrame) -> DataFrame:
    """Parsed clicks with a price: logins, bad JSON and text prices drop out."""
    return parse_click_events(messages).where(F.col("price").isNotNull())


def with_event_hour(events: DataFrame) -> DataFrame:
    """Keep events whose time text is exactly yyyy-MM-dd HH:mm:ss; add ``event_ts`` and the hour."""
    ts = F.try_to_timestamp(F.col("event_time"), F.lit(EVENT_TIME_FORMAT))
    return (events.where(F.col("event_time").rlike(EVENT_TIME_PATTERN))
            .withColumn("event_ts", ts).where(F.col("event_ts").isNotNull())
            .withColumn("window_start", F.date_trunc("hour", "event_ts")))


def hourly_action_counts(events: DataFrame) -> DataFrame:
    """Events and revenue per action and event hour (late events count in their own hour)."""
    return (with_event_hour(events).where(F.col("action").isNotNull())
            .groupBy("window_start", "action")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("price").alias("revenue")))


def hourly_category_revenue(events: DataFrame) -> DataFrame:
    """Events and revenue per item category and event hour."""
    return (with_event_hour(events).withColumn("category", item_category_from_int(F.col("item_id")))
            .groupBy("window_start", "category")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("price").alias("revenue")))


def daily_distinct_users(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct user ids per UTC event day (HyperLogLog++, relative sd ``rsd``)."""
    return (with_event_hour(events).where(F.col("user_id").isNotNull())
            .groupBy(F.to_date("event_ts").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def user_sessions(messages: DataFrame, gap_seconds: int = 1800, column: str = "value") -> DataFrame:
    """Visits of each user: events that follow each other by at most ``gap_seconds``, with their
    number, the checkouts among them and the prices paid in these.

    Messages with equal bytes are redeliveries and count once. Events without a user or a valid time
    text are left out; late ones count at their own time.

    Messages are read before copies are dropped, so only the fields needed here are shuffled. A hash
    of the bytes tells different messages apart that agree in these fields, user and second included.
    """
    hashed = messages.select(column, F.xxhash64(column).alias("message"))
    events = with_event_hour(parse_click_events(hashed, column, keep=["message"])).where(F.col("user_id").isNotNull())
    paid = F.col("action").eqNullSafe("checkout")
    visits = events.select("user_id", "event_ts", paid.cast("int").alias("paid"), F.when(paid, F.col("price")).alias("price"), "message")
    return merge_runs(visits, ["user_id"], "event_ts", gap_seconds, start="session_start", end="session_end", distinct=True, sums={
        "events": F.lit(1), "checkouts": F.col("paid"), "spent": F.col("price")})


def categorize_items(df: DataFrame, column: str = "item_id", name: str = "category") -> DataFrame:
    """Add the item category of an id column of any type (text, integer, decimal or variant)."""
    from pyspark.sql.types import StringType, VariantType

    dtype = df.schema[column].dataType
    if isinstance(dtype, VariantType):
        return df.withColumn(name, item_category(F.col(column)))
    return df.withColumn(name, item_category_of(F.col(column), isinstance(dtype, StringType)))


def publish_frame(events: DataFrame, key: str | None = "user_id") -> DataFrame:
    """Rows -> topic messages: key = user id text, value = JSON object of the event (nulls kept)."""
    value = F.to_json(F.struct(F.col("event_time").alias("timestamp"), "user_id", "action", "item_id", "price"),
                      {"ignoreNullFields": "false"})
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return events.select(key_col.alias("key"), value.alias("value"))


# ---- delivery records -------------------------------------------------------------------------

def _decoded_records(records: DataFrame) -> DataFrame:
    """Records with ``__v``: base64 -> UTF-8 -> JSON object as a variant, null when any step fails."""
    text = F.try_validate_utf8(F.try_to_binary(F.col("data"), F.lit("base64")).cast("string"))
    return parse_json_objects(records, text, keep=records.columns).withColumnRenamed("__o", "__v")


def enrich_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each record, add the item category and re-encode user_id, item_id, price and
    category as base64 JSON with result ``Ok``. Records that are not base64 of UTF-8 text holding
    one JSON object (without repeated keys) get ``ProcessingFailed`` and keep their data. ``keep`` names further
    input columns to return."""
    v = F.col("__v")
    item = _field(v, "item_id")
    enriched = F.to_json(
        F.struct(_field(v, "user_id").alias("user_id"), item.alias("item_id"),
                 _field(v, "price").alias("price"), item_category(item).alias("category")),
        {"ignoreNullFields": "false"})
    encoded = F.regexp_replace(F.base64(F.encode(enriched, "UTF-8")), r"[\r\n]", "")
    out = F.struct(F.col("recordId"),
                   F.when(v.isNotNull(), F.lit("Ok")).otherwise(F.lit("ProcessingFailed")).alias("result"),
                   F.when(v.isNotNull(), encoded).otherwise(F.col("data")).alias("data"), *keep)
    return _decoded_records(records).select(F.inline(F.array(out)))


def route_failed_records(enriched: DataFrame) -> DataFrame:
    """Records that could not be decoded, with their id and original data."""
    return enriched.where(F.col("result") == "ProcessingFailed").select("recordId", "data")


def delivery_lines(enriched: DataFrame) -> DataFrame:
    """One text line per record: the enriched JSON object for Ok records; for failed records a
    JSON object holding all columns of the record. ``result`` says which."""
    ok_line = F.decode(F.unbase64(F.col("data")), "UTF-8")
    failed_line = F.to_json(F.struct(*[c for c in enriched.columns if c != "result"]))
    return enriched.select(
        F.when(F.col("result") == "Ok", ok_line).otherwise(failed_line).alias("value"), "result")


def parse_delivered_line(lines: DataFrame, column: str = "value") -> DataFrame:
    """Delivered JSON line -> user_id text, item_id and price as their JSON text, category."""
    v = F.col("__o")

    def raw(name: str) -> Column:
        f = _field(v, name)
        return F.when(f.isNotNull() & ~F.is_variant_null(f), F.to_json(f))

    objects = parse_json_objects(lines, F.col(column))
    return objects.select(F.try_variant_get(v, "$.user_id", "string").alias("user_id"),
                          raw("item_id").alias("item_id"),
                          F.try_variant_get(v, "$.category", "string").alias("category"),
                          raw("price").alias("price"))
