"""Topic records to observations and back.

A record's payload is UTF-8 JSON holding one observation object or an array of
them. Decoding is done by Spark's JSON reader against a fixed schema (nothing
is inferred). Scalars are read as text first and validated afterwards, so a
quoted time or a quoted coordinate is accepted and an unusable field becomes a
reject reason instead of a silent null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsroll.functions.windows import in_time_range
from obsroll.functions.readings import parse_reading
from obsroll.schema import (
    NUMERIC_TYPE,
    OBSERVATION_FIELDS,
    RAW_PAYLOAD_SCHEMA,
)

RECORD_KEY = ["kafka_partition", "kafka_offset"]

# Only what the JSON standard allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A number under "value", up to what ends it. A quote inside a JSON string has a backslash before it.
VALUE_NUMBER = r'(?<!\\)("value"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record (partition, offset); exported copies count once."""
    return messages.dropDuplicates(RECORD_KEY)


def _payload_text(payload: Column, is_binary: bool) -> Column:
    return payload.cast("string") if is_binary else payload


def _integer_ms(text: Column) -> Column:
    """Integer text (or a JSON integer) as a 64-bit number, else null."""
    return text.try_cast("long")


def _valid_ms(text: Column) -> Column:
    """An event time Spark can window: integer and |on| within the timestamp range."""
    ms = _integer_ms(text)
    return F.when(in_time_range(ms), ms)


def _sealed(text: Column, lead: Column) -> Column:
    """A payload as the first item of a JSON list whose second item holds the payload's hash.

    Spark's reader stops after the first JSON value and ignores what follows.
    In this list, any text after the payload's own value changes the number of
    items or hides the hash. Numbers under ``value`` are quoted, to keep their
    digits as sent.
    """
    kept = F.regexp_replace(text, VALUE_NUMBER, '$1"$2"')
    items = F.when(lead == F.lit("{"), F.concat(F.lit("["), kept, F.lit("]"))).otherwise(kept)
    return F.concat(F.lit("["), items, F.lit(',[{"cid":"'), F.xxhash64(text).cast("string"), F.lit('"}]]'))


def _unsealed(read: Column, text: Column, lead: Column) -> Column:
    """The observations in a list made by :func:`_sealed`; null if the payload was not one JSON object or array."""
    first, seal = F.get(read, F.lit(0)), F.get(F.get(read, F.lit(1)), F.lit(0))["cid"]
    whole = (F.size(read) == 2) & (seal == F.xxhash64(text).cast("string")) & ((lead == F.lit("[")) | (F.size(first) == 1))
    return F.when(whole, first)


def parse_records(records: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parse each record's payload, keeping every input column.

    Adds ``payload_text`` (the payload as UTF-8 text), ``obs`` (the array of
    raw observation structs, null when the payload is not usable JSON),
    ``is_array``, ``n_obs`` and ``event_time_ms``: the smallest valid ``on`` in
    the record, which every observation of the record inherits as its event
    time (including observations that are dropped later).
    """
    is_binary = dict(records.dtypes)[payload_col] == "binary"
    text = _payload_text(F.col(payload_col), is_binary)
    parsed = records.withColumn("payload_text", text).withColumn(
        "_lead", F.regexp_extract(F.col("payload_text"), r"^\s*(.)", 1)
    )
    utf8_ok = F.is_valid_utf8(F.col("payload_text"))
    read = F.from_json(_sealed(F.col("payload_text"), F.col("_lead")), T.ArrayType(RAW_PAYLOAD_SCHEMA), STRICT_JSON)
    # The always-true test on spark_partition_id() makes the parse
    # nondeterministic in Catalyst's eyes, so filters written after it (and
    # the one Spark infers for explode) are not pushed below it. Without this,
    # from_json would be copied into every pushed-down predicate and each
    # payload parsed several times.
    parse_once = F.spark_partition_id() >= F.lit(0)
    parsed = parsed.withColumn("_read", F.when(parse_once & utf8_ok & F.col("_lead").isin("{", "["), read))
    parsed = parsed.withColumn("_arr", _unsealed(F.col("_read"), F.col("payload_text"), F.col("_lead")))
    usable = F.col("_arr").isNotNull() & ~F.exists(F.col("_arr"), lambda o: o.isNull())
    parsed = parsed.withColumn("obs", F.when(usable, F.col("_arr")))
    return (
        parsed.withColumn("is_array", F.when(F.col("obs").isNotNull(), F.col("_lead") == F.lit("[")))
        .withColumn("n_obs", F.size(F.col("obs")))
        .withColumn("n_obs", F.when(F.col("obs").isNotNull(), F.col("n_obs")))
        .withColumn("event_time_ms", F.array_min(F.transform(F.col("obs"), lambda o: _valid_ms(o["on"]))))
        .drop("_lead", "_read", "_arr")
    )


def typed_observation(o: Column) -> list[Column]:
    """Columns of one typed observation from a raw (all-text) struct."""
    return [
        o["aid"].alias("aid"),
        o["cid"].alias("cid"),
        _integer_ms(o["on"]).alias("on"),
        _integer_ms(o["systemOn"]).alias("systemOn"),
        o["value"].alias("value"),
        F.transform(o["loc"], lambda x: x.try_cast("double")).alias("loc"),
        o["attributes"].alias("attributes"),
        o["dataType"].alias("dataType"),
    ]


def reject_reason(o: Column) -> Column:
    """Why an observation cannot be used, first match wins; null when it can."""
    on_int = _integer_ms(o["on"])
    return (
        F.when(o["on"].isNull(), F.lit("missing_on"))
        .when(on_int.isNull() | ~in_time_range(on_int), F.lit("bad_on"))
        .when(o["cid"].isNull(), F.lit("missing_cid"))
        .when((o["dataType"] == F.lit(NUMERIC_TYPE)) & parse_reading(o["value"]).isNull(), F.lit("bad_number"))
    )


def flatten(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per observation of each decodable record.

    ``obs_index`` is the observation's 0-based place in its record. Adds the
    typed observation fields, ``reason`` (null for usable observations) and
    the record's ``event_time_ms``.
    """
    keep = keep if keep is not None else RECORD_KEY
    exploded = parsed.select(*keep, "event_time_ms", F.posexplode(F.col("obs")).alias("obs_index", "o"))
    return exploded.select(
        *keep,
        F.col("obs_index").cast("int").alias("obs_index"),
        *typed_observation(F.col("o")),
        reject_reason(F.col("o")).alias("reason"),
        "event_time_ms",
    )


def decode(messages: DataFrame) -> DataFrame:
    """Topic records to typed observations with their record position.

    Exported copies of a record count once. Records that are not usable JSON
    yield nothing here (see :func:`rejects`); ``[]`` yields nothing.
    """
    parsed = parse_records(distinct_records(messages))
    return flatten(parsed)


def record_rejects(parsed: DataFrame) -> DataFrame:
    """Records whose payload is not usable JSON, one row each with reason bad_json."""
    return parsed.where(F.col("obs").isNull()).select(
        *RECORD_KEY,
        F.lit(None).cast("int").alias("obs_index"),
        F.lit("bad_json").alias("reason"),
        F.col("payload_text"),
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Every unusable record (bad_json) or observation, with its reason and
    the payload as text (invalid UTF-8 replaced).

    One outer explode serves both kinds: an unusable record yields a single
    row without an observation, an empty array a row that is dropped.
    """
    rows = parsed.select(
        *RECORD_KEY,
        "payload_text",
        F.col("obs").isNull().alias("_bad_json"),
        F.posexplode_outer(F.col("obs")).alias("obs_index", "o"),
    )
    reason = F.when(F.col("_bad_json"), F.lit("bad_json")).when(
        F.col("obs_index").isNotNull(), reject_reason(F.col("o"))
    )
    out = rows.select(
        *RECORD_KEY,
        F.when(~F.col("_bad_json"), F.col("obs_index")).cast("int").alias("obs_index"),
        reason.alias("reason"),
        "payload_text",
    ).where(F.col("reason").isNotNull())
    return out.select(*RECORD_KEY, "obs_index", "reason", F.make_valid_utf8("payload_text").alias("payload"))


def encode(observations: DataFrame, key_col: str = "cid") -> DataFrame:
    """Observations as topic messages: key = series id, value = one JSON object.

    Fields are written in the observation's field order; null fields are left
    out, empty lists and maps are kept, and text is written as UTF-8.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in OBSERVATION_FIELDS]))
    return observations.select(F.col(key_col).alias("msg_key"), payload.alias("payload"))
