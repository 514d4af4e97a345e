"""Decoding ledger message payloads.

A valid payload is a UTF-8 JSON object whose fields are among ``id,
fromAccount, toAccount, amount, timestamp, type``; ``type`` is one of the five
transaction types; ``amount`` is a JSON number or a string holding a plain
decimal; ``timestamp`` is ``yyyy-MM-dd HH:mm:ss`` text read as UTC.  Missing
ids and accounts are null.  Everything here is a column expression, so
decoding stays inside generated code on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import utf8_text, whole_match
from tributary.operators.rows import header_value, with_column_once
from tributary.schemas import LEDGER_PAYLOAD_FIELDS, TRANSACTION_TYPES

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_SHAPE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
PLAIN_DECIMAL = r"-?\d+(?:\.\d+)?"

# Variant type names of JSON numbers.
_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def _is_numeric_kind(kind: Column) -> Column:
    cond = F.lit(False)
    for k in _NUMERIC_KINDS:
        cond = cond | kind.startswith(k)
    return cond


def decode_ledger_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id, from_account, to_account, amount, exact_amount, event_time, type, error``.

    ``exact_amount`` is the amount as written, rounded half away from zero to two
    decimals; null if it has too many digits for ``decimal(18,2)``.

    The payload is parsed once, into a map from field name to variant; the
    key check and every field read work on that map.  For an invalid payload
    the parsed fields are null and ``error`` names the first failed check.
    """
    text = utf8_text(F.col(value))
    fields = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    # Evaluated once per row: filters on the decoded fields cannot be pushed
    # below these steps, so the JSON is parsed and checked once.
    staged = with_column_once(df, "_m", fields)
    m = F.col("_m")

    def as_string(name: str) -> Column:
        return F.try_variant_get(m[name], "$", "string")

    kinds = staged.withColumns(
        {
            "_amount_kind": F.schema_of_variant(m["amount"]),
            "_type_kind": F.schema_of_variant(m["type"]),
            "_ts_kind": F.schema_of_variant(m["timestamp"]),
        }
    )
    amount_text = as_string("amount")
    amount = (
        F.when(_is_numeric_kind(F.col("_amount_kind")), F.try_variant_get(m["amount"], "$", "double"))
        .when((F.col("_amount_kind") == "STRING") & whole_match(amount_text, PLAIN_DECIMAL), amount_text.try_cast("double"))
    )
    ts_text = F.when(F.col("_ts_kind") == "STRING", as_string("timestamp"))
    event_time = F.when(whole_match(ts_text, EVENT_TIME_SHAPE), F.try_to_timestamp(ts_text, F.lit(EVENT_TIME_FORMAT)))
    typ = F.when(F.col("_type_kind") == "STRING", as_string("type"))
    parsed = kinds.withColumns({"_amount": amount, "_event_time": event_time, "_type": typ})
    allowed = F.array(*[F.lit(k) for k in LEDGER_PAYLOAD_FIELDS])
    error = (
        F.when(m.isNull(), F.lit("not a JSON object"))
        .when(F.size(F.array_except(F.map_keys(m), allowed)) > 0, F.lit("unknown field"))
        .when(F.col("_type").isNull() | ~F.col("_type").isin(TRANSACTION_TYPES), F.lit("bad type"))
        .when(F.col("_amount").isNull(), F.lit("bad amount"))
        .when(F.col("_event_time").isNull(), F.lit("bad timestamp"))
    )
    ok = error.isNull()
    decoded = F.struct(
        F.when(ok, as_string("id")).alias("id"),
        F.when(ok, as_string("fromAccount")).alias("from_account"),
        F.when(ok, as_string("toAccount")).alias("to_account"),
        F.when(ok, F.col("_amount")).alias("amount"),
        F.when(ok, amount_text.try_cast("decimal(18,2)")).alias("exact_amount"),
        F.when(ok, F.col("_event_time")).alias("event_time"),
        F.when(ok, F.col("_type")).alias("type"),
        error.alias("error"),
    )
    out = with_column_once(parsed, "_d", decoded)
    return out.select(*df.columns, "_d.*")


def parse_ledger_messages(messages: DataFrame, on_error: str = "route", keep: list[str] | None = None) -> DataFrame:
    """One row per message: its position, message time, decoded fields,
    ``region`` (last ``region`` header, else UNKNOWN) and ``error``.

    ``on_error``: ``route`` keeps invalid messages with their error (for a
    reject output), ``null`` keeps them with null fields and no error
    column, ``fail`` stops the job at the first invalid message.  ``keep`` names
    columns of ``messages`` to carry along.
    """
    if on_error not in ("route", "null", "fail"):
        raise ValueError("on_error must be route, null or fail")
    decoded = decode_ledger_payload(messages)
    if on_error == "fail":
        decoded = decoded.withColumn(
            "error",
            F.when(F.col("error").isNotNull(), F.raise_error(F.concat(F.lit("undecodable message: "), F.col("error")))),
        )
    out = decoded.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("message_time"),
        "id",
        "from_account",
        "to_account",
        "amount",
        "event_time",
        "type",
        F.coalesce(header_value("headers", "region"), F.lit("UNKNOWN")).alias("region"),
        *(keep or []),
        "error",
    )
    return out.drop("error") if on_error == "null" else out
