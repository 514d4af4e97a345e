"""Declared record shapes of the workloads, as Spark schemas.

Fields marked not-nullable are required: readers fail when one is null.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Account transaction record files: every field required.
ACCOUNT_TRANSACTION = T.StructType(
    [
        T.StructField("transactionId", T.StringType(), False),
        T.StructField("accountId", T.StringType(), False),
        T.StructField("amount", T.DoubleType(), False),
        T.StructField("timestamp", T.LongType(), False),
    ]
)

# Transfer records kept as files: every field required.
ARCHIVED_TRANSFER = T.StructType(
    [
        T.StructField("from_account", T.StringType(), False),
        T.StructField("to_account", T.StringType(), False),
        T.StructField("amount", T.DoubleType(), False),
    ]
)

# Per-account totals written as Parquet.
ACCOUNT_TOTAL = T.StructType(
    [
        T.StructField("accountId", T.StringType(), True),
        T.StructField("totalAmount", T.DoubleType(), True),
    ]
)

# Contact records: id and name required, email and age optional.
CONTACT = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("email", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
    ]
)

# Warehouse customer table.
WAREHOUSE_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("is_active", T.BooleanType(), True),
    ]
)

# Retail customer CSV columns, in file order.
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "country", "status"]
CUSTOMER_HEADER = ",".join(CUSTOMER_COLUMNS)

# Ledger CSV columns, in file order.
LEDGER_COLUMNS = ["postingDate", "type", "fromAccount", "toAccount", "amount"]
LEDGER_HEADER = ",".join(LEDGER_COLUMNS)

# The five transaction types.
TRANSACTION_TYPES = ["DEPOSIT", "WITHDRAWAL", "TRANSFER", "FEE", "INTEREST"]

# Salary report CSV.
SALARY_HEADER = "Name,Department,Salary"

# Message shape of a topic record.
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType(), True), T.StructField("value", T.BinaryType(), True)])),
            True,
        ),
    ]
)

# Ledger message payload (JSON value of a ledger topic message).
LEDGER_PAYLOAD_FIELDS = ["id", "fromAccount", "toAccount", "amount", "timestamp", "type"]

# User document (JSON).
ADDRESS = T.StructType([T.StructField(n, T.StringType(), True) for n in ["street", "city", "state", "country"]])


_AVRO_TYPES = {
    T.StringType: "string",
    T.DoubleType: "double",
    T.LongType: "long",
    T.IntegerType: "int",
    T.BooleanType: "boolean",
    T.BinaryType: "bytes",
    T.FloatType: "float",
}


def avro_schema_json(schema: T.StructType, name: str = "Record", namespace: str = "tributary") -> str:
    """Avro record schema for a flat Spark schema; nullable fields become unions with null."""
    fields = []
    for f in schema.fields:
        base = _AVRO_TYPES.get(type(f.dataType))
        if base is None:
            raise TypeError(f"no Avro mapping for {f.dataType}")
        fields.append({"name": f.name, "type": ["null", base] if f.nullable else base} | ({"default": None} if f.nullable else {}))
    return json.dumps({"type": "record", "name": name, "namespace": namespace, "fields": fields})
