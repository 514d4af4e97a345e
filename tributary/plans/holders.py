"""Account holder exports and the greeting service (``holders``: id, name,
email, age)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import output_dir, staged
from tributary.sources.services import Greeter, enrich_from_service
from tributary.tables import read_table

HOLDER_FIELDS = ["id", "name", "email", "age"]


def holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holders", HOLDER_FIELDS)


def export_holders_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON object per holder, null fields left out; written as JSON lines."""
    out = staged(holders(spark, tables_dir).select("id", F.to_json(F.struct(*HOLDER_FIELDS)).alias("json")), "export_holders_json")
    path = output_dir(spark, "export_holders_json")
    out.select(F.col("json").alias("value")).write.text(path)
    return out


def export_holders_xml_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``holder`` element per holder with a child per non-null field."""
    xml = F.to_xml(F.struct(*HOLDER_FIELDS), {"rowTag": "holder"}).alias("xml")
    out = staged(holders(spark, tables_dir).select("id", xml), "export_holders_xml")
    path = output_dir(spark, "export_holders_xml")
    out.select(F.col("xml").alias("value")).write.text(path)
    return out


def greet_holders_job(spark: SparkSession, tables_dir: str, service=None) -> DataFrame:
    """Ask the greeting service about each holder name, one client per worker."""
    df = holders(spark, tables_dir).select("id", "name")
    return enrich_from_service(df, "name", service or Greeter(), "greeting").select("id", "greeting")


# --- DuckDB SQL over the same tables stating each result, used by the tests ------------------------

GREETINGS_CHECK_SQL = "SELECT id, 'Hello ' || name AS greeting FROM holders"
