"""Calling services from a job: posting rows and enriching rows.

Calls run inside ``mapInPandas`` tasks.  A client is built once per Python
worker (not per row) by a factory that Spark ships to the executors; the
factory may return any callable taking one request.  Delivery is
at-least-once: a retried task repeats its calls.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tributary.session import ship_package

log = logging.getLogger(__name__)

_CLIENTS: dict[object, Callable] = {}


def _client(factory: Callable[[], Callable]):
    """One client per worker process and factory."""
    key = getattr(factory, "cache_key", None) or factory
    client = _CLIENTS.get(key)
    if client is None:
        client = factory()
        _CLIENTS[key] = client
    return client


def post_rows(df: DataFrame, client_factory: Callable[[], Callable[[str], object]], cols: list[str] | None = None) -> DataFrame:
    """Post each row as one JSON object; returns the rows with ``posted``.

    A failed post is logged and marked ``posted = false``; the job goes on.
    """
    ship_package(df.sparkSession)
    body_cols = cols or df.columns
    with_body = df.withColumn("_body", F.to_json(F.struct(*[F.col(c) for c in body_cols])))
    schema = StructType(with_body.drop("_body").schema.fields + [StructField("posted", BooleanType(), True)])

    def send(batches):
        client = _client(client_factory)
        for pdf in batches:
            ok = []
            for body in pdf["_body"]:
                try:
                    client(body)
                    ok.append(True)
                except Exception as exc:
                    log.error("post failed: %s", exc)
                    ok.append(False)
            out = pdf.drop(columns=["_body"])
            out["posted"] = ok
            yield out

    return with_body.mapInPandas(send, schema)


def enrich_from_service(df: DataFrame, col: str, client_factory: Callable[[], Callable[[str], str]], name: str) -> DataFrame:
    """Add ``name`` = the service's answer for each value of ``col``."""
    ship_package(df.sparkSession)
    schema = StructType(df.schema.fields + [StructField(name, StringType(), True)])

    def call(batches):
        client = _client(client_factory)
        for pdf in batches:
            pdf[name] = [None if v is None else client(v) for v in pdf[col]]
            yield pdf

    return df.mapInPandas(call, schema)


def local_folder(uri: str) -> str:
    """A local or mounted folder for ``uri`` (plain path or ``file:`` URI)."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        return "/" + rest.lstrip("/")
    if "://" in uri:
        raise ValueError(f"{uri} is not a local or mounted folder")
    return uri


class FolderSender:
    """An in-process service that stores each request as one line of a file.

    Every worker appends to its own file in ``folder``, which must be a local
    or mounted shared folder; posted requests stay visible for checking.
    """

    def __init__(self, folder: str):
        self.folder = local_folder(folder)
        self.cache_key = ("folder", self.folder)

    def __call__(self):
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"part-{uuid.uuid4().hex}.jsonl")

        def send(body: str):
            with open(path, "a", encoding="utf-8") as fh:
                fh.write(body + "\n")

        return send


class Acceptor:
    """A service in process that accepts every request."""

    cache_key = ("acceptor",)

    def __call__(self):
        return lambda body: None


class Greeter:
    """The greeting service, in process: answers a name with 'Hello ' + name."""

    cache_key = ("greeter",)

    def __call__(self):
        return lambda name: "Hello " + name
