"""Fetching a table of URLs on the executors.

Requests are spread over tasks (``repartition``) and fetched in Arrow
batches by ``mapInPandas``; each row gets its status, error and body, and the
body is parsed with a declared schema by ``from_json``. Keep this to
idempotent GETs: a retried task fetches its rows again. Store the result once
(``sinks.stage``) rather than refetching it in later actions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Transport = Callable[[str], tuple[int, str]]


def urllib_transport(timeout: float = 30.0) -> Transport:
    """GET over HTTP(S) with the standard library; returns (status, body)."""
    def fetch(url: str) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
    return fetch


def _fetcher(url_col: str, transport: Transport, retries: int, backoff: float):
    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            status, error, body, attempts = [], [], [], []
            for url in batch[url_col]:
                result = (None, None, None)
                tries = 0
                for tries in range(1, retries + 2):
                    try:
                        code, text = transport(url)
                        result = (code, None, text)
                        if code < 500:
                            break
                    except Exception as exc:
                        result = (None, f"{type(exc).__name__}: {exc}", None)
                    if tries <= retries:
                        time.sleep(backoff * tries)
                status.append(result[0])
                error.append(result[1])
                body.append(result[2])
                attempts.append(tries)
            yield batch.assign(http_status=pd.array(status, dtype="Int32"), error=error, body=body,
                               attempts=pd.array(attempts, dtype="Int32"))
    return fetch_all


def http_ingest(requests: DataFrame, url_col: str, schema: T.StructType | str, transport: Transport | None = None,
                retries: int = 2, tasks: int | None = None, backoff: float = 0.5) -> DataFrame:
    """One row per request with ``http_status``, ``error``, ``body``, ``attempts`` and ``parsed``.

    Server errors (5xx) and transport failures are retried up to ``retries``
    times; ``tasks`` spreads the requests over that many tasks.
    """
    transport = transport or urllib_transport()
    spread = requests.repartition(tasks) if tasks else requests
    out_schema = T.StructType(requests.schema.fields + [
        T.StructField("http_status", T.IntegerType()), T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()), T.StructField("attempts", T.IntegerType())])
    fetched = spread.mapInPandas(_fetcher(url_col, transport, retries, backoff), out_schema)
    return fetched.withColumn("parsed", F.from_json("body", schema))
