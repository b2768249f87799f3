"""Download outcomes.

``fetch_outcomes`` reads a recorded transport log (one row per attempt) and
applies the retry policy: attempts in order up to three, success on HTTP 200
with a non-empty body, and HTTP 400/403 (an expired signature) ending the
series. ``fetch_links`` runs a live transport on the executors with the same
policy; the transport is injectable so it can be tested without a server.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENDING_STATUSES = [400, 403]


def fetch_outcomes(log: DataFrame, max_attempts: int = 3) -> DataFrame:
    counted = log.filter(F.col("attempt") <= max_attempts)
    ok = (F.col("http_status") == 200) & (F.col("size") > 0)
    ends = ok | F.col("http_status").isin(ENDING_STATUSES)
    stop = counted.groupBy("url").agg(
        F.min(F.when(ends, F.col("attempt"))).alias("stop_at"), F.max("attempt").alias("last_attempt")
    )
    upto = counted.join(stop, "url").filter(F.col("attempt") <= F.coalesce("stop_at", "last_attempt"))
    last = upto.groupBy("url").agg(
        F.max_by(F.struct("attempt", "http_status", "size", "body_path", "error"), "attempt").alias("a"),
        F.count("*").alias("attempts"),
    )
    success = F.coalesce((F.col("a.http_status") == 200) & (F.col("a.size") > 0), F.lit(False))
    return last.select(
        "url",
        success.alias("ok"),
        F.col("attempts").cast("int").alias("attempts"),
        F.when(success, F.col("a.size")).alias("size"),
        F.when(success, F.col("a.body_path")).alias("body_path"),
        F.when(success, F.lit(None).cast("string"))
        .when(F.col("a.http_status") == 200, "empty body")
        .otherwise(F.col("a.error"))
        .alias("error"),
        F.col("a.http_status").alias("last_status"),
    )


FETCH_RESULT = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

Transport = Callable[[str, float], tuple[int | None, bytes | None, str | None]]


def urllib_transport(url: str, timeout: float) -> tuple[int | None, bytes | None, str | None]:
    """Plain HTTP GET: (status, body, error); status is None on a timeout or connection error."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read(), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"HTTP {exc.code}"
    except Exception as exc:
        return None, None, type(exc).__name__


def fetch_links(
    links: DataFrame,
    transport: Transport = urllib_transport,
    attempts: int = 3,
    pause_seconds: float = 2.0,
    timeout: float = 90.0,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch each distinct URL once on the executors. Deduplicate before fetching and write the
    result out before using it, so a task retry does not repeat downloads downstream."""
    urls = links.select("url").distinct()
    if partitions:
        urls = urls.repartition(partitions, "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                ok, size, error, body, n = False, None, None, None, 0
                for n in range(1, attempts + 1):
                    status, payload, err = transport(url, timeout)
                    if status == 200 and payload:
                        ok, size, error, body = True, len(payload), None, payload
                        break
                    error = "empty body" if status == 200 else err
                    if status in ENDING_STATUSES or n == attempts:
                        break
                    time.sleep(pause_seconds)
                out.append((url, ok, n, size, error, body))
            yield pd.DataFrame(out, columns=[f.name for f in FETCH_RESULT.fields])

    return urls.mapInPandas(run, FETCH_RESULT)
