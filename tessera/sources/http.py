"""Parallel HTTP fetching of a paginated catalog, as DataFrame operators.

Requests run inside the tasks of a Python function: the number of partitions is the number of
concurrent connections, so it also caps the request rate.  Spark passes it about a hundred rows at a time, so
that a task holds few responses however many it fetches.  A *transport* does one GET; it is a
picklable callable ``transport(url, timeout, attempt, context) -> (status, body, error)`` where
``status`` is NULL for a timeout or reset, and ``context`` is the value of an optional column of
the input (for example a recorded response to replay).  The retry policy waits
``backoff * 2 ** (attempt - 1)`` seconds after a failed attempt; 404 is final.

Lazy plans re-run their tasks on every action and on task retries, which would repeat the
requests, so :func:`fetch_payloads` checkpoints its result once.
"""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.parse
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir

# Code of this module runs inside Python tasks; ship it with the task so that executors
# need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = "status int, payload string, attempts int, waited_seconds double, error string"
LISTING_SCHEMA = "struct<count:bigint, next:string, results:array<struct<url:string>>>"


class UrllibTransport:
    """GET with the standard library over one open connection per host; non-200 bodies are not kept.

    Connections belong to a task and are not shipped with it.  A bad URL or body is an error, not an exception.
    """

    redirects = 5

    def __init__(self, connect: Callable | None = None):
        self._connect = connect
        self._open: dict = {}

    def __getstate__(self):
        return {"_connect": self._connect, "_open": {}}

    def __call__(self, url: str, timeout: float, attempt: int, context=None):
        try:
            for _ in range(self.redirects + 1):
                status, body, location = self._get(url, timeout)
                if status not in (301, 302, 303, 307, 308) or not location:
                    break
                url = urllib.parse.urljoin(url, location)
            return (200, body.decode("utf-8"), None) if status == 200 else (status, None, f"HTTP {status}")
        except (OSError, ValueError, http.client.HTTPException) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def _get(self, url: str, timeout: float):
        parts = urllib.parse.urlsplit(url)
        if parts.scheme not in ("http", "https") or not parts.netloc:
            raise ValueError(f"not an HTTP URL: {url!r}")
        place = parts.scheme, parts.netloc
        kept = place in self._open
        if not kept:
            kinds = {"http": http.client.HTTPConnection, "https": http.client.HTTPSConnection}
            self._open[place] = (self._connect or kinds[parts.scheme])(parts.netloc, timeout=timeout)
        try:
            self._open[place].request("GET", urllib.parse.urlunsplit(("", "", parts.path or "/", parts.query, "")))
            response = self._open[place].getresponse()
            return response.status, response.read(), response.getheader("Location")
        except (OSError, ValueError, http.client.HTTPException) as exc:
            self._open.pop(place).close()
            # The server may have closed a connection that lay idle.
            if kept and isinstance(exc, (ConnectionError, http.client.RemoteDisconnected)):
                return self._get(url, timeout)
            raise


def is_json(text: str) -> bool:
    """Whether a body is one JSON value and nothing else."""
    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    try:
        json.loads(text, parse_constant=refuse)
    except (ValueError, RecursionError):
        return False
    return True


def get_with_retry(transport, url: str, context=None, attempts: int = 3, backoff: float = 2.0,
                   timeout: float = 10.0, sleep: Callable[[float], None] = time.sleep):
    """One URL through the retry policy: (status, body, attempts made, seconds waited, last error)."""
    waited = 0.0
    status = body = error = None
    for attempt in range(1, attempts + 1):
        try:
            status, body, error = transport(url, timeout, attempt, context)
        except ValueError as exc:  # no retry mends a malformed URL or body
            return None, None, attempt, waited, f"{type(exc).__name__}: {exc}"
        if status == 200 or status == 404 or attempt == attempts:
            return status, body if status == 200 else None, attempt, waited, error
        wait = backoff * 2 ** (attempt - 1)
        sleep(wait)
        waited += wait
    return status, None, attempts, waited, error


def fetch_with_retry(urls: DataFrame, transport, url_col: str = "url", context_col: str | None = None,
                     attempts: int = 3, backoff: float = 2.0, timeout: float = 10.0,
                     sleep: Callable[[float], None] = time.sleep, partitions: int | None = None,
                     keep: Callable[[int | None, str | None], bool] | None = None) -> DataFrame:
    """Fetch every URL with retries; one row per URL with the outcome, failures included.

    ``keep(status, payload)`` may choose the responses to return.
    """
    cols = [F.col(url_col).alias("url")] + ([F.col(context_col).alias("context")] if context_col else [])
    df = urls.select(*cols)
    if partitions:
        df = df.repartition(partitions)

    def fetch(url: str | None, context=None):
        status, payload, made, waited, error = get_with_retry(transport, url, context, attempts, backoff, timeout, sleep)
        if keep is None or keep(status, payload):
            return status, payload, made, float(waited), error
        return None

    # Arrow would pass up to 10,000 rows at once; as it is not deterministic, Spark calls it once for each row.
    response = F.udf(fetch, RESPONSE_SCHEMA, useArrow=False).asNondeterministic()
    fetched = df.select("url", response(*df.columns).alias("response"))
    return fetched.where("response is not null").select("url", "response.*")


def fetch_payloads(urls: DataFrame, transport, **options) -> DataFrame:
    """Status-200 JSON bodies as ``(url, payload)``, materialised once so that no request repeats."""
    shared_dir(urls.sparkSession)

    def is_record(status: int | None, payload: str | None) -> bool:
        return status == 200 and payload is not None and is_json(payload)

    return fetch_with_retry(urls, transport, keep=is_record, **options).select("url", "payload").checkpoint(eager=True)


def page_urls(spark: SparkSession, base_url: str, total: int, page_size: int = 100) -> DataFrame:
    """One row per listing page: its offset and URL."""
    sep = "&" if "?" in base_url else "?"
    return spark.range(0, total, page_size).select(
        F.col("id").alias("offset"),
        F.concat(F.lit(f"{base_url}{sep}limit={page_size}&offset="), F.col("id").cast("string")).alias("page_url"))


def paged_listing(spark: SparkSession, base_url: str, transport, page_size: int = 100, limit: int | None = None,
                  total: int | None = None, pages: DataFrame | None = None, context_col: str | None = None,
                  **options) -> DataFrame:
    """Every detail URL of a limit/offset listing in order, as ``(position, url)``.

    Pages are fetched in parallel by offset.  ``total`` (the listing's ``count``) comes from the
    caller or from one request for the first page; ``limit`` keeps only the first URLs and pages
    past it are not fetched.  ``pages`` may supply the page frame (offset, page_url and the
    context column) instead of building it.  A page that cannot be read fails the job: without it the
    listing would silently lack URLs.
    """
    if pages is None:
        if total is None:
            policy = {k: v for k, v in options.items() if k in ("attempts", "backoff", "timeout", "sleep")}
            first_page = page_urls(spark, base_url, 1, page_size).first()["page_url"]
            status, body, _, _, error = get_with_retry(transport, first_page, **policy)
            if status != 200:
                raise RuntimeError(f"listing unavailable: {error}")
            total = int(json.loads(body)["count"])
        wanted = total if not limit else min(limit, total)
        pages = page_urls(spark, base_url, wanted, page_size)
    else:
        wanted = limit
    fetched = fetch_with_retry(pages, transport, url_col="page_url", context_col=context_col, **options)
    offsets = pages.select(F.col("page_url").alias("url"), "offset")
    parsed = fetched.join(offsets, "url").select("offset", "url", "error", F.from_json("payload", LISTING_SCHEMA).alias("p"))
    failure = F.concat(F.lit("listing page failed: "), "url", F.lit(" "), F.coalesce("error", F.lit("no list of results")))
    results = F.when(F.col("p.results").isNull(), F.raise_error(failure)).otherwise(F.col("p.results"))
    items = parsed.select("offset", F.posexplode(results).alias("pos", "r")) \
        .select((F.col("offset") + F.col("pos")).alias("position"), F.col("r.url").alias("url"))
    if wanted:
        items = items.where(F.col("position") < wanted)
    return items
