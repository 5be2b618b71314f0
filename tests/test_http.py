"""Fetch operators against a made-up in-process server: retries, waits, listing order and limits."""

from __future__ import annotations

import json
import os
import sys
import uuid
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tessera.sources.http import UrllibTransport, fetch_payloads, fetch_with_retry, is_json, paged_listing

# Ship this module's classes with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = "https://api.example.test/items"


class FlakyServer:
    """Detail pages that fail the first attempt for ids divisible by 11, the first two for 13,
    and every attempt for 97; a listing of ``total`` items.  All responses are made up."""

    def __init__(self, total=250):
        self.total = total

    def __call__(self, url, timeout, attempt, context=None):
        if "offset=" in url:
            offset = int(url.split("offset=")[1])
            limit = int(url.split("limit=")[1].split("&")[0])
            items = [{"url": f"{BASE}/{i}/"} for i in range(offset + 1, min(offset + limit, self.total) + 1)]
            return 200, json.dumps({"count": self.total, "next": None, "results": items}), None
        item = int(url.rstrip("/").split("/")[-1])
        if item % 97 == 0 or (item % 13 == 0 and attempt <= 2) or (item % 11 == 0 and attempt == 1):
            return 503, None, "HTTP 503"
        if item > self.total:
            return 404, None, "HTTP 404"
        return 200, json.dumps({"id": item}), None


def _no_wait(seconds):
    return None


def test_retries_follow_the_doubling_schedule(spark):
    urls = spark.createDataFrame([(f"{BASE}/{i}/",) for i in (1, 11, 13, 97, 300)], "url string")
    got = {r.url.rstrip("/").split("/")[-1]: (r.status, r.attempts, r.waited_seconds)
           for r in fetch_with_retry(urls, FlakyServer(), sleep=_no_wait, partitions=2).collect()}
    assert got == {"1": (200, 1, 0.0), "11": (200, 2, 2.0), "13": (200, 3, 6.0), "97": (503, 3, 6.0),
                   "300": (404, 1, 0.0)}


def test_listing_in_order_with_limit_and_payloads(spark):
    full = paged_listing(spark, BASE, FlakyServer(), page_size=100, sleep=_no_wait).orderBy("position").collect()
    assert [r.url for r in full] == [f"{BASE}/{i}/" for i in range(1, 251)]
    assert [r.position for r in full] == list(range(250))
    first = paged_listing(spark, BASE, FlakyServer(), page_size=100, limit=120, sleep=_no_wait)
    assert first.count() == 120 and first.agg(F.max("position")).first()[0] == 119
    payloads = fetch_payloads(first.select("url"), FlakyServer(), sleep=_no_wait)
    assert payloads.count() == 119


class LostPage(FlakyServer):
    def __call__(self, url, timeout, attempt, context=None):
        return (503, None, "HTTP 503") if "offset=100" in url else super().__call__(url, timeout, attempt, context)


def test_a_lost_listing_page_fails_the_job(spark):
    with pytest.raises(Exception, match="listing page failed"):
        paged_listing(spark, BASE, LostPage(), page_size=100, sleep=_no_wait).collect()
    with_query = paged_listing(spark, f"{BASE}?lang=en", FlakyServer(), page_size=100, sleep=_no_wait)
    assert with_query.count() == 250


def test_bad_urls_are_error_rows(spark):
    urls = spark.createDataFrame([(u,) for u in ("no url", "ftp://x.test/a", "http://", "http://[bad/", "https://a b.test/ c", None)], "url string")
    rows = fetch_with_retry(urls, UrllibTransport(_refuse), sleep=_no_wait).collect()
    assert len(rows) == 6 and all(r.status is None and r.error for r in rows)


def _refuse(host, timeout):
    raise ConnectionRefusedError(host)


class Connection:
    """A made-up connection that answers every path with itself and redirects /old."""

    opened = 0

    def __init__(self, host, timeout):
        type(self).opened += 1

    def request(self, method, target):
        self.target = target

    def getresponse(self):
        moved = self.target == "/old"
        body = b"\xff" if self.target == "/bytes" else self.target.encode()
        return SimpleNamespace(status=302 if moved else 200, read=lambda: body, getheader=lambda name: "/new" if moved else None)

    def close(self):
        pass


def test_connections_are_reused_and_redirects_followed():
    get = UrllibTransport(Connection)
    assert [get(f"http://a.test{p}", 1, 1)[:2] for p in ("/x?y=1", "/old", "")] == [(200, "/x?y=1"), (200, "/new"), (200, "/")]
    assert get("http://a.test/bytes", 1, 1)[0] is None
    assert Connection.opened == 1


def test_only_whole_json_counts():
    assert [is_json(t) for t in ('{"a": 1}', " [1] ", '{"a": 1} x', "{'a': 1}", "<html>", "", '{"a": NaN}')] == [True] * 2 + [False] * 5


def test_only_wanted_responses_are_returned(spark):
    urls = spark.createDataFrame([(f"{BASE}/{i}/",) for i in (1, 2, 97, 300)], "url string")
    kept = fetch_with_retry(urls, FlakyServer(), sleep=_no_wait, keep=lambda status, payload: status != 200 or '"id": 2' in payload)
    assert {(r.url.split("/")[-2], r.status) for r in kept.collect()} == {("2", 200), ("97", 503), ("300", 404)}


def test_responses_are_handed_on_while_others_are_fetched(spark, scratch):
    log = os.path.join(scratch, f"requests-{uuid.uuid4().hex[:8]}")

    def large_body(url, timeout, attempt, context=None):
        with open(log, "a", encoding="utf-8") as out:
            out.write("x")
        return 200, "made up " * 5_000, None

    urls = spark.range(0, 3_000, 1, 1).select(F.col("id").cast("string").alias("url"))
    assert len(fetch_with_retry(urls, large_body).take(1)) == 1
    assert os.path.getsize(log) < 1_500


def test_a_task_holds_few_of_the_bodies_it_is_given(spark):
    def memory(url, timeout, attempt, context=None):
        with open("/proc/self/statm", encoding="ascii") as sizes:
            return 200, str(int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") // 1_000_000), None

    # Made-up bodies: 10,000 empty ones, then 60 MB.
    urls = spark.range(0, 13_000, 1, 1).select(
        F.col("id").cast("string").alias("url"), F.when(F.col("id") >= 10_000, F.repeat(F.lit("made up "), 2_500)).otherwise("").alias("body"))
    used = [int(r.payload) for r in fetch_with_retry(urls, memory, context_col="body").collect()]
    assert len(used) == 13_000 and max(used) - used[0] < 30
