"""Column functions against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tessera.functions.text import WHITESPACE, display_label, strip_text
from tessera.functions.timefmt import iso_utc, parse_iso_offset, utc_date, utc_hour
from tessera.functions.urls import url_id


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def _column(spark, expr, values, ddl="v string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {ddl}") \
        .select("i", expr.alias("r")).orderBy("i").collect()
    return [r["r"] for r in rows]


def test_url_id_cases(spark):
    urls = ["https://x.test/api/v2/entity/306/", "https://x.test/api/v2/entity/309", "https://x.test/entity/12//",
            "https://x.test/entity/abc/", "https://x.test/entity/007/", "https://x.test/entity/99999999999999999999/",
            "https://x.test/entity/-5/", "https://x.test/entity/５/", None, "42", ""]
    assert _column(spark, url_id(F.col("v")), urls) == [306, 309, 12, None, 7, None, None, None, None, 42, None]


_TEXT = st.text(alphabet=st.sampled_from(list("ab Z-é1.\t\n") + list(WHITESPACE) + ["\U0001F600", "​", "ß"]),
                max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=8))
def test_strip_matches_python(spark, texts):
    assert _column(spark, strip_text(F.col("v")), texts) == [t.strip() for t in texts]


def _python_label(name, dashes):
    s = name.replace("-", " ") if dashes else name
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


_NAMES = st.text(alphabet=st.sampled_from(list("abcXYZ-2 ïÉ'")), max_size=20)


@settings(max_examples=25, deadline=None)
@given(st.lists(_NAMES, min_size=1, max_size=8), st.booleans())
def test_display_label_matches_python(spark, names, dashes):
    assert _column(spark, display_label(F.col("v"), dashes), names) == [_python_label(n, dashes) for n in names]


def test_display_label_examples(spark):
    assert _column(spark, display_label(F.col("v")), ["ka-o", "mk2x", "MR. MIME", None]) == ["Ka-O", "Mk2X", "Mr. Mime", None]
    assert _one(spark, display_label(F.col("v"), True), "tangled-feet") == "Tangled Feet"


def test_iso_and_dates(spark):
    ts = spark.createDataFrame([(1600000000000,), (1600000000123,)], "ms long") \
        .select(F.timestamp_millis("ms").alias("t"))
    out = ts.select(iso_utc(F.col("t")).alias("iso"), utc_date(F.col("t")).alias("d"),
                    utc_hour(F.col("t")).alias("h")).collect()
    assert [r.iso for r in out] == ["2020-09-13T12:26:40+00:00", "2020-09-13T12:26:40.123000+00:00"]
    assert str(out[0].d) == "2020-09-13"
    parsed = _column(spark, parse_iso_offset(F.col("v")),
                     ["2024-06-27T14:11:20.731999+00:00", "2024-06-27T14:11:20Z", "2024-06-27T16:11:20+0200",
                      "2024-06-27 14:11:20", "not a time", "2024-13-01T00:00:00Z"])
    assert parsed[3:] == [None, None, None]
    assert parsed[0] and parsed[1] == parsed[2]
_SPAN_TEXT = st.lists(st.sampled_from(["$", "1", ",", ".", " ", "May", "June ", "x", "\U0001F600", "é", "12"]),
                      max_size=20).map("".join)


def test_timestamps_are_utc_regardless_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(datetime(2024, 1, 1, 1, 30, tzinfo=timezone.utc),)], "t timestamp")
        row = df.select(iso_utc(F.col("t")).alias("i"), utc_date(F.col("t")).alias("d")).first()
        assert row.i == "2024-01-01T01:30:00+00:00" and str(row.d) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
