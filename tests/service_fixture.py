"""Small hand-made lifecycle events and requests, with odd rows, for the service jobs.

All names and texts are invented for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

LIFECYCLE_DDL = "event_id bigint, ts timestamp, model string, action string, description string"
REQUEST_DDL = "request_id bigint, ts timestamp, received_at timestamp, model string, text string"

T0 = datetime(2024, 4, 1)


def lifecycle_rows():
    return [
        (1, T0, "ner_web_sm", "load", None),
        (1, T0, "ner_web_sm", "load", None),                       # logged twice
        (2, T0 + timedelta(days=2), "ner_web_sm", "delete", None),
        (3, T0 + timedelta(days=3), "ner_web_sm", "load", "again"),
        (4, T0 + timedelta(days=1), "ner_web_md", "delete", None),  # delete before any load
        (5, T0 + timedelta(days=1, hours=1), "ner_web_md", "load", None),
        (7, T0 + timedelta(days=5), "ner_web_md", "load", None),
        (6, T0 + timedelta(days=5), "ner_web_md", "delete", None),  # same second, smaller id first
    ]


def request_rows():
    texts = [
        ("ner_web_sm", "Send $45 to Michael on June 3."),
        ("ner_web_sm", "   "),
        ("ner_web_sm", None),
        ("NER_WEB_SM", "Norda sits by a lake"),
        ("ner_web_md", "\tPaid $1,200.50 on May 9\n"),
        ("ner_web_md", "\U0001F600 Norda sits by a lake on March 2"),
        ("ner_web_lg", "no model loaded yet"),
        (None, "model missing"),
    ]
    rows = []
    for i, (model, text) in enumerate(texts):
        for k, day in enumerate((0.5, 2.5, 4.0, 5.5)):
            rid = i * 10 + k
            ts = T0 + timedelta(days=day, minutes=i)
            rows.append((rid, ts, ts + timedelta(seconds=2), model, text))
    rows.append(rows[0])                                          # delivered twice
    return rows


def lifecycle(spark):
    return spark.createDataFrame(lifecycle_rows(), LIFECYCLE_DDL)


def requests(spark):
    return spark.createDataFrame(request_rows(), REQUEST_DDL)
