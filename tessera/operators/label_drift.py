"""Days on which the share of a model's records that hold a label changed."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.timefmt import utc_date


def daily_label_hits(history: DataFrame) -> DataFrame:
    """``records`` and ``hits`` (records with the label) for each model, each of its labels and each day with records of the model."""
    labels = F.array_compact(F.array_distinct(F.transform(F.coalesce("output", F.array().cast(history.schema["output"].dataType)), lambda s: s["label"])))
    # The row without a label counts all records.
    counts = history.select("model", utc_date(F.col("ts")).alias("day"), F.explode(F.concat(F.array(F.lit(None).cast("string")), labels)).alias("label")) \
        .groupBy("model", "day", "label").agg(F.count(F.lit(1)).alias("n"))
    # One row per model, day and label at most from here on, whatever the traffic.
    per_day = counts.groupBy("model", "day").agg(
        F.max(F.when(F.col("label").isNull(), F.col("n"))).alias("records"),
        F.map_from_entries(F.collect_list(F.when(F.col("label").isNotNull(), F.struct("label", "n")))).alias("by_label"))
    known = per_day.select("model", F.explode(F.map_keys("by_label")).alias("label")).distinct()
    return per_day.join(known, "model").select("model", "label", "day", "records", F.coalesce(F.col("by_label")[F.col("label")], F.lit(0)).alias("hits"))


def steady_periods(records: Sequence[int], hits: Sequence[int], threshold: float = 5.0) -> list[tuple[int, int]]:
    """Cut a row of days where the share of hits before and after differs most, as long as that is by ``threshold`` standard errors.

    Returns the first and the last place of each period.  Squared differences are compared as fractions, so that ties are exact.
    """
    waiting, done = [(0, len(records) - 1)] if len(records) else [], []
    while waiting:
        first, last = waiting.pop()
        n, h = sum(records[first:last + 1]), sum(hits[first:last + 1])
        before = before_hits = 0
        best, cut = Fraction(0), None
        if 0 < h < n:
            for day in range(first + 1, last + 1):
                before, before_hits = before + records[day - 1], before_hits + hits[day - 1]
                after = n - before
                z2 = Fraction((before_hits * after - (h - before_hits) * before) ** 2 * n, before * after * h * (n - h))
                if z2 > best:
                    best, cut = z2, day
        if cut is not None and best >= Fraction(threshold) ** 2:
            waiting += [(cut, last), (first, cut - 1)]
        else:
            done.append((first, last))
    return done


def label_drift_periods(history: DataFrame, threshold: float = 5.0) -> DataFrame:
    """The periods in which a model found a label at a steady rate, numbered by time."""

    def periods(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        records, hits, day = days["records"].tolist(), days["hits"].tolist(), days["day"].tolist()
        rows = []
        for number, (first, last) in enumerate(steady_periods(records, hits, threshold), 1):
            n, h = sum(records[first:last + 1]), sum(hits[first:last + 1])
            rows.append((*key, number, day[first], day[last], n, h, h / n))
        return pd.DataFrame(rows, columns=["model", "label", "period", "first_day", "last_day", "records", "hits", "share"])

    return daily_label_hits(history).groupBy("model", "label").applyInPandas(
        periods, "model string, label string, period int, first_day date, last_day date, records long, hits long, share double")
