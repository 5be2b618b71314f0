"""Turn a folder of documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step before it kept and returns
them with the same columns; the last one returns where each piece of text lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.common import stored, tokenizer_file
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality_model import drop_low_quality
from tessera.llm.queries import WORD_TOKENIZER
from tessera.llm.secret_scan import mask_secrets
from tessera.llm.shared_substrings import without_repeated_passages
from tessera.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, tables, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the first."""
    return drop_near_duplicates(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut out what an earlier document holds in 50 bytes or more."""
    return without_repeated_passages(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials by a mask."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("shared passages", cut_shared_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
