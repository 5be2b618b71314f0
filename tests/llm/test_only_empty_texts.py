"""Every corpus operator over tables, and so over tasks, that hold nothing but null and empty texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, fill_in_middle, fingerprints, language_model, near_duplicates, packing, quality_model
from tessera.llm import quality_rules, ranked_search, secret_scan, shared_substrings, token_files
from tessera.llm.common import tokenizer_file
from tessera.session import new_work_dir


@pytest.fixture(scope="module")
def blank(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, ""), (4, " \n"), (None, None)], "doc_id long, text string").repartition(3)


def written_and_read(docs):
    path = new_work_dir(docs.sparkSession, "blank-token-files")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), 49_408)
    return token_files.read_token_files(docs.sparkSession, path)


def labels_of(docs):
    return docs.select("doc_id", F.lit(1).alias("quality"))


ONE_ROW_EACH = {
    "shared passages": shared_substrings.remove_repeated_passages,
    "shared passages cut": shared_substrings.without_repeated_passages,
    "quality": lambda docs: quality_model.score_quality(docs, labels_of(docs)),
    "byte encoding": lambda docs: byte_bpe.round_trip_digests(docs, tokenizer_file("byte_bpe_50k.json")),
    "near duplicates": near_duplicates.near_duplicate_components,
    "near duplicates dropped": near_duplicates.drop_near_duplicates,
    "fingerprints": fingerprints.fingerprint_versions,
    "rules": lambda docs: quality_rules.apply_quality_rules(docs, labels_of(docs)),
    "token files": written_and_read,
    "masked": secret_scan.mask_secrets,
    "language model": lambda docs: language_model.score_texts(docs, F.coalesce(F.col("doc_id") == 2, F.lit(False))),
    "fill in the middle": lambda docs: fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs)),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_blank_text_gives_a_row(blank, name):
    assert len(ONE_ROW_EACH[name](blank).collect()) == 5
    assert len(ONE_ROW_EACH[name](blank.limit(0)).collect()) == 0


def test_blank_texts_hold_no_secret_and_match_nothing(blank):
    assert secret_scan.scan_secrets(blank).count() == 0
    items = blank.select(F.col("doc_id").alias("item_id"), "text")
    assert ranked_search.rank_documents(blank, items).count() == 0


def test_blank_texts_are_packed_by_their_end_tokens(blank):
    packed = packing.pack_documents(blank, tokenizer_file("word_bpe_49k.json")).collect()
    assert len(packed) == 5 and len({r.sequence_id for r in packed}) == 1
    assert {r.offset for r in packed} == set(range(5)) and {r.length for r in packed} == {1}
