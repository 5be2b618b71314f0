"""Named queries of the corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, packing, token_files
from tessera.llm.common import tokenizer_file
from tessera.llm.fill_in_middle import fill_in_middle, restore_texts
from tessera.llm.fingerprints import fingerprint_versions
from tessera.llm.language_model import score_texts
from tessera.llm.near_duplicates import near_duplicate_components
from tessera.llm.quality_model import score_quality
from tessera.llm.quality_rules import apply_quality_rules
from tessera.llm.ranked_search import rank_documents
from tessera.llm.secret_scan import scan_secrets
from tessera.llm.shared_substrings import remove_repeated_passages
from tessera.llm.url_trust import UrlRule, judge_urls
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_VOCABULARY = 49_408
BYTE_TOKENIZER = "byte_bpe_50k.json"


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_file(WORD_TOKENIZER))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode all documents with the byte-level vocabulary."""
    return byte_bpe.round_trip_digests(read_table(spark, tables, "documents"), tokenizer_file(BYTE_TOKENIZER))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables, "documents"), path,
                                  tokenizer_file(WORD_TOKENIZER), WORD_VOCABULARY)
    return token_files.read_token_files(spark, path)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicate_components(read_table(spark, tables, "documents"), words=3, percent=85)


def remove_shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Take out of every document what a document with a smaller id holds in 50 bytes or more."""
    left = remove_repeated_passages(read_table(spark, tables, "documents"))
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that a reader would call each document good."""
    return score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Judge all documents by base rules and a decision list learnt from the labels."""
    return apply_quality_rules(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def version_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint all documents and an edited version of each, and compare them."""
    return fingerprint_versions(read_table(spark, tables, "documents"))


#: Which sites to take pages from: most of ``net`` and the German part of one site are out.
URL_RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"),
             UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, tables, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Every string in the documents that could be a credential, judged; only its first characters are shown."""
    found = scan_secrets(read_table(spark, tables, "documents"))
    return found.select("doc_id", "place", F.left("candidate", F.lit(4)).alias("starts_with"),
                        F.length("candidate").alias("length"), "probability", "is_secret")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is under a model of the others; a seventh of all documents is held out of training."""
    return score_texts(read_table(spark, tables, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark text best."""
    return rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def middle_filling(spark: SparkSession, tables: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training, restore them, and describe both texts."""
    parts = restore_texts(fill_in_middle(read_table(spark, tables, "documents")))
    return parts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))
