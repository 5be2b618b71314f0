"""Word encoding against the tokenizers library, and the forest that judges findings on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import secret_scan
from tessera.llm.common import tokenizer_file
from tessera.llm.word_encoder import word_encoder

VOCABULARY = "word_bpe_49k.json"


def test_odd_letters_and_marks_encode_as_in_the_library():
    draw = random.Random(1)
    # Made-up words of letters with two small forms, combining marks, punctuation and digits.
    words = ["BİLGİ.", "İ!", "Σ.", "ẋ.", "don't,"]
    words += ["".join(draw.choices("abIİıΣσé̇́'!.,-9 ßﬁǅ", k=draw.randint(1, 7))) for _ in range(20_000)]
    library = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    library.no_truncation()
    library.no_padding()
    ours = word_encoder(tokenizer_file(VOCABULARY))
    for text, own in zip(words, library.encode_batch(words, add_special_tokens=False)):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == own.ids, text


def made_up_findings(spark):
    """Made-up credentials, and numbers and paths that look like them."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    forms = ['the secret = "{}" is set', "Authorization: Bearer {}", "see https://example.test/files/{} for it", "order 00{} was sent"]
    rows = [(i, forms[i % 4].format(key(i) if i % 4 < 3 else 4111111111111111 + i), i % 4 < 2) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, secret boolean")


def test_forest_is_right_on_findings_it_has_not_seen(spark):
    results = secret_scan.held_back_results(made_up_findings(spark)).collect()
    right = sum(r["findings"] for r in results if r["is_secret"] == (r["label"] == 1))
    assert {r["evidence"] for r in results} == {"named", "bearer", "path", "number"}
    assert sum(r["findings"] for r in results) > 40
    assert right >= 0.95 * sum(r["findings"] for r in results)


def test_forest_and_not_the_rules_decides(spark):
    """With labels that say the opposite of the rules, every finding is judged the opposite way."""
    docs = made_up_findings(spark)
    turned = secret_scan.label_findings(secret_scan.find_candidates(docs)).selectExpr("* except (label)", "1 - label as label")
    judged = secret_scan.scan_secrets(docs, turned).join(docs.select("doc_id", "secret"), "doc_id").collect()
    assert len(judged) == 400
    assert all(r["is_secret"] != r["secret"] for r in judged)
