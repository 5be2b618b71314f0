"""Fill-in-the-middle, ranked search and the suffix-tree language model against plain versions of themselves.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import language_model
from tessera.llm.fill_in_middle import fill_in_middle, restore_texts
from tessera.llm.ranked_search import rank_documents

SCHEMA = "doc_id long, text string, n long, score string"


def made_up_texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéßñ", k=draw.randint(1, 6))) for _ in range(120)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    phrase = prose(12)
    texts = [prose(draw.randint(1, 90)).replace(words[0], words[0] + "\n") for _ in range(60)]
    texts += [f"{prose(4)} {phrase}\n{prose(3)}, {phrase.upper()}." for _ in range(40)]
    texts += [texts[0], texts[0], "", None, "\n", "\n\n\n", " \t\x1c ", "one", "no end\n", "has <S> in it\nand more", "la " * 3000,
              prose(6000).replace(" ", "\n"), "12 １２ Éé-x_y \U0001f600 a\x0bb\x1cc"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_middle_is_cut_out_and_put_back(docs, texts, empty):
    rows = {r["doc_id"]: r for r in restore_texts(fill_in_middle(docs)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digits = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        h = [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(p) for p in (lines[:a], lines[a:b], lines[b:]))
        want = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        sizes = (len(prefix), len(middle))
        if not text or re.search("<[PSM]>", text):
            want, sizes = ("plain", text), (None, None)
        r = rows[i]
        assert (r["n"], r["form"], r["output"], r["prefix_chars"], r["middle_chars"], r["restored"]) == (len(lines), *want, *sizes, text)
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}
    assert {r["form"] for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
    assert restore_texts(fill_in_middle(empty)).count() == 0


def test_search_ranks_as_brute_force_does(spark, docs, texts, empty):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda text: term.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    items = [(i, texts[i * 2] if i % 2 else f"{texts[i]} {texts[i]}") for i in range(40)] + [(90, None), (91, "--"), (92, "unheardof"), (3, texts[9]), (93, "la")]
    held = [Counter(terms(t)) for t in texts]
    n_docs, length = sum(1 for h in held if h), sum(sum(h.values()) for h in held)
    holders = Counter(t for h in held for t in h)
    want = set()
    for item_id, text in set(items):
        scores = []
        for i, h in enumerate(held):
            m = 75 + 25 * sum(h.values()) * n_docs // length
            score = sum(q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * h[t] // (1000 * h[t] + 12 * m))
                        for t, q in Counter(terms(text)).items() if t in h)
            if score > 0:
                scores.append((-score, i))
        want |= {(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], start=1)}
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = rank_documents(docs, asked)
    assert {tuple(r) for r in found.collect()} == want
    assert found.columns == rank_documents(docs, asked.where("false")).columns == ["item_id", "rank", "doc_id", "score"]
    assert rank_documents(docs, asked.where("false")).count() == rank_documents(empty, asked).count() == 0


def plain_scores(texts, held_out):
    """The same model from dictionaries of word sequences."""
    seqs = [["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [""] for t in texts]
    counts = Counter(tuple(s[i - n:i]) for k, s in enumerate(seqs) if not held_out[k] for n in (1, 2, 3) for i in range(n, len(s) + 1))
    total, vocabulary = sum(n for g, n in counts.items() if len(g) == 1), sum(1 for g in counts if len(g) == 1)

    def chances(s, i, own):
        p = [(counts[s[i],] + 1 - own) / (total + vocabulary + 1 - own)]
        for n in (1, 2):
            if i >= n:
                p.append((counts[tuple(s[i - n:i + 1])] - own + language_model.SMOOTHING * p[-1])
                         / (counts[tuple(s[i - n:i])] - own + language_model.SMOOTHING))
        return p

    gains = defaultdict(float)
    for k, s in enumerate(seqs):
        for i in range(len(s) if not held_out[k] else 0):
            p = chances(s, i, 1)
            for n in range(1, len(p)):
                gains[tuple(s[i - n:i])] += math.log(p[n] / p[n - 1])
    for s in seqs:
        p = [chances(s, i, 0) for i in range(len(s))]
        best = [next((own[n] for n in range(len(own) - 1, 0, -1) if gains[tuple(s[i - n:i])] >= language_model.GAIN), own[0]) for i, own in enumerate(p)]
        yield (len(s), sum(1 for w in s if counts[w,]), total, sum(math.log10(own[0]) for own in p), sum(map(math.log10, best)))


def test_language_model_equals_plain_version(docs, texts, empty):
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    scored = language_model.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    found = {r["doc_id"]: r for r in scored.collect()}
    assert len(found) == len(texts)
    for i, want in enumerate(plain_scores(texts, held_out)):
        assert found[i]["held_out"] == held_out[i]
        assert tuple(found[i])[2:5] == want[:3]
        assert tuple(found[i])[5:] == pytest.approx(want[3:], rel=1e-5)
    new = [r for r in found.values() if r["held_out"] and 60 <= r["doc_id"] < 100]
    assert new and all(r["score"] > r["base_score"] + 5 for r in new)  # a phrase that others repeat
    assert language_model.score_texts(empty, F.lit(False)).count() == 0
    unknown = language_model.score_texts(docs.where("doc_id < 5"), F.lit(True)).collect()
    assert all(r["score"] == r["n_known"] == r["train_tokens"] == 0 for r in unknown)
