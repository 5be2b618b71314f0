"""The corpus operators against brute force, the tokenizers library and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, fingerprints, near_duplicates, packing, quality_model, quality_rules
from tessera.llm import secret_scan, shared_substrings, token_files, url_trust
from tessera.llm.common import tokenizer_file
from tessera.llm.components import connected_components
from tessera.session import new_work_dir

SCHEMA = "doc_id long, text string, version string, kept string"


def make_texts():
    """Copies, edited copies, a shared passage, periodic and very long texts, ties, nulls and blanks."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéßñ", k=draw.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage = prose(30)
    texts = [prose(draw.randint(1, 120)) for _ in range(30)]
    texts += [f"{prose(10)} {passage}\n{prose(8)}." for _ in range(12)]
    for _ in range(12):
        own = texts[3].split()
        own[draw.randrange(len(own))] = "edited"
        texts.append(" ".join(own))
    texts += [texts[5], texts[5], "", None, "  \n\t ", "one", "one two", "la " * 300, "la " * 200, prose(20_000), "x" * 3000,
              "Don't <|endoftext|> STOP!!! 12,345 ΣΑΣ é \x1c　 İ \U0001f600", "<|startoftext|>"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "v", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame([(i * 3, i % 2) for i in range(len(texts))], "doc_id long, quality int")


def test_shared_passages_equal_brute_force(docs, texts, empty):
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), [data[k:k + 50] for k in range(len(data) - 49)]
        for k, window in enumerate(own):
            if seen.setdefault(window, i) < i:
                gone[k:k + 50] = b"\1" * 50
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        left = bytes(b for b, g in zip(data, gone) if not g)
        expected[i * 3] = (len(data), sum(gone), runs, hashlib.sha256(left).hexdigest())
    found = shared_substrings.remove_repeated_passages(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert shared_substrings.without_repeated_passages(docs).columns == docs.columns
    assert shared_substrings.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, texts, empty, words, percent):
    def shingles(text):
        own = (text or "").encode().lower().split()
        return {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicate_components(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i * 3: (len(sets[i]), group[i] * 3, group[i] == i) for i in range(len(texts))}
    assert near_duplicates.near_duplicate_components(empty).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3 * near_duplicates.EACH])
def test_every_pair_between_components_of_a_band_meets_in_a_block(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    band, other = b"\0" + b"k" * 8, b"\1" + b"m" * 8
    rows = [(i, 1, [band + bytes([i])] + ([other] if i in (4, 9) else [])) for i in range(40)]
    groups = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, component_id long")
    found = near_duplicates.mixed_blocks(
        spark.createDataFrame(rows, "doc_id long, n_shingles long, bands array<binary>"), groups).collect()
    blocks = defaultdict(list)
    for r in found:
        blocks[r.block].append(r)
    met = {frozenset((x.doc_id, y.doc_id)) for own in blocks.values() for x in own for y in own
           if x.is_left and y.is_right and x.component != y.component}
    assert met == {frozenset((a, b)) for a in range(40) for b in range(max(a + 1, 20), 40)}


def test_similar_sets_are_found_by_counting_shared_shingles(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", 7)
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 30, n).astype(np.uint64)) for n in draw.integers(1, 60, 50)]
    left, right = np.arange(0, 30), np.arange(20, 50)
    found = near_duplicates.similar_pairs(sets, left, right, 60)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            x, y = set(sets[a].tolist()), set(sets[b].tolist())
            assert found[i, j] == (100 * len(x & y) >= 60 * len(x | y))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (7, 7)], "a long, b long")
    found = {r.doc_id: r.component_id for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {90: 90, 100: 90}


def test_byte_encoding_equals_the_library(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    coder = byte_bpe.ByteBpe(path)
    for text in [t or "" for t in texts] + ["aaaaaaaaaaaaaaaa" * 9, "    \n\n  x", "a'sb're"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text).tolist() == ids
        assert coder.decode(np.array(ids, dtype=np.uint32)).decode() == library.decode(ids, skip_special_tokens=False)
    assert byte_bpe.encode_documents(docs, path).count() == len(texts)


def test_token_files_round_trip(spark, docs, texts, empty):
    path, out = tokenizer_file("word_bpe_49k.json"), new_work_dir(spark, "test")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, out, path, 49_408)
    start, expected = 0, []
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        expected.append((i * 3, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, out).collect())) == expected
    out = new_work_dir(spark, "test")
    token_files.write_token_files(empty, out, path, 49_408)
    assert token_files.read_token_files(spark, out).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_packed_ids_allow_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1_000, dtype=np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1_000 // 64) * bits * 8
    for start, stop in ((0, 1_000), (63, 65), (500, 500), (999, 1_000)):
        assert (token_files.unpack_ids(packed, bits, start, stop) == ids[start:stop]).all()


def test_packing_has_no_gaps_and_is_tight(docs, texts, empty):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=256).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    first_fit: list[int] = []
    for length in sorted((r.length for r in rows), reverse=True):
        place = next((k for k, used in enumerate(first_fit) if used + length <= 256), len(first_fit))
        first_fit[place:place + 1] = [(first_fit[place] if place < len(first_fit) else 0) + length]
    assert len(sequences) <= len(first_fit)
    assert {r.doc_id for r in rows} == {i * 3 for i in range(len(texts))}
    assert packing.pack_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_packing_plan_is_optimal_on_small_instances():
    def fewest(lengths, bins):
        if not lengths:
            return len(bins)
        options = {b for b in bins if b >= lengths[0]}
        tries = [fewest(lengths[1:], tuple(sorted([*bins[:bins.index(b)], *bins[bins.index(b) + 1:], b - lengths[0]]))) for b in options]
        return min([*tries, fewest(lengths[1:], tuple(sorted([*bins, 10 - lengths[0]])))])

    draw = random.Random(1)
    for _ in range(40):
        lengths = sorted((draw.randint(3, 10) for _ in range(6)), reverse=True)
        assert packing.plan_packing(Counter(lengths), 10).sequences == fewest(lengths, ())


def test_fingerprints_recover_differing_paragraphs(docs, texts):
    a, b = (fingerprints.paragraph_digests(t) for t in (texts[31], texts[0] + texts[31]))
    for x, y in ((a, b), (b, a), (a, a), (a, a[:0])):
        mine, theirs = fingerprints.differing_paragraphs(x, y)
        assert set(mine) == set(x) - set(y) and set(theirs) == set(y) - set(x)
    rows = {r.doc_id // 3: r for r in fingerprints.fingerprint_versions(docs).collect()}
    for i, text in enumerate(texts):
        edited = fingerprints.edited_text(text or "", texts[(i + 1) % len(texts)] or "")
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_quality_learners_cope_with_odd_rows(spark, docs, labels, empty, texts):
    scored = quality_model.score_quality(docs, labels).collect()
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_model.score_quality(empty, labels).count() == 0
    assert quality_rules.apply_quality_rules(docs, labels).count() == len(texts)
    assert quality_rules.apply_quality_rules(empty, labels).count() == 0


def test_quality_tells_texts_apart_by_their_words(spark):
    # Made-up words of one shape: good and bad texts differ in nothing else.
    draw = random.Random(2)
    words = [["".join(draw.choices("abcdefgh", k=6)) for _ in range(50)] for _ in range(2)]
    rows = [(i, " ".join(draw.choices(words[i % 2], k=40)), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    held = quality_model.score_quality(docs, docs, keep_from=0.5).where("held_out").collect()
    assert len(held) > 20 and np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95


def test_quality_on_held_out_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = quality_model.score_quality(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95
    rules = quality_rules.apply_quality_rules(docs, labels).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rules]) > 0.95


def test_url_rules_and_trust(spark):
    html = '<a href="https://bad.test/x">x</a>'
    pages = spark.createDataFrame(
        [(1, "https://A.Good.test/in/1?q", None), (2, "http://bad.test", None), (3, "https://fan.test/#a/b", html), (4, None, html),
         (5, "no host", ""), (6, "https://bad.test/x", "")], "page_id long, url string, html string")
    rules = [url_trust.UrlRule("allow", "good.test", "/in/"), url_trust.UrlRule("block", "bad.test")]
    found = {r.page_id: tuple(r)[1:] for r in url_trust.judge_urls(pages, rules).collect()}
    assert found[1] == ("a.good.test", "/in/1", "good.test/in/", "allow")
    assert found[2] == ("bad.test", "", None, "block")
    assert found[3] == ("fan.test", "/", None, "block")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert url_trust.judge_urls(pages.limit(0), rules).count() == 0


def test_a_blocked_path_does_not_condemn_its_host_or_domain(spark):
    html = '<a href="https://shop.test/de/x">x</a>'
    urls = [("https://shop.test/de/1", ""), ("https://shop.test/en/1", ""), ("https://other.test/", ""), ("https://fan.test/", html),
            ("https://sub.shop.test/fr/", "")]
    pages = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = url_trust.judge_urls(pages, [url_trust.UrlRule("block", "shop.test", "/de/")]).collect()
    assert {r.page_id: r.verdict for r in found} == {0: "block", 1: "allow", 2: "allow", 3: "block", 4: "allow"}


def test_secrets_are_masked_and_numbers_stay(spark, empty):
    # Made-up credentials and numbers.
    rows = [(i, f'note {i} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and card 41111111111111{i:02}', "v", "k") for i in range(40)]
    docs = spark.createDataFrame([*rows, (50, None, None, None), (51, "", "", "")], SCHEMA)
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[50] is None and masked[51] == ""
    assert all(masked[i] == f'note {i} token = "[SECRET]" and card 41111111111111{i:02}' for i in range(40))
    assert secret_scan.mask_secrets(empty).count() == 0


def test_short_passwords_letter_keys_and_bearer_tokens_are_masked(spark):
    # Made-up credentials and numbers.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    cases = ['password = "{hunter}" ok', "PASSWORD={swordfish}", "api_key: '{abcdefghijklmnopqrstuvwx}'", '"passwd": "{a b!c}"',
             "tokenizer: fast, token = getToken(4)", *[f"Authorization: Bearer {{{key(i)}}} 41111111111111{i:02}" for i in range(40)]]
    plain = lambda c: c.replace("{", "").replace("}", "")
    docs = spark.createDataFrame([(i, plain(c), "v", "k") for i, c in enumerate(cases)], SCHEMA)
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked == {i: re.sub(r"\{.*?\}", "[SECRET]", c) for i, c in enumerate(cases)}
