"""Secrets, ranked search and spelling variants against plain Python versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from firnline.llm import lexical_search
from firnline.llm.format_grammar import Grammar
from firnline.llm.lexical_search import index_documents, search_documents
from firnline.llm.secret_scan import Formats, document_secrets, learn_formats, scan_secrets
from firnline.llm.spelling import one_edit_pairs, spelling_variants

SCHEMA = "doc_id long, text string, n long, secrets string, term long"


def table(spark, texts):
    """Documents with columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)


# All credentials in these tests are made up.

def hex_key(rng):
    return "".join(rng.choices("0123456789abcdef", k=24))


@pytest.fixture(scope="module")
def secret_texts():
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 12))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(80)]
    return [f'{t} Token: "{hex_key(rng)}" {t}' for t in texts]


def test_rules_find_what_they_describe(spark, tmp_path):
    texts = [None, "", "é PassWd = 'abc.defg1' x", "token=secret = abcdefgh", "api key=abcdefgh apikey:short",
             "AKIAABCDEFGHIJKL AKIAabc AKIASHORT", "f" * 31 + " " + "0a" * 16 + "g", "to\u212aen = abcdefgh",
             "x" * 100_000 + " secret:" + "ab" * 20]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    # "token=secret" has a value of six letters, and uses up the second name.
    spans = {2: "assign:2:21", 5: "access:0:16", 6: "hex:32:64",
             8: "assign:100001:100048,hex:100008:100048"}
    for i in range(len(texts)):
        want = spans.get(i, "")
        assert got[i].spans == want
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [want.count(k) for k in ("assign", "access", "hex")]


def test_learned_formats_find_unnamed_keys_only(spark, secret_texts):
    formats = learn_formats(table(spark, secret_texts))
    assert list(formats.grammars) == ["assign"]
    rng = random.Random(2)
    key = hex_key(rng)
    plain = [re.sub("Token.*?\" ", "", t) for t in secret_texts]
    docs = table(spark, [f"here {key}.", *plain, key[:-3], "20240131 192.168.100.200 someone@example.com", None])
    rows = scan_secrets(docs, formats).collect()
    assert sorted(docs.columns) == sorted(rows[0].asDict())
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in rows if r.secrets}
    assert found == {0: [(5, 29, "format", key)]}
    assert scan_secrets(docs.limit(0), formats).count() == 0
    assert learn_formats(docs.limit(0)).grammars == {} and Formats().evidence("abcdefgh") == -math.inf


def test_grammar_keeps_the_format_of_its_examples():
    rng = random.Random(3)
    keys = {f"id-{rng.choice('AB')}{rng.randrange(10**6):06}" for _ in range(500)}
    grammar = Grammar(keys)
    assert len(grammar.stops) == 11  # one state for each depth
    total = sum(math.exp(grammar.log_likelihood(k)) for k in keys) / len(keys)
    assert math.isclose(total, 0.5e-6, rel_tol=0.2)
    for other in ("id-A12345", "id-A1234567", "id-Ax23456", ""):
        assert grammar.log_likelihood(other) == -math.inf
    assert grammar.log_likelihood("xd-A123456") == -math.inf


def plain_ranking(texts, queries, k):
    split = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for t in [*texts, *queries]]
    docs, asked = split[:len(texts)], split[len(texts):]
    n_docs, n_terms = sum(map(bool, docs)), sum(d.total() for d in docs)
    df = Counter(t for d in docs for t in d)
    rows = []
    for item, terms in enumerate(asked):
        scores = []
        for i, d in enumerate(docs):
            m = 10 + 90 * d.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * d[t] // (1000 * d[t] + 8 * m)) for t in terms if t in d)
            scores += [(-score, i)] * (score > 0)
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 3000])
def test_search_equals_scoring_every_document(spark, monkeypatch, block_bytes):
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(400)] + ["É", "été", "ABC"])
    chance = 1 / np.arange(1, len(words) + 1)
    chance /= chance.sum()
    texts = [" ".join(rng.choice(words, rng.integers(1, 60), p=chance)) for _ in range(1500)]
    texts += [None, "", " .,; ", *texts[:30], "w7 " * 30_000, "w1"]
    queries = [" ".join(rng.choice(words, n, p=chance)) for n in (1, 3, 10, 40, 40)] + [None, "", "unheard", "w1 W1"]
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "WINDOW", 64)
    items = spark.createDataFrame([(i, q, 5) for i, q in enumerate(queries)], "item_id long, text string, rank int")
    index = index_documents(table(spark, texts))
    got = sorted(tuple(r) for r in search_documents(index, items, 7).collect())
    assert got == plain_ranking(texts, queries, 7)
    assert search_documents(index, items.limit(0)).count() == 0
    assert search_documents(index_documents(table(spark, texts).limit(0)), items).count() == 0


def test_one_block_search_skips_nothing_that_counts():
    """Places and values drawn at random; block and window sizes as in use."""
    rng = np.random.default_rng(5)
    for _ in range(30):
        lists = []
        for share in rng.choice([0.001, 0.01, 0.2, 0.7], 8):
            places = np.flatnonzero(rng.random(5000) < share)
            if len(places):
                lists.append((places, rng.integers(1, rng.choice([10, 1000]), len(places))))
        whole = np.zeros(5000, np.int64)
        for places, gains in lists:
            whole[places] += gains
        ids = rng.permutation(5000)
        best = lexical_search.Best(10, np.zeros(0, np.int64), np.zeros(0, np.int64))
        lexical_search.search_block(lists, ids, best)
        order = np.lexsort((ids, -whole))[:10]
        assert best.scores.tolist() == whole[order].tolist() and best.doc_ids.tolist() == ids[order].tolist()


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_pairs_of_the_composition_are_those_one_edit_apart():
    rng = random.Random(6)
    for length in (1, 2, 5):
        short = sorted({"".join(rng.choices("aab", k=length)) for _ in range(40)})
        longer = sorted({"".join(rng.choices("aab", k=length + 1)) for _ in range(40)})
        got = Counter(frozenset(p) for p in one_edit_pairs(short, longer))
        want = {frozenset((a, b)) for a in short for b in [*short, *longer] if near(a, b)}
        assert set(got) == want and set(got.values()) <= {1}


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(7)
    base = ["".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(60)]
    words = []
    for word in base:
        words += [word] * rng.choice([5, 40, 300])
        for _ in range(6):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "a", word[at] + "b"]) + word[at + 1:]] * rng.choice([2, 5, 8, 60])
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    long = "é" * 3000
    texts += [None, "", "12 --", f"{long} {long}X-{long}x, " * 5, "ABCABC Éabcabc éabcabc " * 6]
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{6,}", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if n >= 5}
    links = defaultdict(list)
    for a in counts:
        links[a] = sorted((-counts[b], b) for b in counts if near(a, b))
    form = {a: x[0][1] for a, x in links.items() if x and -x[0][0] >= 5 * counts[a]}
    want = set()
    for a, n in counts.items():
        root = a
        while root in form:
            root = form[root]
        want.add((a, form.get(a), root, n, len(links[a]), counts.get(form.get(a))))
    rows = [tuple(r) for r in spelling_variants(table(spark, texts)).collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert len({r[2] for r in rows}) < len(rows) and any(form.get(f) for f in form.values())
    assert spelling_variants(table(spark, texts).limit(0)).count() == 0
