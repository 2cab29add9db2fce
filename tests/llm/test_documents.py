"""Corpus jobs on small made-up documents, against plain Python versions."""

import functools
import math
import os
import random
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firnline.llm import cleaning, katz, packing
from firnline.llm.exact_dedup import exact_duplicates, without_duplicates
from firnline.llm.grammar_codec import compress
from firnline.llm.jaccard_join import clusters_of, near_duplicates, spanning_links
from firnline.llm.katz import score_texts
from firnline.llm.language_id import fit_language_model, identify_languages
from firnline.llm.license_notices import NOTICES
from firnline.llm.license_scan import find_licenses, template_bigrams
from firnline.llm.packing import pack_documents
from firnline.llm.packing_plan import packing_plan
from firnline.llm.source_mix import mix_sources
from firnline.llm.token_files import token_file_index
from firnline.llm.tokens import TextEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, row_id string, place int"


def table(spark, texts, lang=None, source=None):
    """Documents with columns whose names the jobs use themselves."""
    rows = [(i, t, lang and lang[i], source and source[i], "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_words(text):
    lower = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.fixture(scope="module")
def texts():
    """Invented words: near copies, exact copies, empty and long texts, odd white space."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 30, 200]))) for _ in range(40)]
    edited = []
    for text in base[:20] * 2:
        parts = text.split()
        for _ in range(max(1, len(parts) // 60)):
            parts[rng.randrange(len(parts))] = "Edited"
        edited.append(" ".join(parts))
    return [*base, *edited, *base[:5], None, "", "", "  \n\t ", "A  a b\tc \n", "é" * 50_000,
            "one two", "one two", "ONE two", "<|endoftext|> x", " ".join(words * 20)]


def test_exact_duplicates_with_and_without_shared_fingerprints(spark, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    want = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    for size in (16, 1):
        got = exact_duplicates(table(spark, texts), fingerprint_bytes=size).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want
    repeated = table(spark, ["a", "a", "b"]).union(table(spark, ["a", "a", "b"]))
    kept = without_duplicates(repeated)
    assert kept.columns == repeated.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a"), (2, "b")]


def test_near_duplicates_equal_all_pairs(spark, texts):
    def shingles(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert any(g != i for i, g in enumerate(group[40:80], 40))


def test_clusters_do_not_grow_along_a_chain(spark):
    holders = [{i, i + 1} for i in range(30)] + [{40, 41, 42, 43}, {41, 42, 43}, {42, 43}, {42, 44}]
    kept = spark.createDataFrame([(i, min(s)) for s in holders for i in s], "set_id long, first long")
    clusters = defaultdict(set)
    for r in clusters_of(kept).collect():
        clusters[r.cluster] |= {r.cluster, r.set_id}
    assert all(any(s <= c for c in clusters.values()) for s in holders)
    assert sorted(map(len, clusters.values())) == [2] * 30 + [3, 4]


def test_packing_places_every_token_once(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    got = pack_documents(table(spark, texts), size=64).collect()
    pieces, fill = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        fill[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == 64 for r in own[1:]) and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length]) == r.ids_crc32 for r in own)
    for places in fill.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_packing_plan_is_near_the_bound():
    lengths = np.random.default_rng(2).integers(1, 1024, 20_000)
    counts = np.bincount(lengths, minlength=1025)
    plan = packing_plan(counts)
    assert plan[:, 2].max() < 1.02 * lengths.sum() / 1024 + 1


def test_token_files_return_every_document(spark, texts):
    tokenizer, start = Tokenizer.from_file(tokenizer_path()), 0
    got = {r.doc_id: r for r in token_file_index(table(spark, texts).repartition(3)).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_words_are_tokenised_once_whatever_mark_or_line_break_follows():
    encoder = TextEncoder(tokenizer_path())
    encoder.encode(pa.array([f"new snow{mark} fell" for mark in (",", ".", "!!", ")", ".\nHere", "\nHere", "'s")]))
    assert [piece for piece in encoder.known if b"snow" in piece] == [b" snow"]


def test_pieces_are_tokenised_like_whole_texts():
    rng = random.Random(5)
    parts = ["word", "12", "\n", "\n\n", "\r\n", " ", "  ", "\t", "'s", "'", ",", "!!", "_", "é", "ß", "日本", "’",
             "<|endoftext|>", "<|", "|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    ids, rows = TextEncoder(tokenizer_path()).encode(pa.array(texts))
    whole = Tokenizer.from_file(tokenizer_path()).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(rows, rows[1:])] == [x.ids for x in whole]


def test_grammar_reads_any_place_in_a_document():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile(rng.integers(0, 9, 7), 400), np.full(501, 3), rng.integers(0, 50_000, 300)])
    ends = np.array([0, 1000, 1000, 3100, len(ids)])
    grammar = compress(ids, ends, 50_257)
    assert len(grammar.symbols) < len(ids) / 2
    for k, (a, b) in enumerate(zip([0, *ends], ends)):
        assert (grammar.read(k) == ids[a:b]).all()
        assert (grammar.read(k, 17, 40) == ids[a:b][17:57]).all()


@pytest.mark.parametrize("vocabulary", [50_257, 65_000, 80_000])
def test_grammar_leaves_no_frequent_pair(vocabulary):
    rng = np.random.default_rng(2)
    ids = np.concatenate([np.tile(rng.integers(0, vocabulary, 40), 64), [vocabulary - 1, 0] * 3, np.zeros(0, np.int64)])
    ends = np.array([1000, len(ids)])
    grammar = compress(ids, ends, vocabulary)
    assert (grammar.expand(grammar.symbols) == ids).all()
    left = Counter()
    for a, b in zip([0, grammar.ends[0]], grammar.ends):
        symbols = grammar.symbols[a:b].tolist()
        left.update(zip(symbols, symbols[1:]))
    assert max(left.values()) < 6
    assert len(compress(ids[:0], ends[:0], vocabulary).symbols) == 0


def test_languages_are_told_apart(spark):
    # Invented words with other letters for each of two made-up languages.
    rng = random.Random(8)
    made = {"xa": "aeioumnrl", "xb": "aeioukzstb"}
    langs = [rng.choice(["xa", "xb"]) for _ in range(300)]
    texts = [" ".join("".join(rng.choices(made[g], k=5)) for _ in range(25)) for g in langs]
    docs = table(spark, texts, langs)
    model = fit_language_model(docs.filter("doc_id < 200"))
    rest = identify_languages(docs.filter("doc_id >= 200"), model)
    assert rest.filter("lang_pred = lang").count() >= 98
    odd = identify_languages(table(spark, [None, "", "12 34 !?"]), model).collect()
    assert {r.lang_pred for r in odd} == {"und"}
    assert identify_languages(docs, fit_language_model(docs.limit(0))).filter("lang_pred <> 'und'").isEmpty()


def test_sources_stay_within_a_block_of_their_share(spark):
    names = ["a"] * 600 + ["b"] * 300 + [None] * 100
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.3), ("", 0.2)], "source string, weight double")
    got = mix_sources(table(spark, ["t"] * 1000, source=names), weights, block_rows=5).collect()
    assert len(got) == 1000
    slots = {r.slot: r.source for r in got}
    done, last = Counter(), min(max(r.slot for r in got if r.source == s) for s in ("a", "b", None))
    for slot in range(last):
        done[slots[slot]] += 1
        for source, share in (("a", 0.5), ("b", 0.3), (None, 0.2)):
            assert abs(done[source] - share * (slot + 1)) < 1.5


def test_shares_are_not_rounded_over_a_long_run(spark):
    weights = {"a": 0.9, "b": 0.05, "c": 0.04999, "d": 0.00001}
    names = ["a"] * 9000 + ["b"] * 500 + ["c"] * 500 + ["d"] * 3
    got = mix_sources(table(spark, ["t"] * len(names), source=names),
                      spark.createDataFrame([*weights.items()], "source string, weight double"), block_rows=1)
    slots = dict(got.select("slot", "source").collect())
    assert len(slots) == len(names)
    last = min(max(t for t, s in slots.items() if s == source) for source in "abc")
    done = Counter()
    for slot in range(last):
        done[slots[slot]] += 1
        assert all(abs(done[s] - w * (slot + 1)) < 1 + 1e-6 for s, w in weights.items())


def test_license_notices(spark):
    found = find_licenses(table(spark, [
        "Some prose.\nReleased under the MIT license!\nMore.", "licensed under cc by-nc 4.0", None, "",
        "The license was under the table, and so was the version of the work."])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "CC-BY-NC-4.0")]


def test_license_headers_in_comments_and_inside_lines(spark):
    notices = dict(reversed(NOTICES))
    header, mit = next(t for n, t in NOTICES if n == "GPL-3.0" and "redistribute" in t), notices["MIT"]
    comment = "/*\n * Copyright someone\n *\n * " + "\n * ".join(textwrap.wrap(header, 60)) + "\n *\n * More.\n */"
    texts = [comment, f"See below. {mit} Thanks to all who helped with this work over the years.",
             "The software is free to redistribute for any purpose, they said, and went home."]
    found = find_licenses(table(spark, texts)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "GPL-3.0"), (1, "MIT")}


def test_telling_words_lose_no_match(spark):
    """Every template with random words replaced, against the coefficient computed for all templates."""
    rng = random.Random(10)
    texts = []
    for _, text in NOTICES * 6:
        words = text.split()
        for _ in range(rng.randint(0, len(words) // 4)):
            words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words).replace(". ", " "))
    grams = [(name, set(template_bigrams(text))) for name, text in NOTICES]
    want = set()
    for i, text in enumerate(texts):
        own = set(template_bigrams(text))
        if own and max(2 * len(own & g) / (len(own) + len(g)) for _, g in grams) >= 0.85:
            want.add(i)
    assert {r.doc_id for r in find_licenses(table(spark, texts)).collect()} == want and 0 < len(want) < len(texts)


def test_katz_probabilities_sum_to_one(spark, texts):
    docs = table(spark, texts)
    got = {r.doc_id: r for r in score_texts(docs, docs.filter("doc_id % 3 > 0")).collect()}
    assert len(got) == len(texts) and all(r.score < 0 for r in got.values())
    assert (got[80].n_tokens, got[85].n_tokens) == (got[0].n_tokens, 1)
    words = {1: 0.1, 2: 0.4, 3: 0.3, 4: 0.2}
    pairs = [(0, 2, 9), (1, 2, 1), (1, 3, 4), (2, 1, 1), (2, 2, 2), (2, 3, 3), (2, 4, 8), (3, 4, 1)]
    seen, histories = katz._seen_probabilities(
        spark.createDataFrame(pairs, "history long, suffix long, n long"),
        spark.createDataFrame([*words.items()], "suffix long, p double"))
    gains = {(r.history, r.suffix): 10 ** r.gain for r in seen.collect()}
    for h, _, backoff in histories.collect():
        assert sum(backoff * p * gains.get((h, w), 1) for w, p in words.items()) == pytest.approx(1)


def plain_katz(learned):
    """A trigram model of lists of words as a function of a word and the two before it."""
    counts = [Counter(tuple(t[i:i + k]) for t in learned for i in range(len(t) - k + 1)) for k in (1, 2, 3)]
    del counts[0]["<s>",]
    size = sum(counts[0].values()) + len(counts[0]) + 1
    after = defaultdict(dict)
    for grams in counts[1:]:
        factors = katz.good_turing(Counter(grams.values()))
        for gram, n in grams.items():
            after[gram[:-1]][gram[-1]] = n, n * (factors[n - 1] if n <= katz.RELIABLE else 1)

    @functools.cache
    def mass(history):
        """What the seen words are divided by, and the back-off weight."""
        seen = after[history].items()
        total, kept = sum(n for _, (n, _) in seen), sum(k for _, (_, k) in seen)
        total += min(n for _, (n, _) in seen) > katz.RELIABLE
        return total, (1 - kept / total) / (1 - sum(chance(w, history[1:]) for w, _ in seen))

    def chance(word, history):
        if not history:
            return (counts[0][word,] + 1) / size
        if history not in after:
            return chance(word, history[1:])
        total, backoff = mass(history)
        return after[history][word][1] / total if word in after[history] else backoff * chance(word, history[1:])

    return chance


def test_katz_scores_do_not_depend_on_what_tasks_hold(spark, texts, monkeypatch):
    docs = table(spark, texts)
    training = docs.filter("doc_id % 3 > 0")
    learned = [w for i, t in enumerate(texts) if i % 3 for w in [*plain_words(t), None]]
    counts = Counter(learned)
    chance = plain_katz([["<s>", *plain_words(t), None] for i, t in enumerate(texts) if i % 3])
    scores = []
    for at_hand in (0, 40, 1 << 20):
        monkeypatch.setattr(katz, "AT_HAND", at_hand)
        got = {r.doc_id: r for r in score_texts(docs, training).collect()}
        for i, text in enumerate(texts):
            words = [*plain_words(text), None]
            assert (got[i].n_known, got[i].train_tokens) == (sum(w in counts for w in words), len(learned))
            assert got[i].base_score == pytest.approx(
                sum(math.log10((counts[w] + 1) / (len(learned) + len(counts) + 1)) for w in words))
        scores.append([got[i].score for i in range(len(texts))])
    for text, score in zip(texts, scores[0]):
        words = ["<s>", *plain_words(text), None]
        assert score == pytest.approx(sum(math.log10(chance(words[i], tuple(words[max(0, i - 2):i])))
                                          for i in range(1, len(words))))
    assert scores[0] == pytest.approx(scores[1]) and scores[0] == pytest.approx(scores[2])


def test_katz_scores_do_not_depend_on_how_words_are_spread(spark, texts, monkeypatch):
    docs = table(spark, texts + texts[:9])
    expected = [r.score for r in score_texts(docs, docs.filter("doc_id % 3 > 0")).orderBy("doc_id").collect()]
    monkeypatch.setattr(katz, "SPREAD", 20)
    monkeypatch.setattr(katz, "PART_WORDS", 10)
    for training in (docs.filter("doc_id % 3 > 0"), F.col("doc_id") % 3 > 0):
        got = [r.score for r in score_texts(docs, training).orderBy("doc_id").collect()]
        assert got == pytest.approx(expected)


def test_katz_cells_take_little_memory_for_each_word(monkeypatch):
    """Made-up texts of numbers, most of whose triples occur once."""
    monkeypatch.setattr(katz, "CELLS", 1)
    rows = np.random.default_rng(5).zipf(1.3, (1000, 499)) % 20_000
    texts = pa.array([" ".join(map(str, row)) for row in rows.tolist()])
    terms, n = np.unique(katz._with_ends(texts)[0], return_counts=True)
    kept = terms != katz.START
    nothing = np.zeros(0, np.uint64)
    cells = katz.Cells(terms[kept], n[kept], nothing, 3, 10**6, 1)
    marks = np.full(len(texts), katz.LEARNED | katz.SCORED, np.int32)
    sent = [*cells.send([pa.RecordBatch.from_arrays([texts, pa.array(range(len(texts))), pa.array(marks)],
                                                    ["text", "text_key", "marks"])], True)]
    tracemalloc.start()
    try:
        scores = [*cells.score(iter(sent), [katz.good_turing({})] * 2, katz.Values(nothing, np.zeros(0)))]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sum(b["n_tokens"].to_pylist()) for b in scores) == 500_000
    assert most < 100 * 500_000


@pytest.mark.parametrize("job", [
    exact_duplicates, without_duplicates, near_duplicates, pack_documents, token_file_index, mix_sources,
    find_licenses, lambda docs: score_texts(docs.select("doc_id", "text"), docs)])
def test_empty_tables_and_missing_values(spark, job):
    docs = table(spark, [])
    assert job(docs).count() == 0
    nothing = docs.union(spark.range(3).select(*[F.lit(None) for _ in docs.columns]))
    assert job(nothing).count() >= 0


def test_pipeline_stages_keep_the_columns(spark, texts, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    langs = ["xa"] * len(texts)
    table(spark, texts, langs, ["s"] * len(texts)).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    docs = spark.read.parquet(os.path.join(tmp_path, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == before.columns and 0 < docs.count() <= before.count()


def test_packed_sequences_follow_the_mixture(spark, tmp_path, monkeypatch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    monkeypatch.setattr(packing, "STRETCH", 100)
    # Made-up texts: those of source a are longer, so that packing by length alone would part the sources.
    names = ["a", "b"] * 500
    docs = table(spark, ["one two three " * (90 if s == "a" else 20) for s in names], source=names)
    path = os.path.join(tmp_path, "mixed")
    corpus_pipeline.source_mix(spark, docs, "").write.parquet(path)
    got = corpus_pipeline.packing(spark, spark.read.parquet(path), "").collect()
    assert sorted(r.doc_id for r in got) == list(range(1000))
    fill = Counter()
    for r in got:
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 1024 and sorted(fill) == list(range(len(fill)))
    done = Counter()
    for n, r in enumerate(sorted(got, key=lambda r: r.sequence_id), 1):
        done[names[r.doc_id]] += 1
        assert abs(done["a"] - n / 2) <= 66


def test_stages_keep_columns_with_any_names(spark):
    """Names that the stages use themselves, made up values; null and empty texts of one id are the same."""
    names = ["language", "score", "lang_pred", "number", "bucket", "block", "slot", "prediction", "document", "row"]
    texts = ["the cat sat on the mat with that hat", "der Hund und die Katze sind nicht da"] * 60
    docs = spark.createDataFrame(
        [(i, t, "ab"[i % 2], "xyz"[i % 3], *[f"{i} {n}" for n in names]) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names))
    want = sorted(map(tuple, docs.collect()))
    for stage in (cleaning.with_known_language, cleaning.in_mixed_order):
        got = stage(docs)
        assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == want
    mixed = mix_sources(docs)
    assert mixed.columns == [c for c in docs.columns if c not in ("block", "slot")] + ["block", "slot"]
    assert len({r.slot for r in mixed.collect()}) == 9
    assert without_duplicates(table(spark, [None]).union(table(spark, [""]))).count() == 1
    assert cleaning.with_known_language(docs.limit(0)).count() == cleaning.in_mixed_order(docs.limit(0)).count() == 0


def test_spanning_links_join_what_all_links_join():
    rng = np.random.default_rng(9)
    for share in (0, 0.02, 0.1, 1):
        similar = rng.random((40, 60)) < share
        rows, columns = spanning_links(similar)
        assert len(rows) <= 99 and similar[rows, columns].all()

        def groups(i, j):
            group = list(range(100))
            for a, b in zip(i, j + 40):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
            return [group.index(g) for g in group]

        assert groups(rows, columns) == groups(*np.nonzero(similar))
