"""Grouping of spelling variants: words of a corpus that are one letter apart.

The words form an acceptor, the smallest automaton that reads exactly them.
Composing it with a transducer that makes one edit, and with itself again, gives
an automaton that reads the pairs of words one edit apart.  An edit leaves
either the first or the second half of a word as it is, so the pairs fall into
many small parts: each part holds the words that share one half, which is where
its acceptors start, and its tasks compose only what may follow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.llm.tables import stored

#: Different words that a task counts before it passes the counts on.
COUNTED = 1 << 18


def count_words(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """word and n for all words of at least ``least_length`` letters in ``docs`` (text).

    Letters are A-Z, a-z and the characters U+00C0 to U+00FF; A-Z count as a-z.
    """
    # Each character is one byte here; those beyond U+00FF become question marks.
    word = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % least_length)

    def passed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
            ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(word.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) >= COUNTED:
                    yield passed_on(counts)
                    counts.clear()
        yield passed_on(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def acceptor(words: list[str]) -> dict:
    """The first state of the smallest automaton for sorted, different words of one length.

    A state maps each letter that it reads to the next state.  States from which
    the same endings follow are one object.
    """
    states: dict[tuple, dict] = {}
    path, last = [{}], ""
    for word in [*words, ""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            state = path.pop()
            path[-1][last[len(path) - 1]] = states.setdefault(tuple((a, id(s)) for a, s in state.items()), state)
        path += [{} for _ in range(len(word) - shared)]
        last = word
    return path[0]


def _common(one: dict, other: dict, not_first: str = "") -> Iterator[str]:
    """Endings that both states read, without those that begin with ``not_first``."""
    open_pairs = [(one, other, "")]
    while open_pairs:
        one, other, read = open_pairs.pop()
        if not one:
            yield read
        for letter in one.keys() & other.keys():
            if read or letter != not_first:
                open_pairs.append((one[letter], other[letter], read + letter))


def one_edit_pairs(words: list[str], longer: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs one edit apart, each once: two of ``words``, or one of them and one of ``longer``.

    Both lists are sorted; ``words`` have one length and ``longer`` one letter more.
    """
    if not words:
        return
    start = acceptor(words)
    states = [(start, "")]
    while states:
        state, read = states.pop()
        moves = list(state.items())
        for i, (a, after_a) in enumerate(moves):
            states.append((after_a, read + a))
            for b, after_b in moves[i + 1:]:
                for rest in _common(after_a, after_b):
                    yield read + a + rest, read + b + rest
    pairs = [(start, acceptor(longer), "")] if longer else []
    while pairs:
        state, other, read = pairs.pop()
        for b, after_b in other.items():
            # Of equal letters in a row, the last one counts as inserted.
            for rest in _common(state, after_b, b):
                yield read + rest, read + b + rest
            if b in state:
                pairs.append((state[b], after_b, read + b))


def _parts(words: DataFrame, least_length: int) -> DataFrame:
    """Each word in the parts where its neighbours of equal, smaller and greater length can be.

    ``size`` is the length of a part's shorter words.  They share their first
    half (``at_start``) or their second half, and ``rest`` is the other half.
    """
    def part(size: str, extra: int) -> str:
        half = f"({size}) div 2"
        first = f"substring(word, 1, cast({half} as int))"
        after_first = f"substring(word, cast({half} + 1 as int))"
        head = f"substring(word, 1, cast({half} + {extra} as int))"
        after_head = f"substring(word, cast({half} + {extra + 1} as int))"
        return (f"struct({size} as size, true as at_start, {first} as shared, {after_first} as rest), "
                f"struct({size} as size, false as at_start, {after_head} as shared, {head} as rest)")

    return words.select("n", F.expr(f"inline(array({part('length(word)', 0)}, {part('length(word) - 1', 1)}))")
                        ).filter(F.col("size") >= least_length)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, str, dict[str, int]]]:
    """Rows (size, at_start, shared, rest, n) that follow one another with equal first three values."""
    key, members = None, {}
    for batch in batches:
        for size, at_start, shared, rest, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (size, at_start, shared) != key:
                if len(members) > 1:
                    yield *key, members
                key, members = (size, at_start, shared), {}
            members[rest] = n
    if len(members) > 1:
        yield *key, members


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and part how many neighbours it has there, and the most frequent of them."""
    rows: list[tuple[str, int, int, str]] = []

    def passed_on() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
            ["word", "n_near", "form_n", "form"])

    for size, at_start, shared, members in _groups(batches):
        length = size - len(shared)
        words = [w for w in members if len(w) == length]
        near: dict[str, list] = {}
        for pair in one_edit_pairs(words, [w for w in members if len(w) > length]):
            if not at_start and pair[1].startswith(pair[0]):
                continue  # These two also share their first half, and are found there.
            for word, other in (pair, pair[::-1]):
                found = near.setdefault(word, [0, 0, ""])
                found[0] += 1
                if (-members[other], other) < (-found[1], found[2]):
                    found[1:] = members[other], other
        before, after = (shared, "") if at_start else ("", shared)
        rows += [(before + word + after, n, most, before + other + after) for word, (n, most, other) in near.items()]
        if len(rows) > 10_000:
            yield passed_on()
            rows.clear()
    yield passed_on()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root for all rows of ``forms`` (word, form): the last word on its way from form to form."""
    # Each round doubles the length of the way that is known.
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"), "spelling_roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, dominance: int = 5) -> DataFrame:
    """All words of ``docs`` (text) with the more usual spelling that each may stand for.

    Takes words of at least ``least_length`` letters and ``least_count`` occurrences.
    Two are near if one inserted, deleted or replaced letter turns one into the other.
    The form of a word is its most frequent near word (of equals the first in order of
    characters), if that occurs at least ``dominance`` (over 1) times as often.

    Returns word, form, root (the last word on the way from form to form, or the
    word itself), n, n_near and form_n (the count of the form).  Null and empty texts have no words,
    repeated rows count each time, and columns other than text are not read.
    """
    words = stored(count_words(docs, least_length).filter(F.col("n") >= least_count), "vocabulary")
    key = ("size", "at_start", "shared")
    near = (_parts(words, least_length).select(*key, "rest", "n").repartition(*key)
            .sortWithinPartitions(*key, "rest")
            .mapInArrow(_near_words, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max("form_n").alias("form_n"),
                                 F.min_by("form", F.struct(-F.col("form_n"), "form")).alias("form")))
    usual = F.col("form_n") >= dominance * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")),
        "near_words")
    return found.join(_roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
