"""Scoring text with a Katz back-off model of word trigrams.

A text is its words between a start and an end.  For a history h the probability
of a seen word is its Good-Turing discounted count over the count of h; the mass
left over goes to the unseen words in proportion to their probability after the
shorter history h', with a weight that makes the sum exactly one:

    P(w | h) = d(c(h, w)) * c(h, w) / c(h)          if c(h, w) > 0
               backoff(h) * P(w | h')               otherwise

Without a history each word has one more than its count, and one unknown word
has the rest.  The log probability of a text is then a sum over all its words,
pairs and triples: each adds what having been seen gains over backing off, and
its own back-off weight as a history.

Every word, pair and triple is counted.  All that is known about the words after a
history is needed only where its last word stands, so each word of a text goes, with
the words before it, to the cell of the word right before it.  A cell counts its runs,
works out their values and scores its part of each text.  Words travel as short numbers,
by frequency; the rare ones, whose counts no task holds, are looked up for the cells
that need them.  A history word too frequent for one cell is spread over all, and its
pairs are counted across them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.llm.tables import free_name, held_out, read_table, stored
from firnline.llm.text_arrays import mix, slices, text_bytes, word_hashes

#: Stand for the start and the end of a text among the word hashes.
START, END = np.uint64(0xBB67AE8584CAA73B), np.uint64(0x6A09E667F3BCC909)
#: Most words whose counts every task holds (24 bytes each).
AT_HAND = 1 << 20
#: Words that occur more often are spread over all cells as histories.
SPREAD = 1 << 20
#: Number of cells.  Each returns sums for nearly every text, so more of them would take more disk.
CELLS = 48
#: Words that a cell counts together; it goes through larger numbers in parts.
PART_WORDS = 1 << 22
#: Words that a cell looks at together.
CHUNK = 1 << 18
#: Marks of a text beside its place in a slice: its words are learned, it is to be scored.
LEARNED, SCORED = 1 << 30, 1 << 29
#: Counts above this are not discounted.
RELIABLE = 5
_XX = [np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                              0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def joint_hashes(*columns: np.ndarray) -> np.ndarray:
    """Spark's xxhash64 of columns of 64-bit values."""
    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    h = np.full(len(columns[0]), 42, np.uint64)
    for x in columns:
        h = (h + _XX[4] + np.uint64(8)) ^ turned(x * _XX[1], 31) * _XX[0]
        h = turned(h, 27) * _XX[0] + _XX[3]
        h = (h ^ h >> np.uint64(33)) * _XX[1]
        h = (h ^ h >> np.uint64(29)) * _XX[2]
        h = h ^ h >> np.uint64(32)
    return h


def _with_ends(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all rows between START and END, and where each row begins (and the last ends)."""
    words, ends = word_hashes(*text_bytes(column))
    terms = np.insert(words, np.column_stack([ends[:-1], ends[1:]]).ravel(), np.tile([START, END], len(ends) - 1))
    return terms, ends + 2 * np.arange(len(ends))


def _count_words(texts: DataFrame) -> DataFrame:
    """How often each word (term) and END occur in ``texts`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, n = np.unique(_with_ends(batch.column(0))[0], return_counts=True)
            kept = terms != START
            yield pa.RecordBatch.from_arrays([pa.array(terms[kept].view(np.int64)), pa.array(n[kept])], ["term", "n"])

    return texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def good_turing(count_of_counts: dict[int, int]) -> list[float]:
    """Discount factors for counts 1 to RELIABLE.

    Where a corpus is too small for Good-Turing estimates, half an occurrence
    is taken off each count instead.
    """
    n = [0, *(count_of_counts.get(r, 0) for r in range(1, RELIABLE + 2))]
    if all(n[1:]):
        top = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        found = [((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if top != 1 else 0
                 for r in range(1, RELIABLE + 1)]
        if all(0 < d < 1 for d in found):
            return found
    return [(r - 0.5) / r for r in range(1, RELIABLE + 1)]


def _seen_probabilities(grams: DataFrame, shorter: DataFrame,
                        discounts: list[float] | None = None) -> tuple[DataFrame, DataFrame]:
    """Probabilities of the last words of ``grams`` (history, suffix, n) after their histories.

    ``shorter`` (suffix, p) has those after the history without its first word.
    ``discounts`` are those of ``good_turing``, by default for the counts of ``grams``.
    Returns (history, suffix, n, chance, gain), where gain is what having been seen
    adds to the log10 probability, and (history, total, backoff).
    """
    if discounts is None:
        discounts = good_turing(dict(grams.filter(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect()))
    factors = F.array(*map(F.lit, discounts))
    seen = grams.join(shorter, "suffix").withColumn(
        "kept", F.col("n") * F.coalesce(F.get(factors, F.least("n", F.lit(RELIABLE + 1)).cast("int") - 1), F.lit(1.0)))
    sums = seen.groupBy("history").agg(F.sum("n").alias("total"), F.sum("kept").alias("kept"),
                                       F.sum("p").alias("covered"),
                                       (F.min("n") > RELIABLE).alias("certain"))
    # With every word seen nothing is held back; with reliable counts only, one occurrence is.
    full = F.col("covered") > 1 - 1e-9
    sums = stored(sums.select(
        "history", full.alias("full"),
        (F.col("total") + (F.col("certain") & ~full).cast("long")).alias("total"),
        F.when(full, 1.0).otherwise(
            (1 - F.col("kept") / (F.col("total") + F.col("certain").cast("long"))) / (1 - F.col("covered"))
        ).alias("backoff")), "histories")
    chance = F.when(F.col("full"), F.col("n")).otherwise(F.col("kept")) / F.col("total")
    seen = seen.join(sums, "history").select(
        "history", "suffix", "n", chance.alias("chance"),
        (F.log10(chance) - F.log10("backoff") - F.log10("p")).alias("gain"))
    return seen, sums.select("history", "total", "backoff")


def _chances(histories: np.ndarray, n: np.ndarray, shorter: np.ndarray, discounts: list[float]) -> np.ndarray:
    """The log10 probabilities of runs that occur ``n`` times, as ``_seen_probabilities`` has them.

    ``histories`` are small numbers; ``shorter`` has the log10 probabilities of the runs without their first words.
    """
    seen, size = n > 0, int(histories.max(initial=0)) + 1
    which, n = histories[seen], n[seen]
    total, covered = np.bincount(which, n, size), np.bincount(which, 10 ** shorter[seen], size)
    certain = (total > 0) & (np.bincount(which[n <= RELIABLE], minlength=size) == 0)
    kept = n * np.append(discounts, 1.0)[np.minimum(n, RELIABLE + 1) - 1]
    full = covered > 1 - 1e-9
    total += certain & ~full
    # Where nothing was seen, the shorter history has all the mass.
    alone = full | (total == 0)
    backoff = np.ones(size)
    np.divide(1 - np.bincount(which, kept, size) / np.maximum(total, 1), 1 - covered, out=backoff, where=~alone)
    kept = np.where(full[which], n, kept)
    kept /= total[which]
    found = np.log10(backoff)[histories]
    found += shorter
    found[seen] = np.log10(kept, out=kept)
    return found


def _grouped(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of 32-bit numbers: an order that sorts them, where each begins, and which one each row has."""
    keys = a.astype(np.uint64)
    keys <<= np.uint64(32)
    keys |= b
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    del keys
    which = np.empty(len(order), np.uint32)
    which[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return order, np.flatnonzero(new), which


@dataclass
class Values:
    """A value for each of some terms, which are sorted."""

    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, values: np.ndarray) -> Values:
        order = np.argsort(terms)
        return cls(terms[order], values[order])

    def find(self, terms: np.ndarray, default: float = 0) -> np.ndarray:
        """The values of ``terms``, or the default."""
        if not len(self.terms):
            return np.full(len(terms), default, self.values.dtype)
        # Sorted terms are found faster, as neighbours lie close together.
        order = np.argsort(terms)
        terms = terms[order]
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        found = np.empty(len(terms), self.values.dtype)
        found[order] = np.where(self.terms[at] == terms, self.values[at], default)
        return found


def _split_frequent(table: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """At most ``most`` frequent terms of ``table`` (term, n) with their counts, and the table of the others.

    The border is a count that no term of the first part falls below.  It is read
    from a histogram with sixteen steps to each doubling of the count.
    """
    step = F.floor(F.log2("n") * 16)
    least, room = None, most
    for row in table.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.step
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), table
    found = table.filter(step >= least).toArrow().sort_by([("n", "descending"), ("term", "ascending")])
    return found["term"].to_numpy().view(np.uint64), found["n"].to_numpy(), table.filter(step < least)


@dataclass
class Words:
    """Words of texts with those before them, as numbers in the list ``known``.

    Numbers take half the room of hashes and tell runs apart exactly.
    """

    known: np.ndarray
    #: By distance: the words, then those right before them, and so on.
    numbers: np.ndarray
    #: LEARNED and SCORED, and the place of the text in ``keys``.
    marks: np.ndarray
    keys: np.ndarray

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of two words, of three and so on: what is known of the distinct ones, and which one each word ends.

        That is where one of them stands, the number of the run without its first
        word, and how often it occurs in learned texts.
        """
        learned, which = (self.marks & LEARNED) > 0, self.numbers[0]
        for before in self.numbers[1:]:
            order, starts, longer = _grouped(which, before)
            n = np.add.reduceat(learned[order], starts, dtype=np.int32) if len(starts) else np.zeros(0, np.int32)
            first = order[starts].astype(np.uint32)
            del order, starts
            # Runs that begin before their text are none.
            n[self.known[before[first]] == 0] = 0
            shorter, which = which[first], longer
            del longer
            yield first, shorter, n, which


@dataclass
class Cells:
    """Sends the words of texts, with those before them, to cells, and counts and scores them there."""

    frequent: np.ndarray
    counts: np.ndarray
    spread: np.ndarray
    order: int
    tokens: int
    parts: int

    @cached_property
    def places(self) -> Values:
        """Where the frequent words stand."""
        return Values.of(self.frequent, np.arange(len(self.frequent)))

    def send(self, batches: Iterator[pa.RecordBatch], scoring: bool) -> Iterator[pa.RecordBatch]:
        """Blocks of the words of texts (text, text_key, marks), with their keys if they are for ``scoring``."""
        for batch in slices(batches):
            terms, ends = _with_ends(batch.column(0))
            keys, marks = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            at = np.flatnonzero(terms != START)
            rows = rows[at]
            # 0 stands for no word, before a text begins.
            inside = [at - k >= ends[rows] for k in range(max(self.order, 3))]
            words = [np.where(x, terms[at - k], np.uint64(0)) for k, x in enumerate(inside)]
            places = self.places.find(terms, -1)
            places = [np.where(x, places[at - k], -1) for k, x in enumerate(inside[:self.order])]
            cell = (self._meeting(words) % np.uint64(CELLS)).astype(np.int64)
            # Equal pairs of a cell stand together, which also packs well.
            order = np.argsort(cell << 44 | places[1] + 1 << 22 | places[0] + 1 if self.order > 1 else cell)
            bounds = np.append(0, np.cumsum(np.bincount(cell, minlength=CELLS)))
            places = [np.where(x < 0, len(self.frequent), x) for x in places]
            sent = []
            for c in np.flatnonzero(np.diff(bounds)).tolist():
                mine = order[bounds[c]:bounds[c + 1]]
                sent.append((c, 0, *self._block([w[mine] for w in words[:self.order]], [x[mine] for x in places],
                                                marks[rows[mine]], rows[mine], keys if scoring else keys[:0])))
            yield _blocks(sent)

    def _meeting(self, words: list[np.ndarray]) -> np.ndarray:
        """A hash that is the same for all runs that have to be counted together."""
        found, wide = mix(words[1]), np.isin(words[1], self.spread)
        second = np.where(words[2] > 0, words[2], words[0]) if self.order > 2 else words[0]
        found[wide] = mix(found[wide] ^ second[wide])
        return found

    def _block(self, words: list[np.ndarray], places: list[np.ndarray], marks: np.ndarray, texts: np.ndarray,
               keys: np.ndarray) -> tuple[int, int, int, bytes]:
        """Words by distance, packed, and the numbers that tell how to unpack them."""
        numbers = np.concatenate(places).astype(np.uint32)
        rare = numbers >= len(self.frequent)
        others, which = np.unique(np.concatenate(words)[rare], return_inverse=True)
        numbers[rare] = len(self.frequent) + which
        if len(keys):
            here = np.bincount(texts, minlength=len(keys)) > 0
            keys, marks = keys[here], marks | (np.cumsum(here) - 1)[texts]
        return len(marks), len(others), len(keys), _packed(
            [_planes(numbers), _planes(marks.astype(np.uint32)), others, keys])

    def in_parts(self, blocks: Iterator[tuple]) -> Iterator[Words]:
        """The words of a cell, or of one part of it after the other, with all runs that are counted together.

        Parts wait in a temporary file, so that a task holds one of them, however large its cell is.
        All ``blocks`` are read before the first part is given.
        """
        if self.parts == 1:
            yield self.read([*blocks])
            return
        parts, some = [[] for _ in range(self.parts)], []
        with TemporaryFile() as file:
            for block in chain(blocks, [None]):
                if block:
                    some.append(block)
                if not some or block and sum(n for n, *_ in some) < CHUNK:
                    continue
                found = self.read(some)
                words, texts = [found.known[x] for x in found.numbers], (found.marks & SCORED - 1).astype(np.int64)
                together = self._meeting(words) if self.order > 1 else words[0]
                part = (together // np.uint64(CELLS) % np.uint64(self.parts)).astype(np.int64)
                for i in np.unique(part).tolist():
                    mine = np.flatnonzero(part == i)
                    *sizes, packed = self._block([w[mine] for w in words], [x[mine] for x in found.numbers],
                                                 found.marks[mine] & (LEARNED | SCORED), texts[mine], found.keys)
                    parts[i].append((*sizes, file.tell(), len(packed)))
                    file.write(packed)
            for part in parts:
                held = []
                for *sizes, at, size in part:
                    file.seek(at)
                    held.append((*sizes, file.read(size)))
                yield self.read(held)

    def read(self, blocks: list[tuple]) -> Words:
        """The words of many blocks, which it empties."""
        size, at, rare, texts = sum(n for n, *_ in blocks), 0, len(self.frequent), 0
        numbers, marks = np.empty((self.order, size), np.uint32), np.empty(size, np.uint32)
        words, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        while blocks:
            n, others, held, block = blocks.pop()
            found, flags, *more = _unpacked(
                block, (np.uint8, 4 * n * self.order), (np.uint8, 4 * n), (np.uint64, others), (np.int64, held))
            found = _from_planes(found)
            found[found >= len(self.frequent)] += np.uint32(rare - len(self.frequent))
            numbers[:, at:at + n] = found.reshape(self.order, n)
            marks[at:at + n] = _from_planes(flags) + np.uint32(texts)
            words.append(more[0])
            keys.append(more[1])
            at, rare, texts = at + n, rare + others, texts + held
        # Blocks number the words that are not at hand each for itself.
        others, which = np.unique(np.concatenate(words), return_inverse=True)
        for column in numbers:
            outside = np.flatnonzero(column >= len(self.frequent))
            column[outside] = len(self.frequent) + which[column[outside] - len(self.frequent)]
        return Words(np.append(self.frequent, others), numbers, marks, np.concatenate(keys))

    def survey(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a cell cannot settle alone, by kind: counts of counts, words not at hand and pairs of spread words."""
        for words in self.in_parts(_text_blocks(batches, {})):
            last = words.numbers[0]
            rare = words.known[np.unique(last[last >= len(self.frequent)])]
            yield _survey_rows(RARE, np.zeros_like(rare), rare, np.zeros(len(rare), np.int64))
            for size, (first, _, n, _) in enumerate(words.runs(), 2):
                if size == 2:
                    histories = words.known[words.numbers[1][first]]
                    wide = np.isin(histories, self.spread)
                    yield _survey_rows(PAIR, histories[wide], words.known[last[first[wide]]], n[wide])
                    n = n[~wide]
                times = np.bincount(n[n <= RELIABLE + 1], minlength=RELIABLE + 2)[1:]
                yield _survey_rows(TIMES, np.full(len(times), size), np.arange(1, len(times) + 1), times)

    def score(self, batches: Iterator[pa.RecordBatch], discounts: list[list[float]],
              backoffs: Values) -> Iterator[pa.RecordBatch]:
        """The part of each text's sums that belongs to this cell."""
        others = {RARE: [], PAIR: []}
        rare = pairs = None
        for words in self.in_parts(_text_blocks(batches, others)):
            if rare is None:
                rare, pairs = (Values.of(*map(np.concatenate, zip(
                    (np.zeros(0, np.uint64), np.zeros(0)),
                    *(_unpacked(block, (np.uint64, n), (np.float64, n)) for n, _, _, block in others.pop(kind)))))
                    for kind in (RARE, PAIR))
            counts = np.append(self.counts, rare.find(words.known[len(self.frequent):]))
            chances, which = self._chances(words, counts, pairs, discounts, backoffs)
            yield from slices([_text_sums(words, counts, chances, which)], 1 << 15)

    def _chances(self, words: Words, counts: np.ndarray, pairs: Values, discounts: list[list[float]],
                 backoffs: Values) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probabilities of the distinct runs of all words at hand, and which of them each word ends."""
        chances, which = np.log10(counts + 1) - np.log10(self.tokens), words.numbers[0]
        for size, (first, shorter, n, which) in enumerate(words.runs(), 2):
            shorter, histories = chances[shorter], words.numbers[1][first]
            if size == 2:
                terms = words.known[histories]
                wide = np.flatnonzero(np.isin(terms, self.spread))
                n[wide] = 0
            for before in words.numbers[2:size]:
                histories = _grouped(histories, before[first])[2]
            chances = _chances(histories, n, shorter, discounts[size - 2])
            if size == 2:
                terms = terms[wide]
                chances[wide] = shorter[wide] + backoffs.find(terms) + pairs.find(
                    joint_hashes(terms, words.known[words.numbers[0][first[wide]]]))
        return chances, which


def _text_sums(words: Words, counts: np.ndarray, chances: np.ndarray, which: np.ndarray) -> pa.RecordBatch:
    """Sums over the words of each text that is to be scored."""
    sums = np.zeros((5, len(words.keys)))
    for low in range(0, len(which), CHUNK):
        scored = low + np.flatnonzero(words.marks[low:low + CHUNK] & SCORED)
        if len(scored):
            texts, last = (words.marks[scored] & SCORED - 1).astype(np.int64), words.numbers[0][scored]
            begin, n = texts.min(), counts[last]
            texts -= begin
            for total, x in zip(sums, (words.known[last] == END, None, n > 0, np.log10(n + 1), chances[which[scored]])):
                found = np.bincount(texts, x)
                total[begin:begin + len(found)] += found
    here = sums[1] > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(words.keys[here]), *(pa.array(x[here].astype(np.int32)) for x in sums[:3]),
         *(pa.array(x[here]) for x in sums[3:])],
        ["text_key", "texts", "n_tokens", "n_known", "counts", "score"])


#: What a block or a row of a survey holds beside texts: words not at hand, pairs of spread words, counts of counts.
RARE, PAIR, TIMES = 1, 2, 3
BLOCKS = "cell int, kind int, n int, others int, texts int, block binary"


def _packed(parts: list[np.ndarray]) -> bytes:
    return pa.compress(b"".join(x.tobytes() for x in parts), "zstd", True)


def _unpacked(block: bytes, *parts: tuple[type, int]) -> list[np.ndarray]:
    """The arrays of a block, given their types and lengths."""
    sizes = [np.dtype(kind).itemsize * n for kind, n in parts]
    data = pa.decompress(block, sum(sizes), "zstd", True)
    return [np.frombuffer(data, kind, n, sum(sizes[:i])) for i, (kind, n) in enumerate(parts)]


def _planes(numbers: np.ndarray) -> np.ndarray:
    """The first bytes of all numbers, then the second ones and so on, which packs better."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T)


def _from_planes(data: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(4, -1).T).view(np.uint32).ravel()


def _blocks(rows: list[tuple]) -> pa.RecordBatch:
    *numbers, blocks = zip(*rows) if rows else [()] * 6
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int32()) for x in numbers), pa.array(blocks, pa.binary())],
                                      ["cell", "kind", "n", "others", "texts", "block"])


def _text_blocks(batches: Iterator[pa.RecordBatch], others: dict[int, list[tuple]]) -> Iterator[tuple]:
    """The blocks of texts, still packed.  Those of other kinds are added to ``others``."""
    for batch in batches:
        _, kinds, *columns = batch.columns
        for i, kind in enumerate(kinds.to_pylist()):
            block = tuple(c[i].as_py() for c in columns)
            if kind:
                others[kind].append(block)
            else:
                yield block


def _value_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of values (cell, kind, term, value) as blocks."""
    for batch in batches:
        cell, kind, terms, values = (c.to_numpy() for c in batch.columns)
        order = np.lexsort((kind, cell))
        bounds = np.flatnonzero((np.diff(cell[order], prepend=-1) != 0) | (np.diff(kind[order], prepend=-1) != 0))
        yield _blocks([(int(cell[i[0]]), int(kind[i[0]]), len(i), 0, 0, _packed([terms[i], values[i]]))
                       for i in np.split(order, bounds[1:]) if len(i)])


def _survey_rows(kind: int, histories: np.ndarray, terms: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(n), kind, np.int32)), pa.array(histories.view(np.int64)),
         pa.array(terms.view(np.int64)), pa.array(n.astype(np.int64))], ["kind", "history", "term", "n"])


def score_texts(docs: DataFrame, training: DataFrame | Column, order: int = 3) -> DataFrame:
    """Score all whole texts of ``docs`` (text, other columns) with a model of ``training``.

    ``training`` is a table (text), or a condition for the rows of ``docs`` to learn from,
    which takes less time and disk.
    Adds n_tokens (words and one end), n_known (tokens that occur in training),
    train_tokens, base_score (add-one unigram) and score (Katz model of runs of
    ``order`` words), both the log10 probability of the text.  Null text counts as
    empty.  Without any training text all tokens are the one unknown word, which
    is then certain.
    """
    key = F.xxhash64("text").alias("text_key")
    if isinstance(training, Column):
        learned = F.coalesce(training, F.lit(False))
        texts = docs.select("text", key, F.when(learned, SCORED | LEARNED).otherwise(SCORED).alias("marks"))
        training = docs.filter(learned)
    else:
        texts = docs.select("text", key, F.lit(SCORED).alias("marks")).union(
            training.select("text", key, F.lit(LEARNED).alias("marks")))
    words = stored(_count_words(training), "word_counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = total + distinct + 1
    # There are as many starts as ends, and only starts are histories.
    spread = np.array([r.term for r in words.filter(F.col("n") > SPREAD).collect()], np.int64).view(np.uint64)
    spread = np.where(spread == END, START, spread)
    frequent, counts, others = _split_frequent(words, AT_HAND)
    cells = Cells(frequent, counts, spread, order, tokens, 1 + total // (CELLS * PART_WORDS))

    def blocks(scoring: bool) -> DataFrame:
        return texts.mapInArrow(lambda batches: cells.send(batches, scoring), BLOCKS)

    surveyed = blocks(False).repartitionById(CELLS, "cell").mapInArrow(
        cells.survey, "kind int, history long, term long, n long")
    survey = stored(surveyed.withColumn("cell", F.spark_partition_id()), "surveys")
    times = [{} for _ in range(order + 1)]
    for size, n, found in survey.filter(F.col("kind") == TIMES).groupBy("history", "term").agg(F.sum("n")).collect():
        times[size][n] = found
    values = survey.filter(F.col("kind") == RARE).join(others.withColumnRenamed("n", "value"), "term").select(
        "cell", "kind", "term", F.col("value").cast("double"))
    backoffs = Values(np.zeros(0, np.uint64), np.zeros(0))
    if len(spread) and order > 1:
        wide = survey.filter(F.col("kind") == PAIR).withColumnRenamed("term", "suffix")
        pairs = stored(wide.groupBy("history", "suffix").agg(F.sum("n").alias("n")).filter("n > 0"), "spread_pairs")
        for n, found in pairs.filter(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect():
            times[2][n] = times[2].get(n, 0) + found
        seen, histories = _seen_probabilities(
            pairs, words.select(F.col("term").alias("suffix"), ((F.col("n") + 1) / tokens).alias("p")),
            good_turing(times[2]))
        found = histories.select("history", F.log10("backoff").alias("backoff")).toArrow()
        backoffs = Values.of(found["history"].to_numpy().view(np.uint64), found["backoff"].to_numpy())
        values = values.union(wide.drop("n").distinct().join(seen, ["history", "suffix"]).select(
            "cell", "kind", F.xxhash64("history", "suffix"), "gain"))
    discounts = [*map(good_turing, times[2:])]
    sent = blocks(True).union(values.mapInArrow(_value_blocks, BLOCKS))
    sums = sent.repartitionById(CELLS, "cell").mapInArrow(
        lambda batches: cells.score(batches, discounts, backoffs),
        "text_key long, texts int, n_tokens int, n_known int, counts double, score double").groupBy("text_key").agg(
        F.sum("texts").alias("texts"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "counts", "score")))
    own, found = free_name(docs, "text_key"), free_name(docs, "text_sums")
    # Equal texts share their sums.
    each = F.struct(*((F.col(c) / F.col("texts")).alias(c) for c in ("n_tokens", "n_known", "counts", "score")))
    columns = [c for c in docs.columns if c != "text"]
    n_tokens, n_known, counts, score = (F.col(f"{found}.{c}") for c in ("n_tokens", "n_known", "counts", "score"))
    return docs.select(*columns, key.alias(own)).join(
        sums.select(F.col("text_key").alias(own), each.alias(found)), own).select(
        *columns, n_tokens.cast("long").alias("n_tokens"), n_known.cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (counts - n_tokens * float(np.log10(tokens))).alias("base_score"), score.alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all ``documents``, learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    apart = held_out(F.col("doc_id"), 7)
    return score_texts(docs.select("doc_id", apart.alias("held_out"), "text"), ~F.col("held_out"))
