"""Finding credentials in text, by fixed rules and by formats learned from what these find.

Three rules find values that are certainly meant as secrets.  These labelled values teach a
probabilistic automaton per rule what credentials look like (``format_grammar``).  All other runs of
credential characters are then scored: a run is reported if it is far likelier under one
of these formats than as ordinary text, so a key is also found where nothing names it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.llm.format_grammar import Grammar
from firnline.llm.tables import read_table
from firnline.llm.text_arrays import slices, text_bytes

#: Characters that credentials are written in.
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: Per rule: what it matches, which group is the secret, and how long that must be.
RULES = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    # Shorter runs can be left out here, as a match is always a whole run.
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
#: Runs that are scored: as long as the shortest value that a rule takes.
RUN = re.compile("[A-Za-z0-9+/_.=-]{8,}")
#: Kind of the spans that only their format gives away.
FORMAT = "format"


@dataclass
class Formats:
    """What was learned: a grammar per rule, and log probabilities of a character after another in ordinary text."""

    grammars: dict[str, Grammar] = field(default_factory=dict)
    ordinary: dict[str, float] = field(default_factory=dict)

    def evidence(self, run: str) -> float:
        """How much likelier a run is as a credential than as ordinary text, as a natural logarithm."""
        best = max((g.log_likelihood(run) for g in self.grammars.values()), default=-math.inf)
        if best == -math.inf:
            return best
        framed = f" {run} "
        return best - sum(self.ordinary[framed[i:i + 2]] for i in range(len(run) + 1))


def rule_spans(text: str) -> list[tuple[int, int, str, str]]:
    """start, end, kind and secret of all matches of the rules, by start and then in the rules' order."""
    found = [(m.start(), m.end(), kind, m[group]) for kind, (rule, group, least) in RULES.items()
             for m in rule.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda span: span[0])


def format_spans(text: str, taken: list[tuple[int, int, str, str]], formats: Formats,
                 least: float) -> list[tuple[int, int, str, str]]:
    """Runs outside the spans ``taken`` whose format gives at least ``least`` evidence."""
    found = []
    for m in RUN.finditer(text) if formats.grammars else ():
        run = m[0].rstrip(".")  # the end of a sentence
        if formats.evidence(run) >= least and not any(
                a < m.start() + len(run) and m.start() < b for a, b, *_ in taken):
            found.append((m.start(), m.start() + len(run), FORMAT, run))
    return found


def _observations(docs: DataFrame, longest: int) -> DataFrame:
    """kind, value and n: secrets that the rules find, and pairs of neighbouring characters."""
    codes = np.zeros(256, np.int64)
    codes[[ord(c) for c in CHARACTERS]] = np.arange(1, len(CHARACTERS) + 1)
    names = " " + CHARACTERS  # all other characters count as a space

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, secrets = np.zeros(len(names) ** 2, np.int64), Counter()
        for batch in slices(batches):
            found = codes[text_bytes(batch.column(0))[0]]
            pairs += np.bincount(found[:-1] * len(names) + found[1:], minlength=len(pairs))
            for text in batch.column(0):
                secrets.update((kind, secret) for _, _, kind, secret in rule_spans(text.as_py() or "")
                               if len(secret) <= longest)
            if len(secrets) > 1 << 16:
                yield rows(secrets)
                secrets.clear()
        yield rows(secrets)
        yield rows({("pair", names[i // len(names)] + names[i % len(names)]): pairs[i] for i in np.flatnonzero(pairs)})

    def rows(counts: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in counts], pa.string()), pa.array([v for _, v in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], ["kind", "value", "n"])

    return docs.select("text").mapInArrow(observe, "kind string, value string, n long").groupBy(
        "kind", "value").agg(F.sum("n").alias("n"))


def learn_formats(docs: DataFrame, examples: int = 5000, longest: int = 256, fewest: int = 30) -> Formats:
    """Learn the formats of credentials from those that the rules find in ``docs`` (text).

    Each grammar is fitted on at most ``examples`` different secrets of up to ``longest``
    characters, chosen by their hash.  A rule with under ``fewest`` gives no grammar.
    Pairs of characters are counted in all texts.
    """
    names = " " + CHARACTERS
    # The limit leaves room for every pair of characters, so one pass gives both.
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    rows = _observations(docs, longest).withColumn("place", place).filter(
        F.col("place") <= max(examples, len(names) ** 2)).collect()
    grammars = {}
    for kind in RULES:
        secrets = [r.value for r in rows if r.kind == kind and r.place <= examples]
        if len(secrets) >= fewest:
            grammars[kind] = Grammar(secrets)
    pairs = {r.value: r.n for r in rows if r.kind == "pair"}
    ordinary = {}
    for a in names:
        total = sum(pairs.get(a + b, 0) for b in names) + len(names)
        ordinary |= {a + b: math.log((pairs.get(a + b, 0) + 1) / total) for b in names}
    return Formats(grammars, ordinary)


def scan_secrets(docs: DataFrame, formats: Formats, evidence: float = math.log(1e6)) -> DataFrame:
    """Add ``secrets`` to ``docs`` (text, other columns): start, end, kind and value of each, by start.

    Positions count characters, and the end is exclusive.  Kinds are those of RULES,
    whose matches are all reported, and ``format`` for runs elsewhere that are at least
    exp(``evidence``) times likelier under a learned format than as ordinary text.
    Null and empty texts have no secrets.  All rows stay, also repeated ones; a column
    named ``secrets`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "secrets")]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                                ("value", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text in batch.column(0):
                text = text.as_py() or ""
                spans_here = rule_spans(text)
                spans_here += format_spans(text, spans_here, formats, evidence)
                found.append([dict(zip(("start", "end", "kind", "value"), s))
                              for s in sorted(spans_here, key=lambda span: span[0])])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, spans)],
                                             [*batch.schema.names, "secrets"])

    kept = docs.select("text", *[F.col(f"`{c}`") for c in others])
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields)
    return kept.mapInArrow(scan, schema + "secrets array<struct<start: int, end: int, kind: string, value: string>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each kind, a digest of what the rules found, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, learn_formats(docs)).select("doc_id", "secrets")
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    by_rule = f"filter(secrets, s -> s.kind <> '{FORMAT}')"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in RULES],
        F.sha2(F.expr(joined.format(by_rule)), 256).alias("base_sha256"),
        F.expr(joined.format("secrets")).alias("spans"))
