"""Finding licence notices in text by the Dice coefficient of word bigrams.

A passage is a line, a sentence within one, or a paragraph between lines without a word (blank
ones, or such as only a comment mark is in).  Its normalised words
are compared to licence templates: twice the shared bigrams over the sum of
both numbers of bigrams.  That coefficient can only reach a threshold t if one
number is at least t / (2 - t) times the other, which rules out most templates,
and most passages outright, before any bigram is compared.  As a match must share that part
of its template's bigrams too, it also has one of a few telling words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.llm.license_notices import NOTICES
from firnline.llm.tables import read_table


def template_bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a template, normalised as ``passage_words`` does."""
    words = re.sub(r"[^\w]+|_", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def passage_words(passage: Column) -> Column:
    """Lower-case words without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " ")), " ")


def word_bigrams(words: Column) -> Column:
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                        lambda word, i: F.concat(F.get(words, i), F.lit(" "), word))
    return F.array_distinct(pairs)


def telling_words(templates: Sequence[Sequence[str]], ratio: float) -> list[str]:
    """Words of which a text has at least one if it shares ``ratio`` of the bigrams of any template."""
    chosen: set[str] = set()
    for grams in templates:
        while len(rest := [g for g in grams if chosen.isdisjoint(g.split())]) >= ratio * len(grams):
            words = Counter(word for gram in rest for word in gram.split())
            # Long words are rare in other texts.
            chosen.add(max(words, key=lambda word: (min(len(word), 7), words[word], word)))
    return sorted(chosen)


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = NOTICES,
                  threshold: float = 0.85) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that match a licence template.

    Returns doc_id, license, dice and the passage, with its best template (of
    equal ones the first by name).  A passage that stands in a document several
    times counts once.  Null and empty texts match nothing; templates under two
    words are ignored; other columns are dropped.
    """
    known = [(name, grams) for name, text in templates if (grams := template_bigrams(text))]
    if not known:
        raise ValueError("no template has two words or more")
    ratio = threshold / (2 - threshold)
    least = min(len(g) for _, g in known) * ratio
    most = max(len(g) for _, g in known) / ratio
    all_grams = F.array(*[F.lit(g) for g in sorted({g for _, grams in known for g in grams})])
    table = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, grams)).alias("grams"))
                      for name, grams in known])

    lines, sentences = F.split("text", "\n"), F.split("text", r"\n|(?<=[.!?])[ \t]+")
    paragraphs = F.split("text", r"\n[^\p{L}\p{N}\n]*\n")
    telling = F.lit("|".join(telling_words([g for _, g in known], ratio)))
    # Each step is a generator, so that later filters reuse its values.
    passages = docs.select("doc_id", "text").filter(F.rlike(F.lower("text"), telling)).select("doc_id", F.explode(
        F.array_distinct(F.concat(lines, sentences, paragraphs))).alias("passage")).filter(
        F.rlike(F.lower("passage"), telling))
    words = passages.select("doc_id", "passage", F.explode(F.array(passage_words(F.col("passage")))).alias(
        "words")).filter(F.size("words") > least)
    grams = words.select("doc_id", "passage", F.explode(F.array(word_bigrams(F.col("words")))).alias(
        "grams")).filter(F.size("grams").between(least, most))
    # A match shares at least this part of the passage's own bigrams with its template.
    near = grams.filter(F.size(F.array_intersect("grams", all_grams)) >= F.size("grams") * ratio)

    def dice(template: Column) -> Column:
        shared = F.size(F.array_intersect(template["grams"], F.col("grams")))
        score = 2 * shared / (F.size(template["grams"]) + F.size("grams"))
        return F.struct((-score).alias("minus"), template["license"].alias("license"))

    fitting = F.filter(table, lambda t: F.size(t["grams"]).between(
        F.size("grams") * ratio, F.size("grams") / ratio))
    return (near.withColumn("best", F.array_min(F.transform(fitting, dice)))
            .filter(-F.col("best.minus") >= threshold)
            .select("doc_id", "best.license", (-F.col("best.minus")).alias("dice"), "passage"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return find_licenses(read_table(spark, data_dir, "documents"))
