"""Language identification with sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character 1- to 3-grams.  Document
frequencies come from every training text.  The weights are fitted on a
bounded sample of labelled rows by follow-the-regularised-leader with an
elastic-net penalty, which keeps most of them at zero, and a temperature makes
the probabilities honest on rows left out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.llm.tables import free_name, held_out, read_table

BITS = 16
UNDETERMINED = "und"


def gram_slots(text: str) -> np.ndarray:
    """Hash slots of all 1-, 2- and 3-grams of the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found, rolling = [], np.zeros(len(chars), np.uint32)
    for n in range(1, 4):
        if len(chars) < n:
            break
        rolling = rolling[:len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1:] + np.uint32(n)
        found.append((rolling * np.uint32(2654435769)) >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else rolling


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the task's texts hold each slot."""
    counts, last = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            slots = gram_slots(text)
            places = np.arange(len(slots))
            last[slots] = places
            counts[slots[last[slots] == places]] += 1
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(counts[slots])],
                                     ["slot", "n"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots of each text with their share of all its n-grams, as float32."""
    for batch in batches:
        rows = [np.unique(gram_slots(text), return_counts=True) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([s.astype(np.uint16).tobytes() for s, _ in rows]),
             pa.array([(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in rows])],
            ["lang", "slots", "shares"])


def fit_sparse_softmax(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
                       rate: float = 0.5, l1: float = 0.02, l2: float = 0.01,
                       epochs: int = 3) -> np.ndarray:
    """Weights (slots x classes) by FTRL-proximal with penalties ``l1`` and ``l2``."""
    z, n = np.zeros((1 << BITS, classes)), np.zeros((1 << BITS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, values = rows[i]
            w = weights(z[slots], n[slots])
            error = softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            squares = n[slots] + gradient**2
            z[slots] += gradient - (np.sqrt(squares) - np.sqrt(n[slots])) / rate * w
            n[slots] = squares
    return weights(z, n)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are most likely."""
    choices = np.geomspace(0.05, 20, 200)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    """A fitted model: one score column of ``table`` for each language."""

    languages: list[str]
    table: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        slots = gram_slots(text)
        scores = np.zeros(len(self.languages))
        for low in range(0, len(slots), 1 << 16):
            scores += self.table[slots[low:low + (1 << 16)]].sum(axis=0, dtype=np.float64)
        chances = softmax(scores / len(slots))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_language_model(labelled: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang); rows without text or lang are left out.

    Document frequencies cover all rows.  The weights are fitted on at most
    ``sample_rows`` of them, as many for each language and picked by a hash of
    the id, which bounds what the driver holds.
    """
    rows = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    counts = {lang: n for lang, n in rows.groupBy("lang").count().collect()}
    languages, total = sorted(counts), sum(counts.values())
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0)))
    frequency = np.zeros(1 << BITS)
    for slot, n in (rows.select("text").mapInArrow(_document_counts, "slot int, n long")
                    .groupBy("slot").agg(F.sum("n")).collect()):
        frequency[slot] = n
    rarity = np.log((1 + total) / (1 + frequency)) + 1
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = rows.withColumn("place", F.row_number().over(order)).filter(
        F.col("place") <= max(2, sample_rows // len(languages)))
    found = (sample.select("lang", "text")
             .mapInArrow(_features, "lang string, slots binary, shares binary").collect())
    vectors, labels = [], np.array([languages.index(row.lang) for row in found])
    for row in found:
        slots = np.frombuffer(row.slots, np.uint16).astype(np.int64)
        vectors.append((slots, np.frombuffer(row.shares, np.float32) * rarity[slots] * 10))
    apart = np.arange(len(vectors)) % 5 == 4
    weights = fit_sparse_softmax([v for v, a in zip(vectors, apart) if not a], labels[~apart],
                                 len(languages))
    scores = np.array([values @ weights[slots] for slots, values in vectors])
    used = apart if apart.any() else ~apart
    temperature = fit_temperature(scores[used], labels[used])
    return LanguageModel(languages, weights * rarity[:, None] * 10 / temperature)


def predicted_language(model: LanguageModel) -> Column:
    """The struct (lang_pred, score) of the column ``text``, which is read whole."""

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict("text")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to all rows of ``docs`` (text, other columns).

    Null texts and those without a letter are ``und`` with a score of 0.  Columns
    that have these two names are replaced, and all others stay.
    """
    found = free_name(docs, "prediction")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.withColumn(found, predicted_language(model)).select(*kept, f"{found}.lang_pred", f"{found}.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), 4)
    model = fit_language_model(docs.filter(~apart))
    return identify_languages(docs.select("doc_id", apart.alias("held_out"), "text"), model).drop("text")
