"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its words and their first four and first five
letters, so that inflected forms share a term.  The model learns one weight
per term and, through short factor vectors, one for each pair of terms: an
insult next to the mention of a group can weigh more than both alone.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents.  Every
document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.shingles import string_hashes

SAMPLE_ROWS = 10_000  # labelled documents that the model is fitted on, at most
TERMS = 256  # terms in the model: those most strongly related to the label
TERM_CLASSES = 2**31
FACTORS = 4
STEPS = 300
STEMS = (4, 5)


@dataclass(frozen=True)
class Model:
    """``terms`` is sorted; ``weights`` and ``factors`` have a row for each term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _word_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a column: the text number and distinct-word number of every word, and each distinct word's terms."""
    split = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    words = split.flatten().dictionary_encode()
    letters = pc.replace_substring_regex(pc.utf8_lower(words.dictionary), r"\PL+", "")
    forms = [letters, *(pc.utf8_slice_codeunits(letters, 0, k) for k in STEMS)]
    terms = np.stack([string_hashes(form) for form in forms], axis=1)
    return np.asarray(split.value_parent_indices()), np.asarray(words.indices), (terms % TERM_CLASSES).astype(np.int64)


def _terms(labelled: DataFrame) -> DataFrame:
    """``(doc_id, toxic, terms)`` from ``(doc_id, toxic, text)``; each term once per document."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, word, terms = _word_terms(batch.column("text"))
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            found = [np.unique(terms[word[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "toxic", "terms"]
            )

    return labelled.mapInArrow(extract, "doc_id long, toxic int, terms array<long>")


def _strongest_terms(rows: DataFrame, toxic: int, total: int) -> np.ndarray:
    """The ``TERMS`` terms with the largest chi-square against the label, of those in three documents or more."""
    n, t = F.col("n").cast("double"), F.col("t").cast("double")
    expected = n * toxic / total
    chi = F.pow(t - expected, 2) / (expected * (1 - n / total) * (1 - toxic / total) + 1)
    counted = rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
    best = counted.filter("n > 2").orderBy(chi.desc(), "term").limit(TERMS)
    return np.sort(np.array([r.term for r in best.collect()], np.int64))


def _probabilities(x: np.ndarray, model: Model) -> np.ndarray:
    mixed = x @ model.factors
    pairs = 0.5 * (mixed**2 - (x**2) @ (model.factors**2)).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(model.bias + x @ model.weights + pairs, -30, 30)))


def fit_machine(x: np.ndarray, y: np.ndarray, terms: np.ndarray, decay: float = 2e-3, rate: float = 0.05) -> Model:
    """Fits weights and factors by gradient steps (Adam) on the logistic loss, both labels counting equally."""
    weigh = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    start = np.random.default_rng(0).normal(0, 0.05, (x.shape[1], FACTORS))
    values = [np.zeros(1), np.zeros(x.shape[1]), start]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        bias, weights, factors = values
        error = (_probabilities(x, Model(terms, bias[0], weights, factors)) - y) * weigh
        pull = x.T @ (error[:, None] * (x @ factors)) - factors * ((x**2).T @ error)[:, None]
        for i, slope in enumerate([np.array([error.sum()]), x.T @ error + decay * weights, pull + decay * factors]):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            values[i] = values[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return Model(terms, float(values[0][0]), values[1], values[2])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """A model of ``labels`` (``doc_id`` and 0 or 1), fitted on a sample drawn by a hash of the id.

    Rows without a label or id are left out.  With labels of one kind only,
    or none, every text gets the same score.
    """
    sample = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label_col).cast("int").alias("toxic"))
        .dropna()
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(SAMPLE_ROWS)
    )
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = _terms(texts.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("doc_id", "toxic", "text")).cache()
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        rows.unpersist()
        return Model(np.zeros(0, np.int64), 5.0 if toxic else -5.0, np.zeros(0), np.zeros((0, FACTORS)))
    terms = _strongest_terms(rows, toxic, total)
    known = F.array(*[F.lit(int(t)) for t in terms])
    used = rows.select("toxic", F.array_intersect("terms", known).alias("terms")).collect()  # SAMPLE_ROWS rows of TERMS terms at most
    rows.unpersist()
    x = np.zeros((len(used), len(terms)))
    for i, row in enumerate(used):
        x[i, np.searchsorted(terms, row.terms)] = 1
    return fit_machine(x, np.array([row.toxic for row in used]), terms)


def score(text: Column, model: Model) -> Column:
    """Probability, from 0 to 1, that a text is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        x = np.zeros((len(texts), len(model.terms)))
        if len(texts) and len(model.terms):
            text_of, word, terms = _word_terms(texts)
            at = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
            known = model.terms[at] == terms
            telling = np.flatnonzero(known.any(axis=1)[word]) if len(word) else np.zeros(0, np.int64)
            for form in range(terms.shape[1]):
                found = telling[known[word[telling], form]]
                x[text_of[found], at[word[found], form]] = 1
        return pa.array(_probabilities(x, model))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of the id; their labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; ``predicted`` is 1 from a score of 0.5."""
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))), id_col, text_col)
    scored = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"), score(F.col(text_col).cast("string"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows scored 0.5 or more."""
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))), id_col, text_col)
    return docs.filter(score(F.col(text_col).cast("string"), model) < 0.5)
