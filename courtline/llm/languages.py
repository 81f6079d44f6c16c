"""Language of a text from Bloom filters that answer for all languages at once.

Every short run of letters (an n-gram) of the labelled texts is entered in a
Bloom filter for each language that it is typical of.  The filters share
their hash functions and are stored sliced: one table entry holds one bit
for each language.  Combining the entries that an n-gram hashes to thus
gives the set of all languages that may contain it.  A text's language is
the one named most often by its n-grams, after taking off what each filter
would answer wrongly by chance.

The filters are fitted on a sample of about ``SAMPLE_DOCS`` documents of
each language.  Every text is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import uniform
from courtline.llm.words import byte_table, text_parts, words_of

SAMPLE_DOCS = 400  # labelled documents of each language that the filters are fitted on, about
GRAMS = (2, 3, 4)  # characters in an n-gram, with a space before and after each word
LEAST_DOCS = 3  # sampled documents of a language that an n-gram must occur in
TYPICAL = 0.5  # an n-gram is typical of a language if at least this part of its highest share occurs there
PROBES = 3
SLOTS_PER_GRAM = 4
UNKNOWN = "und"

# Words are split at ASCII characters that are not letters; other characters are looked at word by word.
WORD_BYTES = byte_table([(0x00, 0x60), (0x7B, 0x7F)])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Filters:
    """``table`` has one row for each slot, and one bit in it for each of ``languages``."""

    languages: list[str]
    table: np.ndarray

    def contain(self, grams: np.ndarray) -> np.ndarray:
        """Which languages may contain each n-gram: one row for each n-gram, one column for each language."""
        masks = np.full((len(grams), self.table.shape[1]), np.uint64(2**64 - 1))
        for slots in _slots(grams, len(self.table)):
            masks &= self.table[slots]
        return _bits(masks, len(self.languages))

    def chance(self) -> np.ndarray:
        """For each language, the share of absent n-grams that its filter wrongly reports."""
        filled = sum(_bits(self.table[i : i + 2**16], len(self.languages)).sum(axis=0) for i in range(0, len(self.table), 2**16))
        return (filled / len(self.table)) ** PROBES


def _bits(masks: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, count=count, bitorder="little").astype(bool)


def _slots(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for probe in range(PROBES):
        mixed = (grams ^ (grams >> np.uint64(31))) * (_SPREAD + np.uint64(2 * probe))
        yield ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def filter_table(grams: np.ndarray, owners: np.ndarray, languages: int) -> np.ndarray:
    """The filters' table with each n-gram entered for the language of the same place in ``owners``."""
    table = np.zeros((max(64, SLOTS_PER_GRAM * len(grams)), -(-languages // 64)), np.uint64)
    for slots in _slots(grams, len(table)):
        np.bitwise_or.at(table, (slots, owners // 64), np.uint64(1) << (owners % 64).astype(np.uint64))
    return table


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each word's letters, and the number of the word that each belongs to."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", " ")
    lettered = np.flatnonzero(np.asarray(pc.match_substring_regex(letters, r"\pL")))
    padded = [f" {word} " for word in letters.take(pa.array(lettered)).to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owners = np.repeat(lettered, np.fromiter(map(len, padded), np.int64, len(padded)))
    grams, places = [], []
    for size in GRAMS:
        count = max(0, len(codes) - size + 1)
        hashes = np.full(count, size, np.uint64)
        for i in range(size):
            hashes = (hashes + codes[i : i + count]) * _STEP
        whole = owners[:count] == owners[size - 1 :] if count else np.zeros(0, bool)
        grams.append(hashes[whole])
        places.append(owners[:count][whole])
    return np.concatenate(grams), np.concatenate(places)


def _sample(docs: DataFrame, lang_col: str, id_col: str, text_col: str, sample_docs: int) -> DataFrame:
    """``language, text`` of about ``sample_docs`` documents of each language, drawn by a hash of id and text.

    Each language's rows are thinned where they are read, by its own share,
    so that no language is gathered in one task.
    """
    language = F.col(lang_col).cast("string")
    sizes = docs.filter(F.col(id_col).isNotNull()).groupBy(language.alias("language")).count().dropna().collect()
    if not sizes:
        return docs.select(language.alias("language"), F.col(text_col).cast("string").alias("text")).limit(0)
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row.language, sample_docs / row["count"])])
    rows = docs.select(language.alias("language"), F.col(text_col).cast("string").alias("text"), uniform(F.col(id_col), F.col(text_col)).alias("drawn"), id_col)
    return rows.filter(F.col(id_col).isNotNull() & (F.col("drawn") < share[F.col("language")])).select("language", "text").dropna()


def _grams_of_texts(text: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct n-grams of each of some adjoining texts."""
    words, owners = words_of(text, ends, WORD_BYTES)
    coded = words.dictionary_encode()
    grams, places = word_grams(coded.dictionary)
    grams = grams[np.argsort(places, kind="stable")]
    last = np.cumsum(np.bincount(places, minlength=len(coded.dictionary)))
    used, limits = np.asarray(coded.indices), np.searchsorted(owners, np.arange(len(ends) + 1))
    for start, end in zip(limits[:-1], limits[1:], strict=True):
        runs = [grams[last[word - 1] if word else 0 : last[word]] for word in np.unique(used[start:end])]
        yield np.unique(np.concatenate([grams[:0], *runs]))


def _documents_with_gram(sample: DataFrame) -> DataFrame:
    """``language, gram, n``: in how many sampled documents of a language each n-gram occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("language").to_pylist()
            for first, text, ends in text_parts(batch.column("text")):
                found: dict[str, list[np.ndarray]] = {}
                for i, grams in enumerate(_grams_of_texts(text, ends)):
                    found.setdefault(languages[first + i], []).append(grams)
                for language, lists in found.items():
                    grams, n = np.unique(np.concatenate(lists), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], names=["language", "gram", "n"]
                    )

    return sample.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))


def fit(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", sample_docs: int = SAMPLE_DOCS
) -> Filters:
    """Filters learned from the rows of ``docs`` that have a language, an id and a text."""
    sample = _sample(docs, lang_col, id_col, text_col, sample_docs).cache()
    sizes = {row.language: row["count"] for row in sample.groupBy("language").count().collect()}
    languages = sorted(sizes)
    if not languages:
        sample.unpersist()
        return Filters([], np.zeros((1, 1), np.uint64))
    size_of = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    counted = _documents_with_gram(sample).filter(F.col("n") >= min(LEAST_DOCS, *sizes.values()))
    shares = counted.withColumn("share", F.col("n") / size_of[F.col("language")])
    typical = (
        shares.groupBy("gram")
        .agg(F.max("share").alias("most"), F.collect_list(F.struct("language", "share")).alias("found"))
        .select("gram", F.explode(F.filter("found", lambda x: x["share"] >= F.col("most") * TYPICAL)["language"]).alias("language"))
        .toArrow()  # the n-grams of the sample
    )
    sample.unpersist()
    grams = np.asarray(typical.column("gram").combine_chunks()).astype(np.int64).view(np.uint64)
    owners = np.asarray(pc.index_in(typical.column("language").combine_chunks(), pa.array(languages))).astype(np.int64)
    return Filters(languages, filter_table(grams, owners, len(languages)))


def detected(text: Column, filters: Filters) -> Column:
    """``struct<lang_pred: string, score: double>`` of a text."""
    chance = filters.chance() if filters.languages else np.zeros(0)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def detect(texts: pa.Array) -> pa.Array:
        hits, total = np.zeros((len(texts), len(filters.languages))), np.zeros(len(texts))
        for first, data, ends in text_parts(texts):
            words, owners = words_of(data, ends, WORD_BYTES)
            coded = words.dictionary_encode()
            grams, places = word_grams(coded.dictionary)
            used, there = np.asarray(coded.indices), slice(first, first + len(ends))
            sizes = np.bincount(places, minlength=len(coded.dictionary))
            total[there] += np.bincount(owners, sizes[used], minlength=len(ends))
            named = filters.contain(grams)
            for i in range(len(filters.languages)):
                counts = np.bincount(places[named[:, i]], minlength=len(sizes))
                hits[there, i] += np.bincount(owners, counts[used], minlength=len(ends))
        if not filters.languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], names=["lang_pred", "score"])
        known = np.maximum(0, (hits / np.maximum(total, 1)[:, None] - chance) / np.maximum(1 - chance, 1e-9))
        best = known.argmax(axis=1)
        score = known.max(axis=1) / np.maximum(known.sum(axis=1), 1e-9)
        lettered = total > 0
        names = pc.if_else(pa.array(lettered), pa.array(filters.languages, pa.string()).take(pa.array(best)), UNKNOWN)
        return pa.StructArray.from_arrays([names, pa.array(np.where(lettered, score, 0.0))], names=["lang_pred", "score"])

    return detect(text)


def held_out(doc_id: Column) -> Column:
    """One document in three, by a checksum of the id; their languages are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predictions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    ``lang_pred`` is a language found in ``lang_col`` of the rows not held
    out; among equally likely ones it is the first by code point.  It is
    ``und``, with a score of 0, for texts that are null or hold no letter,
    and for all texts if no language is known.  ``score`` is the part that
    the language has in all evidence found.  Repeated rows get equal results.
    """
    filters = fit(docs.filter(~held_out(F.col(id_col))), lang_col, id_col, text_col)
    found = detected(F.col(text_col).cast("string"), filters)
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", "found.lang_pred", "found.score")
