"""Importance resampling, centroid clusters and language detection against plain computations on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from courtline.llm import clusters, languages, resampling
from courtline.llm.sample_sort import with_rank
from courtline.llm.words import text_parts, words_of

WORDS = "alpha beta gamma delta été ñandú x1 42 Über omega".split()


def _text(rng: random.Random, size: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n", "_", "-"]) for _ in range(size))


def _plain_words(text: str | None) -> list[bytes]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]


def _plain_resample(docs: list[tuple], target: list[str | None]) -> dict:
    """``(doc_id, n, weight, score) -> rank`` by the definition, one document after another."""
    common, wanted = (Counter(zlib.crc32(w) % 10_000 for t in texts for w in _plain_words(t)) for texts in ([d[1] for d in docs], target))
    total, aimed = sum(common.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        words = _plain_words(text)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((common[b] + 1) * (aimed + 10_000))))
            for b in (zlib.crc32(w) % 10_000 for w in words)
        ]
        drawn = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(words), sum(gains), sum(gains) + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(order[: len(order) * 10 // 100])}
    return {r: ranks.get(r[0]) for r in rows}


def test_resampling_follows_its_definition(spark):
    rng = random.Random(3)
    docs = [(i, _text(rng, rng.choice([0, 5, 19, 20, 21, 60]))) for i in range(400)] + [(400, None), (401, ""), (402, "\x00 !?")]
    target = [_text(rng, 30) for _ in range(5)] + [None, "gamma " * 50]
    table = spark.createDataFrame([(i, t, 1, "a") for i, t in docs], "doc_id long, text string, rank int, score string").repartition(5)
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {tuple(r)[:4]: r.rank for r in found.collect()} == _plain_resample(docs, target)


def test_resampling_of_odd_tables(spark):
    schema = "doc_id long, text string"
    target = spark.createDataFrame([("alpha",)], "text string")
    assert resampling.resample(spark.createDataFrame([], schema), target).count() == 0
    words = "beta " * 25
    rows = spark.createDataFrame([(None, words), (7, words), (7, words)] * 10, schema)
    found = resampling.resample(rows, target.limit(0)).collect()
    assert len(found) == 30 and sorted(r.rank for r in found if r.rank) == [1, 2, 3]


@pytest.mark.parametrize("first", [0, 1, 250, 1000, 5000])
def test_ranks_over_many_segments(spark, first):
    rng = random.Random(first)
    values = [(rng.choice([1, 1, 1, rng.randrange(50)]), rng.choice([None, *range(20)]), i) for i in range(1000)]
    ranked = with_rank(spark.createDataFrame(values, "a long, b long, c long").repartition(6), ["a", "b", "c"], first, segment_rows=70)
    order = sorted(values, key=lambda v: (v[0], v[1] is None, v[1] or 0, v[2]))
    expected = {v: i + 1 if i < first else None for i, v in enumerate(order)}
    assert {(r.a, r.b, r.c): r.rank for r in ranked.collect()} == expected


def test_long_texts_are_split_between_words():
    rng = random.Random(1)
    texts = [_text(rng, n) for n in (0, 3, 500, 1, 0, 40)] + [None, "x" * 300]
    found = [[] for _ in texts]
    for first, data, ends in text_parts(pa.array(texts), chunk=64):
        words, owners = words_of(data, ends, resampling.WORD_BYTES)
        for word, owner in zip(words.to_pylist(), owners, strict=True):
            found[first + owner].append(word.encode())
    assert found == [_plain_words(t) for t in texts]


def _plain_clusters(rows: list[tuple], count: int, rounds: int) -> dict:
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    chosen = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), p) for i, p in points if i is not None)[:count]
    centroids = [p for _, p in chosen]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        held = [[] for _ in centroids]
        for _, p in points:
            held[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(h) for x in zip(*h, strict=True)] if h else c for h, c in zip(held, centroids, strict=True)]
    return Counter((i, nearest(p)[1], nearest(p)[0]) for i, p in points), centroids


def test_clusters_follow_their_definition(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(0, 0.3, 64) + (i % 5)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(500 + i, [0.5] * 64) for i in range(40)] + [(7, [0.25] * 64), (None, [-1.0] * 64)]  # ties, a repeated id and no id
    unfit = [(900, None), (901, []), (902, [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] + [0.0] * 63), (905, [None] + [0.0] * 63)]
    table = spark.createDataFrame([(i, v, 3, "c") for i, v in rows + unfit], "vec_id long, embedding array<float>, cluster int, point string")
    found = clusters.cluster(table.repartition(4)).collect()
    expected, centroids = _plain_clusters(rows, 16, 3)
    assert Counter((r.vec_id, r.cluster, r.distance) for r in found) == expected
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert clusters.cluster(spark.createDataFrame([], schema)).count() == 0
    few = clusters.cluster(spark.createDataFrame([(1, [1.0] * 64), (2, [2.0] * 64)], schema)).collect()
    assert {r.distance for r in few} == {0} and len({r.cluster for r in few}) == 2


# Made-up languages: each has word parts of its own beside some that all share.
PARTS = {"xa": ["tion", "ing", "the", "ous"], "xb": ["keit", "ung", "der", "sch"], "xc": ["ción", "mente", "los", "ñar"]}


def _prose(rng: random.Random, parts: list[str], size: int) -> str:
    return " ".join("".join(rng.choices([*parts, "en", "al"], k=rng.choice([1, 2, 3]))) for _ in range(size)).capitalize()


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    rows = [(i, _prose(rng, PARTS[lang], rng.choice([3, 30, 300])), lang) for i in range(300) for lang in [rng.choice(list(PARTS))]]
    rows += [(1000, None, "xa"), (1001, "", "xb"), (1002, "12 !? 34", "xc"), (1003, "keitung " * 5, None), (None, "mente los ñar", "xc")]
    table = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, lang string, held_out int, score string")
    found = languages.predictions(table.repartition(3)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "xb", "xc"]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found if r.doc_id is not None)
    unseen = [(by_id[i].lang_pred, lang) for i, _, lang in rows[:300] if by_id[i].held_out]
    assert len(unseen) > 50 and sum(a == b for a, b in unseen) >= 0.97 * len(unseen)


def test_held_out_languages_are_not_learned(spark):
    ids = [i for i in range(200) if zlib.crc32(str(i).encode()) % 3 == 1]
    table = spark.createDataFrame([(i, "der die das", "hidden") for i in ids] + [(0, "the of", "shown")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in languages.predictions(table).collect()} == {"shown"}


def test_languages_without_labels(spark):
    schema = "doc_id long, text string, lang string"
    assert languages.predictions(spark.createDataFrame([], schema)).count() == 0
    alone = languages.predictions(spark.createDataFrame([(3, "some words", None)], schema)).first()
    assert (alone.lang_pred, alone.score) == ("und", 0.0)


def test_filters_hold_more_than_64_languages():
    rng = np.random.default_rng(2)
    owners, grams = np.arange(130), rng.integers(0, 2**63, 130, dtype=np.uint64)
    table = languages.filter_table(grams, owners, 130)
    found = languages.Filters([str(i) for i in owners], table).contain(grams)
    assert found[owners, owners].all() and found.mean() < 0.1
