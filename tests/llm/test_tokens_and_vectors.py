"""Token ids against the tokenizer libraries, coder round trips, and neighbours against all distances."""

from __future__ import annotations

import os
import subprocess
import sys
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courtline.llm import id_coder, id_files, neighbours, pieces, wordpieces

TEXTS = ["", None, " ", "a  b", " a", "a ", "a\n b", "a \nb", "\n\n x", "y <|endoftext|> z", "a\t b  c", "日本 語", "it's 's", "one two one two", "x" * 9000]


@pytest.fixture
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_token_files_hold_what_the_library_gives(spark, scratch, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    docs = spark.createDataFrame([(100 - i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    id_files.write(docs.repartition(5), f"{scratch}/ids", path)
    library, start = Tokenizer.from_file(path), 0
    found = sorted(id_files.read(spark, f"{scratch}/ids").collect())
    assert len(found) == len(TEXTS)
    for row, text in zip(found, reversed(TEXTS), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32, bytes(row.ids)) == (start, len(ids), crc32(ids), ids.tobytes())
        start += len(ids)


def test_pieces_equal_the_library_also_in_chunks(spark, tokenizers, monkeypatch):
    path = f"{tokenizers}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in pieces.encode_documents(docs, path).collect():
        assert row.pieces == model.encode(TEXTS[row.doc_id] or "")
        assert row.restored
    import pyarrow as pa

    monkeypatch.setattr(wordpieces, "CHUNK_CHARS", 20)
    text = "some longer text,  with two spaces and\nlines " * 9
    ids, sizes = wordpieces.encode_column(pa.array([text, "a"]), lambda words: model.encode(words), space="", edges=True)
    assert ids.tolist() == model.encode(text) + model.encode("a")
    assert sizes.tolist() == [len(model.encode(text)), len(model.encode("a"))]


@pytest.mark.parametrize("n", [0, 1, 5, id_coder.BLOCK, 3 * id_coder.BLOCK + 7])
def test_coded_ids_come_back(n):
    draw = np.random.default_rng(n)
    for ids in (draw.integers(0, 2**17, n), np.zeros(n, int), (draw.pareto(0.5, n) * 5).astype(int) % 50_257, np.full(n, 2**17 - 1)):
        blocks = id_coder.encode(ids)
        assert id_coder.decode(blocks).tolist() == ids.tolist()
        assert id_coder.decode(blocks[-1:]).tolist() == ids[(len(blocks) - 1) * id_coder.BLOCK :].tolist() if n else not blocks


def test_a_damaged_block_is_noticed():
    block = bytearray(id_coder.encode(np.arange(1000))[0])
    block[200] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode([bytes(block)])


def test_most_true_neighbours_are_found(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(1500, 16)).astype("float32")
    vectors[700:1000] = vectors[5]  # many copies
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (2004, [1.0, 2.0], 0), (2005, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, shard int")
    index = neighbours.build_index(table)
    found = {}
    for r in neighbours.search(index, table.filter("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 1500, 50))
    hits, exact = 0, vectors.astype(float)
    for query, ranks in found.items():
        far = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), far)) if i != query][:10]
        assert sorted(ranks) == list(range(1, 11))
        assert all(score == pytest.approx(far[i]) for i, score in ranks.values())
        hits += len({i for i, _ in ranks.values()} & set(best))
    assert hits >= 0.95 * 10 * len(found)


def test_tokenising_a_large_batch_takes_bounded_memory():
    """Beside the ids themselves, one batch of 10,000 texts needs less than 200 MB."""
    script = """
import os, resource, sys
import numpy as np, pyarrow as pa
from courtline.llm.wordpieces import encode_column
words = ["w%d" % i for i in range(50_000)]
draw = np.random.default_rng(1)
texts = pa.array([" ".join(words[i] for i in draw.integers(0, 50_000, 400)) for _ in range(10_000)])
encode = lambda some: [[len(w)] * 4 for w in some]
encode_column(texts.slice(0, 10), encode, space="", edges=True)
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
ids, sizes = encode_column(texts, encode, space="", edges=True)
assert len(ids) == 4 * 400 * 10_000 and set(sizes.tolist()) == {1600}
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) / 1024 - ids.nbytes / 2**20)
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, cwd=root, check=True)
    assert float(done.stdout) < 200
