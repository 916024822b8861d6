"""Packed sequences hold every document's own token ids."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetlake.llm import packing
from fleetlake.llm import words as W
from fleetlake.llm.packing import OpenSequences, packed


def test_pieces_have_the_tokenizer_s_ids_and_fill_sequences(spark):
    """Invented texts with signs that touch words, other scripts, special tokens and odd white space."""
    rng = random.Random(2)
    bits = ["it's", "The", "naïve", "don't!!", "12,5", "日本語", "éa", "<|endoftext|>", "<|ENDOFTEXT|>", "a b", "ÀÉ", "x y", "🙂👍", "́", "ΟΔΟΣ"]
    text = lambda n: "".join(rng.choice(bits) + rng.choice([" ", "\n", "\t", "  ", "\r\n", "\x0b"]) for _ in range(n))
    texts = [None, "", " ", *(text(rng.choice([1, 5, 400])) for _ in range(60)), text(9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packed(docs, path).collect()
    model = Tokenizer.from_file(path)
    seen = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.length) == (len(seen.setdefault(row.doc_id, [])), len(ids))
        assert row.ids_crc32 == zlib.crc32(row.ids)
        seen[row.doc_id] += ids
    assert seen == {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(row.sequence_id, 0) == row.offset
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 4096
    assert len(filled) <= 1 + -(-sum(filled.values()) // 4000)
    assert packed(docs.limit(0), path).count() == 0


def test_known_words_take_little_memory():
    """Numbers stand for the words of a large vocabulary."""
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    text = lambda first, last: next(W.slices(pa.array([" ".join(map(str, range(first, last)))])))
    tokens.encode(text(0, 100_000))
    tokens.clear()
    tracemalloc.start()
    try:
        for first in range(100_000, 200_000, 20_000):
            tokens.encode(text(first, first + 20_000))
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert len(tokens.lengths) == 100_000
    assert kept < 80 * 100_000


def test_the_fullest_sequence_closes_first():
    space = OpenSequences(10, 2)
    assert [space.place(n) for n in (7, 6, 5, 4, 3)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 5)]


def test_token_ids_stay_out_of_the_search_for_sequences(spark, monkeypatch):
    seen, best_fit = [], packing.best_fit
    monkeypatch.setattr(packing, "best_fit", lambda pieces, rows: seen.append((pieces.columns, rows)) or best_fit(pieces, rows))
    docs = spark.createDataFrame([(1, "word " * 5000), (1, "word"), (None, None)], "doc_id long, text string")
    rows = packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert [("ids" in columns, count) for columns, count in seen] == [(False, len(rows))]
    assert all(len(r.ids) == 4 * r.length and r.ids_crc32 == zlib.crc32(r.ids) for r in rows)
