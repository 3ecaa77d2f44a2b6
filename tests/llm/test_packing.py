"""Packed sequences hold every id of the tokenizer library once, without gaps or padding."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillsync.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_best_fill_matches_a_plain_search():
    r = random.Random(5)
    for _ in range(200):
        lengths, room = [r.randint(1, 15) for _ in range(r.randint(0, 7))], r.randint(0, 30)
        sums = {sum(some) for n in range(len(lengths) + 1) for some in itertools.combinations(lengths, n)}
        taken = packing.best_fill(np.bincount(lengths, minlength=40), room)
        assert sum(taken) == max(s for s in sums if s <= room)
        assert all(taken.count(n) <= lengths.count(n) for n in taken)


def packed(spark, texts):
    """Check the pieces of ``texts``; returns the lengths of the sequences."""
    rows = spark.createDataFrame([(t, i, 7) for i, t in enumerate(texts)], "text string, doc_id int, start int")
    library = Tokenizer.from_file(TOKENIZER)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(rows, TOKENIZER).collect():
        assert len(r.ids) == 4 * r.length
        documents[r.doc_id].append((r.start, r.length, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(documents) == len(texts)
    for i, found in documents.items():
        ids = np.frombuffer(b"".join(p[2] for p in sorted(found)), "<u4").tolist()
        assert ids == [*library.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert {p[3] for p in found} == {len(ids)}
    for found in [*documents.values(), *sequences.values()]:
        found.sort()
        assert [p[0] for p in found] == [0, *itertools.accumulate(p[1] for p in found)][:-1]
    return [sum(p[1] for p in s) for s in sequences.values()]


def test_texts_are_packed_whole_without_padding(spark):
    r = random.Random(6)
    texts = [" ".join(r.choices(["it's", "a", "Größe", "\n\n", "12", "語", "<|endoftext|>", "\x1c"], k=r.randint(0, 900))) for _ in range(400)]
    sizes = packed(spark, [*texts, texts[0], None, ""])
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sizes)
    assert sum(n == 1024 for n in sizes) > 50


def test_very_long_texts(spark):
    letters = "".join(random.Random(7).choices("cdefgh", k=200_000))
    blank = " " * 1_500_000
    packed(spark, [letters, blank + "x", "x" + blank, blank + "<|endoftext|>\n" + blank + "\ny", "word " * 100_000])


def test_no_texts(spark):
    assert packed(spark, []) == []
