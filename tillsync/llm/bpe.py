"""Byte-level BPE: texts to token ids and back, equal to the tokenizers library.

A batch's new words are merged together: their symbols lie in one flat array, and
each round looks up all adjacent pairs by binary search in the sorted merge table
and joins the pair of lowest rank in every word. Words met before come from a
bounded store.

A very long word would need a round over all of it for each of thousands of ranks. Such
words are merged in the same order through an index of pairs by rank, and only pairs next
to a join are looked up again.

A null text is encoded and decoded as the empty text.
"""

from __future__ import annotations

import heapq
import json
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from tillsync.llm.batches import add_columns, spread

#: How byte-level BPE splits a text into words (the published pattern of this vocabulary).
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words whose ids a task keeps at hand, about, and the ids that they may have in all.
STORED_WORDS, STORED_IDS = 1 << 18, 1 << 21
#: Words of more bytes are merged one at a time.
LONG_WORD = 4096
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge table and token bytes of one tokenizer file, as flat arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, byte_of = spec["model"]["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for c, b in byte_of.items():
            self.of_byte[b] = ids[c]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order
        self.joined = np.array([ids[a + b] for a, b in merges], np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, ``NO_RANK`` if they are never joined."""
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[place] == keys, self.ranks[place], NO_RANK)

    def merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one word. Of two places that are joined, the left one stays."""
        size = len(word)
        # Place ``size`` lies after the last byte and before the first one.
        symbols = np.r_[self.of_byte[np.frombuffer(word, np.uint8)], 0]
        after, before = np.r_[1 : size + 1, size], np.r_[size, 0:size]
        rank, stays = np.full(size + 1, NO_RANK), np.ones(size + 1, bool)
        places_of: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def look_up(at: np.ndarray) -> None:
            rank[at] = np.where(after[at] < size, self.rank_of(symbols[at], symbols[after[at]]), NO_RANK)
            at = at[rank[at] != NO_RANK]
            at = at[np.argsort(rank[at], kind="stable")]
            ranks, starts = np.unique(rank[at], return_index=True)
            for r, places in zip(ranks.tolist(), np.split(at, starts[1:]), strict=False):
                if r not in places_of:
                    places_of[r] = []
                    heapq.heappush(waiting, r)
                places_of[r].append(places)

        look_up(np.arange(size))
        while waiting:
            lowest = heapq.heappop(waiting)
            at = np.unique(np.concatenate(places_of.pop(lowest)))
            at = at[rank[at] == lowest]
            if len(at):
                at = at[every_second(after[at[:-1]] == at[1:])]
                gone = after[at]
                symbols[at] = self.joined[lowest]
                after[at] = after[gone]
                before[after[at]] = at
                rank[gone], stays[gone] = NO_RANK, False
                left = before[at]
                look_up(np.union1d(at, left[left < size]))
        return symbols[:size][stays[:size]]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of tokens of each."""
        long = {i: self.merge_long(w) for i, w in enumerate(words) if len(w) > LONG_WORD}
        ids = [(np.full(len(found), i), found) for i, found in long.items()]
        short = [b"" if i in long else w for i, w in enumerate(words)]
        symbols = self.of_byte[np.frombuffer(b"".join(short), np.uint8)]
        owner = np.repeat(np.arange(len(short)), np.fromiter(map(len, short), np.int64, len(short)))
        while len(symbols):
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where(owner[:-1] == owner[1:], self.rank_of(symbols[:-1], symbols[1:]), NO_RANK)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.r_[first, len(symbols)])
            # Words without a known pair are complete and leave the rounds.
            done = np.repeat(lowest == NO_RANK, sizes)
            ids.append((owner[done], symbols[done]))
            active = ~done
            at = np.flatnonzero((rank == np.repeat(lowest, sizes)) & active)
            if len(at):
                at = at[every_second(np.diff(at) == 1)]
                symbols[at] = self.joined[rank[at]]
                active[at + 1] = False
            symbols, owner = symbols[active], owner[active]
        owners = np.concatenate([o for o, _ in ids]) if ids else np.zeros(0, np.int64)
        flat = np.concatenate([s for _, s in ids]) if ids else np.zeros(0, np.int64)
        order = np.argsort(owners, kind="stable")
        return flat[order], np.bincount(owners, minlength=len(words))


def every_second(touches: np.ndarray) -> np.ndarray:
    """Which pairs to join, where ``touches`` tells whether a pair ends where the next one
    starts: in a run of one repeated symbol every second pair, from the left."""
    n = np.arange(len(touches) + 1)
    run = np.maximum.accumulate(np.where(np.r_[False, touches], 0, n))
    return (n - run) % 2 == 0


class Encoder:
    """Text column to id lists, with the words met so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(WORDS).findall
        special = "|".join(regex.escape(s) for s in sorted(vocabulary.special, key=len, reverse=True))
        self.parts = regex.compile(f"({special})").split if special else lambda text: [text]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if self.vocabulary.special:
            # Special tokens are stored under keys that no word can equal.
            self.known = {(s,): i for i, s in enumerate(self.vocabulary.special)}
            self.ids = np.fromiter(self.vocabulary.special.values(), np.int32)
            self.sizes = np.ones(len(self.ids), np.int64)
            self.starts = np.arange(len(self.ids))

    def words(self, text: str) -> list:
        parts = self.parts(text)
        if len(parts) == 1:
            return self.split(text)
        return [w for i, p in enumerate(parts) for w in ([(p,)] if i % 2 else self.split(p))]

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        if len(self.known) > STORED_WORDS or len(self.ids) > STORED_IDS:
            self.forget()
        texts = [self.words(t) if t else [] for t in column.to_pylist()]
        new = list(set().union(*texts).difference(self.known))
        if new:
            ids, sizes = self.vocabulary.merge([w.encode() for w in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(sizes) - sizes]
            self.ids, self.sizes = np.r_[self.ids, ids.astype(np.int32)], np.r_[self.sizes, sizes]
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        flat = self.ids[spread(self.sizes[at], self.starts[at])]
        ends = np.r_[0, np.cumsum(self.sizes[at])][np.r_[0, np.cumsum(counts)]]
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))]


def decoder(vocabulary: Vocabulary):
    """Id lists to a text column. Bytes that are no UTF-8 become replacement characters."""

    def decode(column: pa.Array) -> list[pa.Array]:
        sizes = np.array(column.value_lengths().fill_null(0), np.int64)
        ids = np.array(column.flatten(), np.int64)
        data = vocabulary.bytes[spread(vocabulary.sizes[ids], vocabulary.starts[ids])].tobytes()
        ends = np.r_[0, np.cumsum(vocabulary.sizes[ids])][np.r_[0, np.cumsum(sizes)]]
        spans = zip(ends[:-1], ends[1:], strict=True)
        return [pa.array([data[a:b].decode("utf-8", "replace") for a, b in spans], pa.string())]

    return decode


def encode(df: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``, the token ids of the whole text. Strings of special tokens in a
    text become those tokens; none are added."""
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path))
    return add_columns(df, text_col, [StructField(ids_col, ArrayType(IntegerType()))], lambda: Encoder(shared.value))


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text that the ids stand for, special tokens included."""
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path))
    return add_columns(df, ids_col, [StructField(text_col, StringType())], lambda: decoder(shared.value))
