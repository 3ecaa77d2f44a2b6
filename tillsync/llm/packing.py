"""Pack texts into training sequences of token ids without padding.

Every text ends with an end id. What a text has beyond whole sequences waits with the rests of
others. Each new sequence takes the longest rest and those others that fill its room best: a
bitset tells which sums of waiting lengths can be made, and going back through its steps gives
how many rests of each length to take. Where no sum fills the room, the longest waiting rest is
cut. The last rests of a task make up sequences as long as powers of two, which need no padding.

A task packs its own texts, so no ids are shuffled and a lost task repeats its work alone.
Null texts are empty ones, of which only the end id remains. Repeated and null keys are packed
like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsync.llm.batches import pieces
from tillsync.llm.bpe import Vocabulary

SIZE = 1024
END = 0
#: Rests that wait before a sequence is filled from them, and pieces of an output batch.
WAITING, BATCH = 1024, 2048

#: How byte-level BPE splits a text into words (the published pattern, without steps back).
WORDS = r" ?\p{L}++| ?\p{N}++|'(?:[sdmt]|ll|ve|re)| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: Blanks that are too many for the pattern's look ahead.
LONG_BLANK = regex.compile(r"\p{White_Space}{50000,}+")

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def tokens_of(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Bytes of the ordinary tokens of a tokenizer file, and its special tokens."""
    vocabulary = Vocabulary(path)
    data, ends = vocabulary.bytes.tobytes(), vocabulary.starts + vocabulary.sizes
    special = set(vocabulary.special.values())
    spans = enumerate(zip(vocabulary.starts, ends, strict=True))
    return {data[a:b]: i for i, (a, b) in spans if i not in special}, vocabulary.special


def encoded(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text. Very long blanks are single words, but for a last character that
    may belong to the next one."""
    ids, start = [], 0
    for blank in LONG_BLANK.finditer(text) if len(text) >= 50_000 else ():
        last = blank.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), blank.end())
        end = blank.end() if last else blank.end() - 1
        ids.append(encoding.encode_to_numpy(text[start : blank.start()], allowed_special="all"))
        ids.append(np.array(encoding._encode_single_piece(text[blank.start() : end]), np.uint32))
        start = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[start:], allowed_special="all"), [END]]).astype("<u4")


def best_fill(counts: np.ndarray, room: int) -> list[int]:
    """Lengths to take, of which ``counts`` wait, so that their sum comes closest to ``room``."""
    sums, steps, within = 1, [], (2 << room) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        steps.append((length, sums))
        left, some = min(int(counts[length]), room // length), 1
        while left:
            some = min(some, left)
            sums |= sums << some * length & within
            left, some = left - some, some * 2
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken.append(length)
    return taken


class Packer:
    """Deals texts into sequences; ``done`` holds the pieces dealt so far.

    A rest is (row, start, ids, tokens of its text)."""

    def __init__(self, first: int):
        self.sequence, self.done = first, []
        self.rests: list[list[tuple]] = [[] for _ in range(SIZE)]
        self.counts, self.total = np.zeros(SIZE, np.int64), 0

    def add(self, row, ids: np.ndarray) -> None:
        whole = len(ids) // SIZE * SIZE
        for start in range(0, whole, SIZE):
            self.close([(row, start, ids[start : start + SIZE], len(ids))])
        self.wait((row, whole, ids[whole:].copy(), len(ids)))
        while self.counts.sum() > WAITING:
            self.fill()

    def wait(self, rest: tuple) -> None:
        if n := len(rest[2]):
            self.rests[n].append(rest)
            self.counts[n] += 1
            self.total += n

    def take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.total -= length
        return self.rests[length].pop()

    def longest(self) -> tuple:
        return self.take(int(np.flatnonzero(self.counts)[-1]))

    def close(self, sequence: list[tuple]) -> None:
        offset = 0
        for row, start, ids, tokens in sequence:
            self.done.append((row, start, len(ids), tokens, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def cut(self, rest: tuple, length: int) -> tuple:
        """The first ``length`` ids of a rest; the others wait again."""
        row, start, ids, tokens = rest
        self.wait((row, start + length, ids[length:], tokens))
        return row, start, ids[:length], tokens

    def fill(self) -> None:
        """Close one sequence of ``SIZE`` ids from at least as many waiting ones."""
        sequence = [self.longest()]
        sequence += [self.take(n) for n in best_fill(self.counts, SIZE - len(sequence[0][2]))]
        while room := SIZE - sum(len(ids) for _, _, ids, _ in sequence):
            rest = self.longest()
            sequence.append(self.cut(rest, min(room, len(rest[2]))))
        self.close(sequence)

    def finish(self) -> None:
        while self.total >= SIZE:
            self.fill()
        while self.total:
            room, sequence = 1 << self.total.bit_length() - 1, []
            while room:
                rest = self.longest()
                sequence.append(self.cut(rest, min(room, len(rest[2]))))
                room -= len(sequence[-1][2])
            self.close(sequence)


def packed(vocabulary: Callable[[], tuple], schema: StructType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that packs the rows (key, text) of one task."""

    def batch_of(done: list[tuple], keys: pa.DataType) -> pa.RecordBatch:
        columns = zip(*done, strict=True)
        types = [keys, *[pa.int64()] * 5, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, special = vocabulary()
        encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        packer = Packer(TaskContext.get().partitionId() << 40)
        keys = None
        for batch in batches:
            keys = batch.column(0).type
            for start, length in pieces(batch.column(1)):
                part = batch.slice(start, length)
                for key, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    packer.add(key, encoded(encoding, text or ""))
                    if len(packer.done) >= BATCH:
                        yield batch_of(packer.done, keys)
                        packer.done = []
        packer.finish()
        if packer.done:
            yield batch_of(packer.done, keys)

    return run


def pack(df: DataFrame, tokenizer_path: str, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all texts into sequences of ``SIZE`` ids, each id in one piece.

    Returns a row per piece: the key, ``start`` (ids of its text before it), ``length``,
    ``doc_tokens`` (ids of the text with its end id), ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` as unsigned little-endian numbers of 32 bits. Strings of special tokens in a text
    become those tokens."""
    shared = df.sparkSession.sparkContext.broadcast(tokens_of(tokenizer_path))
    rows = df.select(key_col, F.col(text_col).alias("text"))
    schema = StructType([rows.schema[0], *StructType.fromDDL(PIECES).fields])
    return rows.mapInArrow(packed(lambda: shared.value, schema), schema)
