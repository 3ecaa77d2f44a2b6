"""Language identification with one character language model per language.

Each language gets an interpolated Kneser-Ney model over lower-cased letters and
single spaces. The models are merged into one sorted array of n-gram hashes per
order, with a column of log-probabilities for each language, so a character costs
one binary search. A text belongs to the language of lowest cross-entropy per
character, and is rejected when even that lies far above what texts of that
language show.

Texts that are null or have no letter are ``und`` with score 0 and are rejected.
"""

from __future__ import annotations

import functools
import pickle
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField
from pyspark.sql.window import Window

from tillsync.llm.batches import add_columns, spread

ORDER = 4
#: Labelled texts each language is learned from, at most: about 1 MB of model each.
TEXTS_PER_LANGUAGE = 300
#: Characters outside every model share this many equal parts of the reserved mass.
UNSEEN_CHARACTERS = 4096
#: Characters scored at once, so that memory does not grow with a text.
STRETCH = 1 << 16
#: Standard deviations above a language's usual cross-entropy at which a text is rejected.
REJECT_AT = 6.0

BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE, PAD = 32, 1


@functools.cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts in one array, each text after ``ORDER`` padding
    characters, with the start and length of each. Whatever is no letter becomes a
    single space; a text without letters has length 0."""
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    letter = letters()[codes]
    after_letter = np.zeros(len(codes), bool)
    after_letter[1:] = letter[:-1] & (owner[1:] == owner[:-1])
    kept = letter | after_letter
    lengths = np.bincount(owner[kept], minlength=len(texts))
    starts = np.cumsum(lengths + ORDER) - lengths
    out = np.full(int(lengths.sum()) + ORDER * len(texts), PAD, np.uint64)
    out[spread(lengths, starts)] = np.where(letter, codes, SPACE)[kept]
    return out, starts, lengths


def hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For n = 1 to ORDER, the hash of the n-gram that ends at each position."""
    out = [codes + np.uint64(1)]
    for _ in range(ORDER - 1):
        longer = np.zeros_like(codes)
        longer[1:] = out[-1][:-1] * BASE + out[0][1:]
        out.append(longer)
    return out


def fit_language(texts: list[str]) -> list[dict]:
    """Interpolated Kneser-Ney probabilities of every n-gram seen, lowest order first.

    The highest order counts occurrences, lower ones the different characters seen
    before the n-gram.
    """
    codes, starts, lengths = characters(texts)
    grams = hashes(codes)
    keys, first, counts = np.unique(grams[-1][at := spread(lengths, starts)], return_index=True, return_counts=True)
    orders = [(keys, at[first], counts)]
    for n in range(ORDER - 2, -1, -1):
        at = orders[0][1]
        keys, first, counts = np.unique(grams[n][at], return_index=True, return_counts=True)
        orders.insert(0, (keys, at[first], counts))
    model: list[dict] = []
    for n, (keys, at, counts) in enumerate(orders):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(max(once / max(1, once + 2 * twice), 0.1), 0.9)
        context = grams[n - 1][at - 1] if n else np.zeros(len(at), np.uint64)
        contexts, of = np.unique(context, return_inverse=True)
        total = np.bincount(of, counts)
        spare = discount * np.bincount(of) / total
        shorter = grams[n - 1][at] if n else None
        lower = model[-1]["p"][np.searchsorted(model[-1]["keys"], shorter)] if n else 1 / UNSEEN_CHARACTERS
        p = (counts - discount) / total[of] + spare[of] * lower
        model.append({"keys": keys, "p": p, "context": context, "shorter": shorter, "contexts": contexts, "spare": spare})
    return model


class Models:
    """The models of several languages side by side, over the union of their n-grams."""

    def __init__(self, languages: list[str], models: list[list[dict]]):
        self.languages = languages
        self.orders = []
        for n in range(ORDER):
            parts = [m[n] for m in models]
            contexts = np.unique(np.concatenate([p["contexts"] for p in parts]))
            spare = np.zeros((len(contexts), len(parts)))
            keys, first = np.unique(np.concatenate([p["keys"] for p in parts]), return_index=True)
            for j, p in enumerate(parts):
                spare[np.searchsorted(contexts, p["contexts"]), j] = np.log(p["spare"])
            context = np.concatenate([p["context"] for p in parts])[first]
            logs = spare[np.searchsorted(contexts, context)]
            if n:
                shorter = np.concatenate([p["shorter"] for p in parts])[first]
                logs = logs + self.orders[-1][1][np.searchsorted(self.orders[-1][0], shorter)]
            else:
                logs = logs - np.log(UNSEEN_CHARACTERS)
            for j, p in enumerate(parts):
                logs[np.searchsorted(keys, p["keys"]), j] = np.log(p["p"])
            self.orders.append((keys, logs.astype(np.float32), contexts, spare.astype(np.float32)))

    def log_probabilities(self, grams: list[np.ndarray], at: np.ndarray, n: int = ORDER - 1) -> np.ndarray:
        """Of the character at each position, given those before it: a column per language."""
        keys, logs, contexts, spare = self.orders[n]
        wanted = grams[n][at]
        found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        out = logs[found]
        if len(miss := np.flatnonzero(keys[found] != wanted)):
            if n == 0:
                out[miss] = spare[0] - np.float32(np.log(UNSEEN_CHARACTERS))
                return out
            rest = self.log_probabilities(grams, at[miss], n - 1)
            context = grams[n - 1][at[miss] - 1]
            place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = contexts[place] == context
            rest[known] += spare[place[known]]
            out[miss] = rest
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and the characters scored."""
        codes, starts, lengths = characters(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(codes), STRETCH):
            # The characters before a stretch are context for its first ones.
            context = min(start, ORDER)
            some = codes[start - context : start + STRETCH]
            at = np.flatnonzero(some[context:] != PAD) + context
            if len(at):
                owner = np.searchsorted(starts, at + start - context, side="right") - 1
                first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                logs = self.log_probabilities(hashes(some), at)
                sums[owner[first]] += np.add.reduceat(logs, first, axis=0, dtype=np.float64)
        out = np.where(lengths[:, None] > 0, -sums / np.maximum(lengths, 1)[:, None], np.inf)
        return out, lengths


def fit_and_calibrate(texts: list[str]) -> tuple[list[dict], tuple[float, float, float]]:
    """A language's model from four fifths of its texts, and what the others show:
    their usual cross-entropy, its spread between texts and that between characters."""
    held = texts[::5] if len(texts) >= 5 else texts
    rest = [t for i, t in enumerate(texts) if i % 5] if len(texts) >= 5 else texts
    model = fit_language(rest if any(characters(rest)[2]) else texts)
    entropies, lengths = Models([""], [model]).entropies(held)
    some = lengths > 0
    if not some.any():
        return model, (8.0, 1.0, 3.0)
    usual = float(np.average(entropies[some, 0], weights=lengths[some]))
    between = float(np.std(entropies[some & (lengths >= 200), 0])) if (lengths >= 200).any() else 0.0
    return model, (usual, max(between, 0.2), 3.0)


class Identifier:
    """Merged models with the rejection limits of each language."""

    def __init__(self, fitted: list[tuple[str, list[dict], tuple[float, float, float]]]):
        fitted = sorted(fitted, key=lambda x: x[0])
        self.limits = np.array([x[2] for x in fitted])
        self.models = Models([x[0] for x in fitted], [x[1] for x in fitted]) if fitted else None

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        texts = [t or "" for t in column.to_pylist()]
        if self.models is None:
            return [pa.array(["und"] * len(texts)), pa.array([0.0] * len(texts)), pa.array([True] * len(texts))]
        entropies, lengths = self.models.entropies(texts)
        best = entropies.argmin(axis=1)
        lowest = entropies[np.arange(len(texts)), best]
        some = lengths > 0
        gaps = np.where(some[:, None], entropies - np.where(some, lowest, 0)[:, None], 0)
        score = np.where(some, 1 / np.exp(-gaps * np.clip(lengths, 1, 50)[:, None]).sum(axis=1), 0.0)
        usual, between, within = self.limits[best].T
        limit = usual + REJECT_AT * np.sqrt(between**2 + within**2 / np.maximum(lengths, 1))
        names = np.array([*self.models.languages, "und"], dtype=object)[np.where(some, best, -1)]
        return [pa.array(names, pa.string()), pa.array(score), pa.array(~some | (lowest > limit))]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id") -> Identifier:
    """Learn an identifier from labelled texts.

    ``TEXTS_PER_LANGUAGE`` whole texts of each language are used, chosen by a hash of
    their key; rows with a null text or language teach nothing. Each language is
    fitted in a task of its own and only the finished models come to the driver.
    """
    rows = labelled.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = rows.select("key", "lang").withColumn("n", F.row_number().over(order))
    chosen = chosen.filter(F.col("n") <= TEXTS_PER_LANGUAGE).select("key", "lang").distinct()
    # A few hundred keys per language: small whatever the size of the corpus.
    sample = rows.join(F.broadcast(chosen), ["key", "lang"], "left_semi")

    def learn(group: pa.Table) -> pa.Table:
        texts = group.sort_by([("key", "ascending"), ("text", "ascending")])["text"].to_pylist()[:TEXTS_PER_LANGUAGE]
        models = [pickle.dumps(fit_and_calibrate(texts))] if characters(texts)[2].any() else []
        return pa.table({"lang": group["lang"][: len(models)], "model": pa.array(models, pa.binary())})

    fitted = sample.groupBy("lang").applyInArrow(learn, "lang string, model binary").collect()
    return Identifier([(r["lang"], *pickle.loads(r["model"])) for r in fitted])


def identify(df: DataFrame, identifier: Identifier, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row of ``df``."""
    shared = df.sparkSession.sparkContext.broadcast(identifier)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    return add_columns(df, text_col, fields, lambda: shared.value)
