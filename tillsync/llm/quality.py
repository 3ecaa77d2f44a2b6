"""Text quality by naive Bayes support vectors.

A text is described by the n-grams that occur in it: of its characters, of its outline
(letters reduced to their case, digits to one sign), and of whether each word repeats
the one before. Each indicator is scaled by how much likelier it is in good texts than
in bad ones, and a linear hinge-loss model over the scaled indicators is fitted by dual
coordinate descent. Its margins are turned into probabilities on texts it was not
fitted on.

Null and empty texts have no n-grams; they get the score of the model's bias alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from tillsync.llm.batches import add_columns
from tillsync.llm.language import letters

#: Labelled texts that a model is fitted on, at most.
TRAINING_TEXTS = 6000
BUCKETS = 1 << 17
EPOCHS = 12
FOLDS = 4
COST = 1.0


def outline(codes: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Code points with letters reduced to their case, digits to 0, and runs of small
    letters beyond two cut short."""
    letter = letters()[codes]
    out = np.where(letter, np.where(upper, 65, 97), codes)
    out = np.where((codes >= 48) & (codes <= 57), 48, out)
    same = np.zeros(len(out), bool)
    same[2:] = (out[2:] == out[1:-1]) & (out[1:-1] == out[:-2]) & letter[2:]
    return out[~same]


def grams(text: str) -> np.ndarray:
    """Distinct hashed n-grams of one text."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    small = text.lower()
    folded = np.frombuffer(small.encode("utf-32-le"), np.uint32).astype(np.int64)
    upper = codes != folded if len(folded) == len(codes) else np.zeros(len(codes), bool)
    found = np.zeros(BUCKETS, bool)
    words = small.split()
    repeats = np.fromiter(map(str.__eq__, words[1:], words), np.int64, max(0, len(words) - 1))
    for view, (chars, most) in enumerate(((folded, 3), (outline(codes, upper), 5), (repeats, 4))):
        key = np.zeros(len(chars) + 1, np.uint64) + np.uint64(view + 1)
        for _ in range(most):
            if len(key) < 2:
                break
            key = (key[:-1] + chars[len(chars) - len(key) + 1 :].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
            found[(key >> np.uint64(40)) % np.uint64(BUCKETS)] = True
    return np.flatnonzero(found).astype(np.int32)


class Model:
    """Weights per n-gram bucket, a bias, and the margins' calibration."""

    def __init__(self, texts: list[np.ndarray], good: np.ndarray):
        self.fit(texts, good)
        folds = np.arange(len(texts)) % FOLDS
        margins = np.zeros(len(texts))
        if len(texts) >= 4 * FOLDS and 0 < good.sum() < len(good):
            for k in range(FOLDS):
                part = Model.__new__(Model)
                part.fit([t for t, f in zip(texts, folds, strict=True) if f != k], good[folds != k])
                for i in np.flatnonzero(folds == k):
                    margins[i] = part.margin(texts[i])
        self.calibrate(margins, good)

    def fit(self, texts: list[np.ndarray], good: np.ndarray) -> None:
        counts = np.ones((2, BUCKETS))
        for t, g in zip(texts, good, strict=True):
            counts[int(g), t] += 1
        ratio = np.log(counts[1] / (good.sum() + 2)) - np.log(counts[0] / ((~good).sum() + 2))
        self.weights, self.bias = np.zeros(BUCKETS), 0.0
        values = [ratio[t] / max(np.sqrt((ratio[t] ** 2).sum()), 1e-9) for t in texts]
        alpha, sign = np.zeros(len(texts)), np.where(good, 1.0, -1.0)
        # The rarer class weighs as much as the other.
        cost = COST * len(good) / 2 / np.where(good, max(1, good.sum()), max(1, (~good).sum()))
        random = np.random.default_rng(0)
        weights = np.zeros(BUCKETS)
        for _ in range(EPOCHS):
            for i in random.permutation(len(texts)):
                t, x = texts[i], values[i]
                slack = 1 - sign[i] * (weights[t] @ x + self.bias)
                new = min(max(alpha[i] + slack / 2, 0.0), cost[i])
                if step := (new - alpha[i]) * sign[i]:
                    weights[t] += step * x
                    self.bias += step
                    alpha[i] = new
        self.ratio, self.weights = ratio**2, weights * ratio

    def margin(self, text: np.ndarray) -> float:
        return float(self.weights[text].sum() / max(np.sqrt(self.ratio[text].sum()), 1e-9) + self.bias)

    def calibrate(self, margins: np.ndarray, good: np.ndarray) -> None:
        """Logistic regression of the label on the margin, by Newton's method."""
        x = np.stack([margins, np.ones(len(margins))])
        # Softened targets keep the curve finite where margins separate the classes.
        target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
        self.curve = np.array([1.0, 0.0])
        for _ in range(30 if len(margins) else 0):
            p = 1 / (1 + np.exp(-np.clip(self.curve @ x, -30, 30)))
            hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
            self.curve += np.clip(np.linalg.solve(hessian, x @ (target - p) - 1e-3 * self.curve), -2, 2)
        self.curve[0] = max(self.curve[0], 1e-3)

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        margins = np.array([self.margin(grams(t or "")) for t in column.to_pylist()])
        return [pa.array(1 / (1 + np.exp(-np.clip(self.curve[0] * margins + self.curve[1], -30, 30))))]


def fit(documents: DataFrame, labels: DataFrame, key_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Learn from texts whose key has a label of 0 or 1.

    At most ``TRAINING_TEXTS`` labelled texts are used, chosen by a hash of the key;
    rows with a null key, text or label teach nothing. Of a key with several labels
    the larger counts.
    """
    usable = labels.filter(F.col(label_col).isin(0, 1) & F.col(key_col).isNotNull())
    usable = usable.groupBy(F.col(key_col).alias("key")).agg(F.max(label_col).alias("label"))
    chosen = usable.orderBy(F.xxhash64("key"), "key").limit(TRAINING_TEXTS)
    texts = documents.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")).filter("text is not null")
    # TRAINING_TEXTS keys and labels: under 200 KB whatever the size of the corpus.
    sample = texts.join(F.broadcast(chosen), "key")
    field = StructField("grams", ArrayType(IntegerType()))
    described = add_columns(sample, "text", [field], lambda: lambda c: [pa.array([grams(t) for t in c.to_pylist()], pa.list_(pa.int32()))])
    rows = described.select("key", "label", "grams").toArrow().sort_by("key").slice(0, TRAINING_TEXTS)
    found = [g.values.to_numpy() for g in rows["grams"]]
    return Model(found, np.array(rows["label"], dtype=np.int64) == 1)


def score(df: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the probability (0 to 1) that a text is of good quality."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return add_columns(df, text_col, [StructField(score_col, DoubleType())], lambda: shared.value)
