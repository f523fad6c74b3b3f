"""Scores texts for toxicity with averaged subword embeddings and a linear softmax.

Every word is a bag of character n-grams, and each n-gram's hash picks one embedding. A text is the
average of the embeddings of its n-grams, and a linear softmax turns that into the chance of being
toxic. Embeddings and softmax are trained together. A misspelt or newly compounded word shares most
n-grams with words seen in training, so it scores alike.

Only n-grams that stand in clearly more texts of one class have an embedding. The others say nothing
about the class and would only thin out the average of a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternworks.llm.minimizers import BASE, BYTE_CODES, LETTERS, words_of

SIZES = (3, 4, 5, 6)
BITS = 20
DIMENSIONS = 8
#: Standard errors by which the shares of toxic and clean texts with an n-gram must differ.
CLEAR = 6.0
#: Added to the number of n-grams that an average is taken over, so that a lone chance hit weighs little.
SILENT = 4


@dataclass
class Model:
    embedding: np.ndarray  # one row per known n-gram bucket
    weights: np.ndarray  # of the softmax: dimensions x 2
    bias: np.ndarray
    row: np.ndarray  # of each bucket in the embedding; -1 if unknown


def subwords(texts: list[str | None], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all words, as arrays (text, bucket); only those in ``known`` buckets if it is given.

    A word is read with one mark before and after it, so "<ab>" has the 3-grams "<ab" and "ab>".
    """
    data, _, _, _ = words_of(pa.array([f" {x or ''} " for x in texts], pa.string()))
    bounds = np.cumsum([0, *(len(x.encode()) + 2 if x else 2 for x in texts)])
    letters = LETTERS[data]
    codes = BYTE_CODES[np.where(letters, data, 0)]
    # Marks before each byte: an n-gram with a mark inside it spans two words.
    marks = np.concatenate(([0], np.cumsum(~letters, dtype=np.int32)))
    hashes, found = codes, []
    for size in range(2, SIZES[-1] + 1):
        hashes = hashes[:-1] * np.uint64(BASE) + codes[size - 1:]
        if size in SIZES:
            buckets = (hashes >> np.uint64(64 - BITS)).astype(np.int32)
            at = np.arange(len(buckets)) if known is None else np.flatnonzero(known[buckets])
            at = at[marks[at + size - 1] == marks[at + 1]]
            found.append((np.searchsorted(bounds, at, side="right") - 1, buckets[at]))
    text, bucket = (np.concatenate(x) for x in zip(*found))
    return text, bucket


def train(texts: list[str | None], toxic: list[int], steps: int = 200, rate: float = 0.05, seed: int = 0) -> Model:
    """Fits embeddings and softmax to labelled texts, with Adam over all of them at once."""
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():  # nothing to tell apart
        return Model(np.zeros((0, DIMENSIONS)), np.zeros((DIMENSIONS, 2)), np.zeros(2), np.full(1 << BITS, -1, np.int32))
    # Each text is read twice, so that only the n-grams worth an embedding are ever held.
    inside = np.zeros((2, 1 << BITS), np.int32)
    for text, label in zip(texts, toxic.astype(int).tolist()):
        inside[label, np.unique(subwords([text])[1])] += 1
    sizes = [max(1, (~toxic).sum()), max(1, toxic.sum())]
    overall = (inside[0] + inside[1]) / len(texts)
    error = np.sqrt(overall * (1 - overall) * (1 / sizes[0] + 1 / sizes[1])) + 1e-9
    known = np.flatnonzero(np.abs(inside[1] / sizes[1] - inside[0] / sizes[0]) > CLEAR * error)
    row = np.full(1 << BITS, -1, np.int32)
    row[known] = np.arange(len(known))

    parts, wanted = [], row >= 0
    for i, text in enumerate(texts):
        grams, times = np.unique(row[subwords([text], wanted)[1]], return_counts=True)
        parts.append((np.full(len(grams), i), grams, times))
    text, gram, times = (np.concatenate(x) for x in zip(*parts))
    share = times / (np.bincount(text, times, len(texts)) + SILENT)[text]
    target = np.column_stack((~toxic, toxic)).astype(float)
    random = np.random.default_rng(seed)
    parameters = [random.normal(0, 0.1, (len(known), DIMENSIONS)), random.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in parameters]
    for step in range(1, steps + 1):
        embedding, weights, bias = parameters
        mean = np.column_stack([np.bincount(text, embedding[gram, d] * share, len(texts)) for d in range(DIMENSIONS)])
        error = (softmax(mean @ weights + bias) - target) / len(texts)
        back = error @ weights.T
        gradients = [np.column_stack([np.bincount(gram, back[text, d] * share, len(known)) for d in range(DIMENSIONS)]), mean.T @ error, error.sum(axis=0)]
        for x, gradient, (m, v) in zip(parameters, gradients, moments):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return Model(*parameters, row)


def softmax(logits: np.ndarray) -> np.ndarray:
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def score(texts: list[str | None], model: Model) -> np.ndarray:
    """Chance of each text to be toxic; without any known n-gram, that of the bias alone."""
    text, bucket = subwords(texts, model.row >= 0)
    count = np.bincount(text, minlength=len(texts)) + SILENT
    rows = model.embedding[model.row[bucket]]
    mean = np.column_stack([np.bincount(text, x, len(texts)) for x in rows.T]) / count[:, None]
    return softmax(mean @ model.weights + model.bias)[:, 1]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_class: int = 4000) -> Model:
    """Trains on at most ``per_class`` labelled documents of each class, those with the smallest hashed ids.

    Rows without an id or label are left out. With one class or none, every score is 0.5.
    """
    rows = labels.select(F.col(id_col).cast("long").alias("doc"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = [rows.where(F.col("label") == x).orderBy(F.xxhash64("doc"), "doc").limit(per_class) for x in (0, 1)]
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("content"))
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc").orderBy("doc", "label").select("content", "label").toArrow()
    return train(sample["content"].to_pylist(), sample["label"].to_pylist())


def scored(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Each row, whole in the column ``document``, with its ``score`` from 0 to 1. A null text is empty."""
    rows = docs.select(F.struct("*").alias("document"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part.column("document").field(text_col).cast(pa.string()).to_pylist()
                yield pa.RecordBatch.from_arrays([part.column("document"), pa.array(score(texts, shared.value))], ["document", "score"])

    return rows.mapInArrow(scan, rows.select("document", F.lit(0.0).alias("score")).schema)
