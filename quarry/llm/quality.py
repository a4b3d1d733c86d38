"""Document quality by the votes of similar labelled documents.

A text is described by how often each pair of neighbouring characters occurs, by kind of character
(so ``ab`` and ``xy`` are one term, ``a*`` another), by its words in a fixed number of hash buckets, and
by words that repeat at once. A truncated singular value decomposition of the labelled texts turns
these counts into short vectors. Every document is compared with all labelled vectors by exact cosine,
in blocks, and the most similar ones vote with their similarity as weight.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read
from quarry.session import ship_package

# Kinds of bytes: lower-case letter or part of a non-ASCII character 0, upper-case letter 1, digit 2,
# space 3, control character 4, and each punctuation mark its own.
_KIND = np.zeros(256, np.int64)
_KIND[:32] = 4
_KIND[127] = 4
for _mark, _kind in [(" ", 3), *((c, 1) for c in string.ascii_uppercase), *((c, 2) for c in string.digits),
                     *((c, 5 + i) for i, c in enumerate(string.punctuation))]:
    _KIND[ord(_mark)] = _kind
_KINDS = int(_KIND.max()) + 1
_WORDS = 1024
TERMS = _KINDS * _KINDS + _WORDS + 2
_BLOCK = 512


def term_weights(text: str | None) -> np.ndarray:
    """Square roots of the terms' shares of the text; zeros for an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(TERMS, np.float32)
    pairs, words = out[: _KINDS * _KINDS], out[_KINDS * _KINDS: -2]
    if len(data) > 1:
        kinds = _KIND[np.frombuffer(data, np.uint8)]
        pairs[:] = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=len(pairs)) / len(kinds)
    hashes = np.fromiter(map(zlib.crc32, data.lower().split()), np.int64)
    if len(hashes):
        words[:] = np.bincount(hashes % _WORDS, minlength=_WORDS) / len(hashes)
    for back in (1, 2):
        if len(hashes) > back:
            out[-back] = np.mean(hashes[back:] == hashes[:-back])
    return np.sqrt(out)


@dataclass
class NeighbourVotes:
    """A fitted classifier: the projection of term weights, and the labelled vectors."""

    rarity: np.ndarray
    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, weights: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> NeighbourVotes:
        def blocks() -> Iterator[np.ndarray]:
            return (weights[at: at + _BLOCK].astype(np.float32) for at in range(0, len(weights), _BLOCK))

        rarity = 1 + np.log(len(weights) / (1 + sum((b > 0).sum(axis=0) for b in blocks())))
        rarity = rarity.astype(np.float32)
        mean = sum((b * rarity).sum(axis=0) for b in blocks()) / len(weights)
        # the leading right singular vectors by subspace iteration, which needs no terms x terms matrix
        axes = np.random.default_rng(0).normal(size=(len(rarity), dimensions + 8)).astype(np.float32)
        for _ in range(12):
            axes = np.linalg.qr(axes)[0]
            axes = sum((c := b * rarity - mean).T @ (c @ axes) for b in blocks())
        axes = np.ascontiguousarray(np.linalg.qr(axes)[0][:, :dimensions])
        model = cls(rarity, mean, axes, np.zeros(0), labels.astype(np.float32), min(neighbours, len(labels)))
        model.vectors = np.concatenate([model.project(b) for b in blocks()])
        return model

    def project(self, weights: np.ndarray) -> np.ndarray:
        vectors = (weights * self.rarity - self.mean) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        out = []
        for at in range(0, len(texts), _BLOCK):
            vectors = self.project(np.array([term_weights(t) for t in texts[at: at + _BLOCK]]))
            cosine = vectors @ self.vectors.T
            nearest = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, : self.neighbours]
            votes = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-3) ** 4
            out.append((votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1))
        return np.concatenate(out).clip(0, 1) if out else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labelled: int = 6000, dimensions: int = 32,
                neighbours: int = 11) -> NeighbourVotes | None:
    """Fit on ``max_labelled`` labelled documents, chosen by the hash of their id (all, if there are fewer).

    That bound keeps the broadcast vectors and the fit on the driver small however many labels there
    are. Null labels and labels of unknown documents are left out; without any label there is no model.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"].astype(float), "hash": [zlib.crc32(str(i).encode()) for i in batch["id"]],
                                "weights": [term_weights(t).astype(np.float16).tobytes() for t in batch["text"]]})

    rows = sorted(map(tuple, texts.mapInPandas(weigh, "label double, hash long, weights binary").collect()),
                  key=lambda r: (r[1], r[2]))[:max_labelled]
    if not rows:
        return None
    known_labels = np.array([r[0] for r in rows])
    weights = np.frombuffer(b"".join(r[2] for r in rows), np.float16).reshape(len(rows), TERMS)
    del rows
    return NeighbourVotes.fit(weights, known_labels, dimensions, neighbours)


def quality_scores(docs: DataFrame, model: NeighbourVotes | None, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1, higher for better texts.

    The score depends on the text alone. Null counts as empty text. Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(name, F.lit(0.5))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)), dtype=float)

    return docs.withColumn(name, score(F.col(text_col)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from the labels of those not held out."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = quality_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
