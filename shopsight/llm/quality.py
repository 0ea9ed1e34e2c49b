"""Document quality by nearest-neighbour voting among labelled latent-semantic vectors.

Terms are hashed byte trigrams of a text, trigrams of its character classes (which tell
markup, shouting and tables whatever the words) and how often words repeat.  The largest
singular vectors of a labelled sample's term matrix give the latent space.  Every
document is compared with all labelled vectors, in blocks of exact cosine products, and
its nearest neighbours vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopsight.llm.arrow import add_columns, slices, text_bytes
from shopsight.llm.spans import VISIBLE, hashes, spans

WORD_TERMS, SHAPE_TERMS, REPEAT_TERMS = 1024, 1024, 24
TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS


def _classes() -> np.ndarray:
    """Small letters, capitals, digits and white space are a class each; other ASCII characters stand for themselves."""
    kinds = np.arange(256, dtype=np.uint32)
    for n, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\r\n\v\f")):
        kinds[[ord(x) for x in members]] = n
    kinds[128:] = 0
    return kinds


CLASSES = _classes()


def terms(texts: pa.Array) -> np.ndarray:
    """Damped term counts of each text, one row of ``TERMS`` numbers; zeros for null and empty texts."""
    values, offsets = text_bytes(texts)
    n = len(texts)
    out = np.zeros((n, TERMS), np.float32)
    if len(values):
        text_of = np.repeat(np.arange(n), np.diff(offsets))
        same = text_of[2:] == text_of[:-2]
        rows = text_of[2:][same]
        for base, width, codes in ((0, WORD_TERMS, values.astype(np.uint32)), (WORD_TERMS, SHAPE_TERMS, CLASSES[values])):
            mixed = ((codes[:-2] << 16) ^ (codes[1:-1] << 8) ^ codes[2:]) * np.uint32(2654435761)
            column = (mixed >> np.uint32(32 - (width.bit_length() - 1)))[same]
            out[:, base : base + width] = np.bincount(rows * width + column, minlength=n * width).reshape(n, width)
        starts, ends, owner = spans(values, offsets, VISIBLE)
        key = hashes(values, starts, ends)
        words = np.maximum(np.bincount(owner, minlength=n), 1)
        adjacent = np.bincount(owner[1:][(key[1:] == key[:-1]) & (owner[1:] == owner[:-1])], minlength=n) / words
        order = np.lexsort((key, owner))
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[order][1:] != key[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        distinct = np.bincount(owner[order][fresh], minlength=n) / words
        long = np.minimum(np.bincount(owner, ends - starts, minlength=n) / words / 20, 0.999)
        has_words = np.bincount(owner, minlength=n) > 0
        for block, share in enumerate((adjacent, distinct, long)):
            out[has_words, WORD_TERMS + SHAPE_TERMS + 8 * block + np.minimum(share[has_words] * 8, 7).astype(int)] = 1
    length = np.maximum(np.diff(offsets), 1)[:, None]
    out[:, : WORD_TERMS + SHAPE_TERMS] = np.sqrt(out[:, : WORD_TERMS + SHAPE_TERMS] / length)
    return out


@dataclass
class QualityModel:
    """Everything a task needs to score texts; its size is set by the sample, not by the corpus."""

    weights: np.ndarray  # of each term
    space: np.ndarray  # terms x latent dimensions
    vectors: np.ndarray  # labelled texts x latent dimensions, of length one
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = (counts * self.weights) @ self.space
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.project(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        similar = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype(np.float64) ** 8
        return np.clip((similar * self.labels[best]).sum(axis=1) / similar.sum(axis=1), 0, 1)


def fit_model(counts: np.ndarray, labels: np.ndarray, dimensions: int = 64, neighbours: int = 15) -> QualityModel:
    """Latent space and labelled vectors from the term counts of labelled texts."""
    weights = np.ones(TERMS, np.float32)
    if len(labels):
        seen = np.maximum((counts > 0).mean(axis=0), 1 / len(labels))
        weights = (1 - np.log(seen)).astype(np.float32)
    weights[WORD_TERMS : WORD_TERMS + SHAPE_TERMS] *= 2
    weights[WORD_TERMS + SHAPE_TERMS :] = 1
    weighted = counts * weights
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    model = QualityModel(weights, vectors[:, -dimensions:].astype(np.float32), np.zeros((0, dimensions), np.float32), labels.astype(np.float64), neighbours)
    model.vectors = model.project(counts).astype(np.float32)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, most_per_label: int = 2500) -> QualityModel:
    """Fit a model on a sample of about ``most_per_label`` labelled documents for each label.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  Rows with a null in either are left
    out.  The sample is chosen by a hash of ``doc_id``, so it is the same in every run.
    """
    marked = labels.select("doc_id", (F.col("quality") > 0).cast("int").alias("quality")).dropna().dropDuplicates(["doc_id"])
    sizes = {r.quality: r["count"] for r in marked.groupBy("quality").count().collect()}
    share = F.coalesce(*(F.when(F.col("quality") == q, F.lit(min(1.0, most_per_label / n))) for q, n in sizes.items()), F.lit(0.0))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = [x.tobytes() for x in terms(part.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(rows, pa.binary())], ["quality", "terms"])

    found = sorted((bytes(r.terms), r.quality) for r in sample.mapInArrow(run, "quality int, terms binary").toLocalIterator())
    counts = np.frombuffer(b"".join(x for x, _ in found), np.float16).reshape(-1, TERMS).astype(np.float32)
    return fit_model(counts, np.array([y for _, y in found], np.int64))


def with_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and ``quality_score``, from the whole ``text`` alone.

    Scores go from 0 to 1, higher is better.  Null and empty texts share one score: the
    vote of the labelled texts nearest to no terms at all.  A model without labelled texts
    scores everything 0.5.  A column named ``quality_score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample's size
    keep = [x for x in keep or docs.columns if x != "quality_score"]
    added = StructType([StructField("quality_score", DoubleType())])
    return add_columns(docs, keep, added, lambda part: [pa.array(shared.value.score(terms(part.column("text"))))])
