"""Ranked lexical search: the best documents for each query text, by words they share.

The work goes over the corpus twice.  The first pass counts the query words in every document and
stores the counts, from which the corpus statistics follow.  The second takes blocks of documents.
For each query a bitmap over the block's documents marks who holds which of its words, and turning
the bitmaps groups the documents by their mask of words present.  A mask's maximum score is the sum
of its words' largest contributions in the block.  Masks are evaluated from the highest maximum
down, until no other can reach the worst of the best documents found.

Queries are handled in blocks of bounded size, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.arrow import slices
from shopsight.llm.known_words import split_words, word_numbers
from shopsight.llm.staging import Stages

#: Characters of query text in a block, and documents evaluated at once at least.
QUERIES, AT_ONCE = 1 << 20, 64
#: The share of a document's length in how its counts are damped, in hundredths, and the scale of contributions.
LENGTH_SHARE, SCALE = 25, 1_000_000_000
NO_ID = (1 << 63) - 1


@dataclass
class Queries:
    """Query texts as distinct word numbers with how often each occurs."""

    names: list
    vocabulary: pa.Array
    words: tuple[np.ndarray, ...]
    repeats: tuple[np.ndarray, ...]


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """All items but null ones, by ``item_id`` and ``text``, in blocks of about ``QUERIES`` characters (one at least)."""

    def block(rows: list) -> Queries:
        found, counts = split_words(pa.array([r.text for r in rows], pa.string()))
        coded = found.dictionary_encode()
        each = [np.unique(x, return_counts=True) for x in np.split(coded.indices.to_numpy(), np.cumsum(counts)[:-1])]
        return Queries([r.item_id for r in rows], coded.dictionary, *zip(*each))

    rows, size = [], 0
    for row in items.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL").toLocalIterator():
        if rows and size + len(row.text) > QUERIES:
            yield block(rows)
            rows, size = [], 0
        rows.append(row)
        size += len(row.text)
    if rows:
        yield block(rows)


def word_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id``, ``n`` (all words of a text), and the ``words`` of ``vocabulary`` in it with their ``counts``; texts without words are left out."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            numbers, n = word_numbers(part.column("text"), sent.value)
            owner = np.repeat(np.arange(len(n)), n)[numbers > 0]
            pairs, counts = np.unique(owner << 32 | numbers[numbers > 0], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs >> 32, np.arange(len(n) + 1)).astype(np.int32))
            words = pa.array((pairs & 0xFFFFFFFF).astype(np.int32) - np.int32(1))
            batch = pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.ListArray.from_arrays(offsets, words), pa.ListArray.from_arrays(offsets, pa.array(counts))],
                ["doc_id", "n", "words", "counts"])
            yield batch.filter(pa.array(n > 0))

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n bigint, words array<int>, counts array<bigint>")


class Documents:
    """Word counts of a block of documents, and what each word adds to a document's score."""

    def __init__(self, part: pa.RecordBatch, words: int, documents: int, length: int):
        self.ids = part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        lists = part.column("words")
        self.borders = np.concatenate((np.zeros(1, np.int64), np.cumsum(lists.value_lengths().to_numpy())))
        self.word, count = lists.flatten().to_numpy(), part.column("counts").flatten().to_numpy()
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.borders))
        damping = 100 - LENGTH_SHARE + LENGTH_SHARE * part.column("n").to_numpy() * documents // length
        self.gain = SCALE * count // (1000 * count + 12 * damping[doc])
        self.most = np.zeros(words, np.int64)
        np.maximum.at(self.most, self.word, self.gain)
        self.holders = np.split(doc[np.argsort(self.word, kind="stable")], np.cumsum(np.bincount(self.word, minlength=words))[:-1])

    def masks(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct masks of the ``words`` present, as packed bits, and which one each document has."""
        bits = np.zeros((len(self.ids), (len(words) + 7) // 8), np.uint8)
        for i, w in enumerate(words.tolist()):
            bits[self.holders[w], i >> 3] |= 128 >> (i & 7)
        groups = pa.Array.from_buffers(pa.binary(bits.shape[1]), len(bits), [None, pa.py_buffer(bits)]).dictionary_encode()
        distinct = np.frombuffer(groups.dictionary.buffers()[1], np.uint8)[: len(groups.dictionary) * bits.shape[1]]
        return distinct.reshape(-1, bits.shape[1]), groups.indices.to_numpy()

    def scores(self, docs: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Exact scores of some documents, given each word's ``value``."""
        size = np.diff(self.borders)[docs]
        ends = np.cumsum(size)
        at = np.arange(size.sum()) + np.repeat(self.borders[docs] - ends + size, size)
        total = np.concatenate((np.zeros(1, np.int64), np.cumsum(value[self.word[at]] * self.gain[at])))
        return total[ends] - total[ends - size]

    def improve(self, best: np.ndarray, words: np.ndarray, value: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best of these documents and of ``best``, as scores over document ids."""
        if not len(words):
            return best
        masks, group = self.masks(words)
        reach, limit = value[words] * self.most[words], np.zeros(len(masks), np.int64)
        for i in range(0, masks.shape[1], 64):  # a few hundred words at a time, for long queries
            part = reach[8 * i : 8 * i + 512]
            limit += np.unpackbits(masks[:, i : i + 64], axis=1, count=len(part)).astype(np.int64) @ part
        order = np.argsort(-limit[group], kind="stable")
        limits, at, size = limit[group[order]], 0, max(AT_ONCE, k)
        while at < len(order) and limits[at] > 0 and (best.shape[1] < k or limits[at] >= best[0, -1]):
            # All documents of a mask are evaluated together, with those of the next masks until there are enough.
            end = int(np.searchsorted(-limits, -limits[min(at + size, len(order)) - 1], side="right"))
            score = self.scores(order[at:end], value)
            both = np.concatenate((best, np.stack((score, self.ids[order[at:end]]))[:, score > 0]), axis=1)
            best, at, size = both[:, np.lexsort((both[1], -both[0]))[:k]], end, 2 * size
        return best


def _search_block(docs: DataFrame, queries: Queries, item_type: str, k: int) -> DataFrame:
    spark, stages = docs.sparkSession, Stages(docs.sparkSession, "search")
    counted = stages.write(word_counts(docs, queries.vocabulary))
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    holders = {r.word: r["count"] for r in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(w, 0) + 1))) for w in range(len(queries.vocabulary))], np.int64)
    sent = spark.sparkContext.broadcast((queries, weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, weight = sent.value
        best, value = [np.zeros((2, 0), np.int64)] * len(given.words), np.zeros(len(weight), np.int64)
        for batch in batches:
            block = Documents(batch, len(weight), documents, length)
            for q, (words, repeats) in enumerate(zip(given.words, given.repeats)):
                value[words] = weight[words] * repeats
                best[q] = block.improve(best[q], words, value, k)
                value[words] = 0
        score, ids = np.concatenate(best, axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [x.shape[1] for x in best])), pa.array(ids, mask=ids == NO_ID), pa.array(score)],
            ["query", "doc_id", "score"])

    found = counted.mapInArrow(run, "query int, doc_id bigint, score bigint")
    names = spark.createDataFrame(list(enumerate(queries.names)), f"query int, item_id {item_type}")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Ranked within parts first, so that no task gets a query's documents from all tasks.
    part = F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))
    some = found.withColumn("part", F.spark_partition_id() % 64).withColumn("place", part).where(F.col("place") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` documents that fit each item's text best.

    A word counts more the fewer documents hold it, and less with each repeat and in long documents.
    Only scores above 0 are returned, and equal ones rank by ``doc_id``, those without one last.
    Repeated rows are documents, or items, of their own.  Null texts and texts without words are
    neither counted as documents nor found, and items without words find nothing.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    kind = items.schema["item_id"].dataType.simpleString()
    results = [_search_block(docs, queries, kind, k) for queries in query_blocks(items)]
    if not results:
        return items.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionAll, results)
