"""Benchmark passages inside training texts, found with suffix arrays.

The training texts of each Arrow slice form a shard.  A shard's suffix array lists its word
positions sorted by the words that follow them.  Every suffix of every test item is looked up in
it by binary search, which gives all places of its first words and its longest verbatim match.  Suffixes that start outside runs of test words cannot match and are left out.

Test items go to all shards in blocks of bounded size, however many there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shopsight.llm.arrow import slices
from shopsight.llm.known_words import split_words, word_numbers
from shopsight.llm.staging import Stages

#: Characters of item text in a block, and bytes of training text in a shard.
BLOCK, SHARD = 16 << 20, 8 << 20


@dataclass
class Block:
    """Test items as word numbers, and a suffix of one for every word that begins a window."""

    names: list[str | None]
    vocabulary: pa.Array
    words: np.ndarray
    #: Of each suffix: its item, where it starts and ends in ``words``, how many words its window has, its place in the item.
    item: np.ndarray
    start: np.ndarray
    end: np.ndarray
    window: np.ndarray
    place: np.ndarray


def make_block(names: list[str | None], texts: list[str | None], window: int) -> Block:
    found, counts = split_words(pa.array(texts, pa.string()))
    coded = found.dictionary_encode()
    words = np.append(coded.indices.to_numpy().astype(np.int32) + np.int32(1), np.int32(0))
    ends = np.cumsum(counts)
    item = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(item))
    size = np.minimum(counts, window)[item]
    whole = start + size <= ends[item]
    item, start, size = item[whole], start[whole], size[whole]
    return Block(names, coded.dictionary, words, item, start, ends[item], size, start - (ends - counts)[item])


def blocks(items: DataFrame, window: int) -> Iterator[Block]:
    """All items, by ``item_id`` and ``text``, in blocks of about ``BLOCK`` characters (one item at least)."""
    names, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text IS NOT NULL").toLocalIterator():
        if names and size + len(row.text) > BLOCK:
            yield make_block(names, texts, window)
            names, texts, size = [], [], 0
        names.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    if names:
        yield make_block(names, texts, window)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` sorted by the ``depth`` words from there on, by prefix doubling."""
    rank, known = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while known < depth and len(words):
        later = np.zeros_like(rank)
        later[: max(len(rank) - known, 0)] = rank[known:] + 1
        key = (rank << 32) | later
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank[order] = new
        known *= 2
        if new[-1] == len(words) - 1:
            break
    return order


def _bound(array: np.ndarray, words: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray) -> np.ndarray:
    """First place in each range of the suffix array whose word at ``depth`` is not below ``word``."""
    low, high = low.copy(), high.copy()
    while len(at := np.flatnonzero(low < high)):
        middle = (low[at] + high[at]) >> 1
        below = words[array[middle] + depth] < word[at]
        low[at[below]] = middle[below] + 1
        high[at[~below]] = middle[~below]
    return low


def search(array: np.ndarray, words: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The range of the suffix array where each test suffix's window lies; a zero must follow every run of ``words``."""
    low, high = np.zeros(len(block.start), np.int64), np.full(len(block.start), len(array))
    for depth in range(block.window.max(initial=0)):
        at = np.flatnonzero((low < high) & (block.window > depth))
        word = block.words[block.start[at] + depth]
        low[at], high[at] = _bound(array, words, low[at], high[at], depth, word), _bound(array, words, low[at], high[at], depth, word + 1)
    return low, high


def extend(array: np.ndarray, words: np.ndarray, block: Block, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The length of each test suffix's longest match, and the range of all places that have it; zeros where no window matched."""
    out = np.zeros((3, len(low)), np.int64)
    # Big-endian numbers compare like words, so whole passages are compared at once.
    text, items = words.astype(">i4").tobytes(), block.words.astype(">i4").tobytes()
    for i in np.flatnonzero(low < high).tolist():
        first, last, known = int(low[i]), int(high[i]), int(block.window[i])
        start, end = int(block.start[i]) + known, int(block.end[i])

        def place(passage: bytes, side=bisect_left) -> int:
            return side(array, passage, first, last, key=lambda x: text[4 * (x + known) : 4 * (x + known) + len(passage)])

        near = place(items[4 * start : 4 * end])
        more = 0
        for x in array[max(near - 1, first) : min(near + 1, last)] + known:  # the longest match is next to where the suffix belongs
            size = min(end - start, len(words) - x)
            differs = words[x : x + size] != block.words[start : start + size]
            more = max(more, int(differs.argmax()) if differs.any() else size)
        passage = items[4 * start : 4 * (start + more)]
        out[:, i] = known + more, place(passage), place(passage, bisect_right)
    return tuple(out)


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and the range each is from."""
    size = high - low
    owner = np.repeat(np.arange(len(low)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[owner], owner


def _runs(mask: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the true runs of ``mask``, none of which crosses a border between texts."""
    edge = np.zeros(len(mask) + 1, bool)
    edge[borders] = True
    edge[1:-1] |= mask[1:] != mask[:-1]
    edge = np.flatnonzero(edge)
    true = mask[edge[:-1]]
    return edge[:-1][true], edge[1:][true]


class Shard:
    """The suffix array over some training texts, of runs of test words that can hold a window."""

    def __init__(self, texts: pa.Array, block: Block):
        numbers, self.counts = word_numbers(texts, block.vocabulary)
        self.borders = np.concatenate((np.zeros(1, np.int64), np.cumsum(self.counts)))
        starts, ends = _runs(numbers > 0, self.borders)
        fits = ends - starts >= block.window.min(initial=1 << 30)
        # A zero after each run ends every match there.
        self.places, _ = _ranges(starts[fits], ends[fits] + 1)
        words = numbers[np.minimum(self.places, max(len(numbers) - 1, 0))]
        words[np.cumsum(ends[fits] - starts[fits] + 1) - 1] = 0
        self.words = words
        self.array = suffix_array(words, int((block.end - block.start).max(initial=0)))
        self.array = self.array[words[self.array] > 0]
        self.low, self.high = search(self.array, words, block)

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, places, side="right") - 1

    def windows(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often the change into and out of windows occurs at each word, and pairs of text and item that share a window."""
        found = np.flatnonzero(self.low < self.high)
        # Equal windows have equal ranges, so each place is visited once for all items that share it.
        ranges, which = np.unique(np.stack((self.low[found], self.high[found], block.window[found])), axis=1, return_inverse=True)
        at, owner = _ranges(ranges[0], ranges[1])
        places = self.places[self.array[at]]
        change = np.bincount(places, minlength=self.borders[-1] + 1) - np.bincount(places + ranges[2][owner], minlength=self.borders[-1] + 1)
        held = np.unique(np.stack((self.text_of(places), owner)), axis=1)
        by_range = np.argsort(which, kind="stable")
        first = np.searchsorted(which[by_range], np.arange(ranges.shape[1] + 1))
        users, pair = _ranges(first[held[1]], first[held[1] + 1])
        pairs = np.unique(np.stack((held[0][pair], block.item[found][by_range[users]])), axis=1)
        return change, pairs[0], pairs[1]


def overlap_of(texts: pa.Array, block: Block, hits: pa.Array | None = None, names: pa.Array | None = None) -> list[pa.Array]:
    """Words of each text, how many lie in test passages, where these lie, and the names of the items.

    ``hits`` and ``names`` are those found with earlier blocks.
    """
    shard = Shard(texts, block)
    borders = shard.borders
    change, text, item = shard.windows(block)
    if hits is not None:
        at = hits.flatten().to_numpy() + np.repeat(borders[:-1], hits.value_lengths().to_numpy())
        change = change + np.bincount(at[::2], minlength=len(change)) - np.bincount(at[1::2], minlength=len(change))
    covered = np.cumsum(change)[:-1] > 0
    starts, ends = _runs(covered, borders)
    owner = shard.text_of(starts)
    places = np.stack((starts - borders[owner], ends - borders[owner]), axis=1).ravel()
    lists = 2 * np.searchsorted(owner, np.arange(len(texts) + 1))
    total = np.concatenate((np.zeros(1, np.int64), np.cumsum(covered)))
    named = [set(x) for x in names.to_pylist()] if names is not None else [set() for _ in range(len(texts))]
    for t, i in zip(text.tolist(), item.tolist()):
        if block.names[i] is not None:
            named[t].add(block.names[i])
    return [pa.array(shard.counts), pa.array(total[borders[1:]] - total[borders[:-1]]), pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(places)),
            pa.array([sorted(x) for x in named], pa.list_(pa.string()))]


def _sent(items: DataFrame, window: int) -> Iterator[Broadcast]:
    """All test items, block after block; a single empty one if there are none."""
    if window < 1:
        raise ValueError("window must be at least 1")
    empty = True
    for block in blocks(items, window):
        empty = False
        yield items.sparkSession.sparkContext.broadcast(block)
    if empty:
        yield items.sparkSession.sparkContext.broadcast(make_block([], [], window))


def with_overlap(docs: DataFrame, items: DataFrame, window: int = 10, keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs``, and how much of each text is also in test items.

    ``n_words`` counts a text's words and ``n_hit`` those inside a passage of ``window`` words (or
    of a whole item, if it has fewer) that an item also has.  ``item_ids`` names these items,
    sorted as text.  Null and empty texts have no words; items without words occur nowhere.  An
    item without ``item_id`` still marks words, but cannot be named.  Rows may repeat.
    """
    keep = list(keep)
    added = {"n_words": LongType(), "n_hit": LongType(), "__hits": ArrayType(LongType()), "item_ids": ArrayType(StringType())}
    if set(added) & set(keep):
        raise ValueError("keep names a column that is added")
    table = docs.select(*keep, F.col("text").cast("string").alias("__text"))
    kept, stages = table.columns, Stages(docs.sparkSession, "overlap")

    def marked(sent: Broadcast):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "__text", SHARD):
                before = [part.column(x) for x in ("__hits", "item_ids") if x in part.schema.names]
                yield pa.RecordBatch.from_arrays([*(part.column(x) for x in kept), *overlap_of(part.column("__text"), sent.value, *before)], [*kept, *added])
        return run

    for n, sent in enumerate(_sent(items, window)):
        if n:  # stored, so that executors hold one block at a time
            table = stages.write(table)
        table = table.mapInArrow(marked(sent), StructType([*(table.schema[x] for x in kept), *(StructField(x, kind) for x, kind in added.items())]))
    return table.select(*keep, "n_words", "n_hit", "item_ids")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold a passage of a test item; see ``with_overlap``."""
    stages = Stages(docs.sparkSession, "overlap")

    def clean(sent: Broadcast):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text", SHARD):
                yield part.filter(pc.equal(overlap_of(part.column("text"), sent.value)[1], 0))
        return run

    for n, sent in enumerate(_sent(items, window)):
        docs = (stages.write(docs) if n else docs).mapInArrow(clean(sent), docs.schema)
    return docs


def longest_matches(docs: DataFrame, items: DataFrame, least: int = 10) -> DataFrame:
    """Each item's longest passage that some document has word for word, if it has ``least`` words or is a whole item.

    Returns ``item_id``, ``n_words``, ``item_start``, ``doc_id`` and ``doc_start``; the starts count
    words from 0.  Of equally long passages the one of the smallest ``doc_id`` is named, then the
    first in it.  Items without ``item_id`` share a row.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def matches(sent: Broadcast):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = sent.value
            for part in slices(batches, "text", SHARD):
                ids = part.column("doc_id").fill_null((1 << 63) - 1).to_numpy(zero_copy_only=False)
                shard = Shard(part.column("text"), block)
                length, low, high = extend(shard.array, shard.words, block, shard.low, shard.high)
                most = np.zeros(len(block.names), np.int64)
                np.maximum.at(most, block.item, length)
                best = np.flatnonzero((length > 0) & (length == most[block.item]))
                at, owner = _ranges(low[best], high[best])
                places, suffix = shard.places[shard.array[at]], best[owner]
                text = shard.text_of(places)
                order = np.lexsort((block.place[suffix], places - shard.borders[text], ids[text], block.item[suffix]))
                item = block.item[suffix[order]]
                first = order[np.flatnonzero(np.diff(item, prepend=-1))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.names[i] for i in block.item[suffix[first]]], pa.string()), pa.array(length[suffix[first]]), pa.array(block.place[suffix[first]]),
                     part.column("doc_id").take(pa.array(text[first])), pa.array((places - shard.borders[text])[first])],
                    ["item_id", "n_words", "item_start", "doc_id", "doc_start"])
        return run

    found = reduce(DataFrame.unionAll, (
        docs.mapInArrow(matches(sent), "item_id string, n_words bigint, item_start bigint, doc_id bigint, doc_start bigint") for sent in _sent(items, least)))
    order = F.struct((-F.col("n_words")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_start", "item_start")
    best = found.groupBy("item_id").agg(F.min(order).alias("best"))
    return best.select("item_id", (-F.col("best.shortness")).alias("n_words"), "best.item_start", "best.doc_id", "best.doc_start")
