"""Packing documents into fixed-length training sequences by best-fit decreasing.

Overlong documents are first cut into full windows.  What remains goes, longest
first, into the open window with the least room that still fits; a segment tree over
the remaining capacities finds it.  Where lengths fit badly (many documents just over
half a window, say), windows that stay emptier than a small tolerance are closed by
cutting pieces from the emptiest ones, so little padding remains for any lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.arrow import slices
from shopsight.llm.words import IDS, encoder, tokenizer_text

SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree whose nodes count the windows below them."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, n: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += n
            node //= 2

    def put(self, window: int, room: int) -> None:
        self.at[room].append(window)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of ``need`` or more, and its room."""
        node, count = self.leaves + need, self.count
        while not count[node]:
            while node & 1:  # a right child: the next larger capacities are further up
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.at[room].pop(), room


Piece = tuple[int, int, int]  # which document, first id, number of ids


def pack(pieces: list[Piece], length: int, tolerance: int) -> list[list[Piece]]:
    """Windows of at most ``length`` ids, each filled up to ``tolerance`` ids or holding a power of two."""
    windows: list[list[Piece]] = []
    used: list[int] = []
    tree = OpenWindows(length)
    for piece in sorted(pieces, key=lambda x: -x[2]):
        found = tree.take(piece[2])
        if found is None:
            found = len(windows), length
            windows.append([])
            used.append(0)
        at, room = found
        windows[at].append(piece)
        used[at] += piece[2]
        if room > piece[2]:
            tree.put(at, room - piece[2])
    order = sorted(range(len(windows)), key=lambda i: -used[i])
    full, spare = 0, len(order) - 1
    while full < spare:
        to, source = order[full], windows[order[spare]]
        room = length - used[to]
        if room <= tolerance:
            full += 1
        elif not source:
            spare -= 1
        else:
            doc, start, n = source.pop()
            moved = min(n, room)
            windows[to].append((doc, start, moved))
            used[to] += moved
            used[order[spare]] -= moved
            if moved < n:
                source.append((doc, start + moved, n - moved))
    if order and length - used[order[full]] > tolerance:  # the only window left with much room
        left = windows[order[full]]
        windows[order[full]] = []
        rest = sum(x[2] for x in left)
        while rest:
            size = room = 1 << (rest.bit_length() - 1)
            rest -= size
            windows.append([])
            while room:
                doc, start, n = left.pop()
                windows[-1].append((doc, start, min(n, room)))
                if n > room:
                    left.append((doc, start + room, n - room))
                room -= min(n, room)
    return [x for x in windows if x]


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048, end_id: int = 1,
                   tolerance: int = 16, buffered: int = 4 << 20) -> DataFrame:
    """Encode all documents and pack them; one row per piece of a document.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` as little-endian unsigned 32-bit integers.  A sequence is to be padded to
    ``length`` unless it holds a power of two, for which shorter batches exist.

    A null text is an empty one: its end id is packed alone.  Rows with null or repeated
    ``doc_id`` are packed like others.  Tasks pack what they read, about ``buffered``
    ids at a time, so documents are never shuffled and memory does not grow with them.
    """
    tokenizer = tokenizer_text(tokenizer_file)
    end = np.array([end_id], IDS).tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        names: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            windows, tails = [], []
            for i, x in enumerate(ids):
                n = len(x) // 4
                whole = n - n % length
                windows += [[(i, s, length)] for s in range(0, whole, length)]
                if n > whole:
                    tails.append((i, whole, n - whole))
            rows = []
            for window in windows + pack(tails, length, tolerance):
                offset = 0
                for i, s, n in window:
                    rows.append((names[i], s, n, len(ids[i]) // 4, sequence, offset, ids[i][4 * s : 4 * (s + n)]))
                    offset += n
                sequence += 1
            names.clear()
            ids.clear()
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], [x.split()[0] for x in SCHEMA.split(", ")])

        for part in slices(batches, "text"):
            names += part.column("doc_id").to_pylist()
            new = [x + end for x in encoder(tokenizer).encode(part.column("text").to_pylist())]
            ids += new
            held += sum(map(len, new)) // 4
            if held >= buffered:
                yield packed()
                held = 0
        if ids:
            yield packed()

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, SCHEMA)
