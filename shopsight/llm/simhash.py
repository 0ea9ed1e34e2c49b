"""SimHash near-duplicates through an inverted index of byte positions.

A 64-bit fingerprint is read as eight bytes.  Two fingerprints that differ in at
most ``max_bits`` bits differ in at most that many bytes, so they share at least
``8 - max_bits`` bytes at the same positions.  The index has one posting list for
each choice of that many positions and each value of the bytes there: a pair's
tally of shared bytes reaches the guaranteed minimum exactly when it meets in such
a list.  With two bits a list can hold 65,536 different fingerprints at most,
whatever the corpus, since only two bytes are free.  The bits of the pairs in a
list are then compared, and each list passes on a spanning tree of its links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.arrow import slices
from shopsight.llm.components import connected_components
from shopsight.llm.staging import Stages

SEED = 42


def simhash(text: str | None, words: int = 3) -> int:
    """The 64-bit fingerprint of one text; 0 when it has no words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in runs), np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, text_id, bits)``: a hash of every document's text, and its fingerprint as a signed 64-bit number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            bits = np.array([simhash(x, words) for x in part.column("text").to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_id"), pa.array(bits)], ["doc_id", "text_id", "bits"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_id"), text.alias("text")).mapInArrow(
        run, "doc_id bigint, text_id bigint, bits bigint")


def _tree(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever the close pairs among ``values`` connect."""
    links, rest = [], values
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                frontier += list(rest[near])
                rest = rest[~near]
    return links


def _close_pairs(max_bits: int):
    """Reads rows sorted by posting list; yields the links within each list."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        held_choice = np.zeros(0, np.int32)

        def links(choice, key, bits):
            new = np.flatnonzero((choice[1:] != choice[:-1]) | (key[1:] != key[:-1])) + 1
            starts = np.concatenate(([0], new))
            sizes = np.diff(np.append(starts, len(key)))
            pairs = starts[sizes == 2]
            near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_bits] if len(pairs) else pairs
            found = list(zip(bits[near].tolist(), bits[near + 1].tolist()))
            for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                found += _tree(bits[s : s + n], max_bits)
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        for batch in batches:
            choice = np.concatenate((held_choice, batch.column("choice").to_numpy()))
            key = np.concatenate((held_key, batch.column("key").to_numpy()))
            bits = np.concatenate((held, batch.column("bits").to_numpy().view(np.uint64)))
            if not len(key):
                continue
            last = int(np.argmax((choice == choice[-1]) & (key == key[-1])))  # the last list may go on in the next batch
            held_choice, held_key, held = choice[last:], key[last:], bits[last:]
            if last:
                yield links(choice[:last], key[:last], bits[:last])
        if len(held_key):
            yield links(held_choice, held_key, held)

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(a, b)``: links between different fingerprints, enough to connect all that are close."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")
    masks = [sum(255 << (8 * i) for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.explode(F.array(*(
        F.struct(F.lit(n).alias("choice"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for n, m in enumerate(signed))))
    postings = distinct.select("bits", lists.alias("at")).select("at.choice", "at.key", "bits")
    return (postings.repartition("choice", "key").sortWithinPartitions("choice", "key")
            .mapInArrow(_close_pairs(max_bits), "a bigint, b bigint").distinct())


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``fingerprints`` with each document's ``group`` and the group's smallest ``doc_id`` as ``component_id``."""
    stages = Stages(docs.sparkSession, "simhash")
    marked = stages.write(fingerprints(docs, words))
    owners = stages.write(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(owners.select("bits"), max_bits), "a", "b")
    grouped = owners.join(groups, owners.bits == groups.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return marked.join(stages.write(grouped.join(smallest, "group").select("bits", "group", "component_id")), "bits")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits at
    most; ``component_id`` is the smallest ``doc_id`` reachable through links.
    Texts that are null or have no words get fingerprint zero and are linked by it
    like any other.  Repeated rows stay, each with its own row.  A null ``doc_id``
    never names a component unless all its documents lack one.
    """
    return _grouped(docs, words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest ``doc_id`` stays.

    A document without ``doc_id`` stays only where its whole group lacks one.  Groups are
    made of texts, so different texts that share a ``doc_id``, or have none, each stay.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    kept = _grouped(docs, words, max_bits).groupBy("group").agg(F.min(order).alias("kept")).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_id").alias("kept_text"))
    hashed = docs.withColumn("__text_id", F.xxhash64(F.col("text").cast("string")))
    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("kept_id")) & (F.col("__text_id") == F.col("kept_text"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__text_id"]).drop("__text_id")
