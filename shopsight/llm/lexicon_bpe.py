"""Byte-level BPE with a transducer lexicon of the corpus's frequent words.

The words that are most frequent in the corpus are compiled, with their ids, into a
minimal acyclic automaton: words share prefixes and suffixes, and counting the words
passed over on the way yields a word's number, which leads to its ids.  The automaton is
one file that every process of an executor maps into memory.  Words outside it are merged
by the tokenizer's rules, many at a time.  Both give exactly what the tokenizer gives.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.arrow import slices
from shopsight.llm.words import IDS, tokenizer_text
from shopsight.session import scratch_path

#: How byte-level tokenizers of this kind split a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
DONE = np.iinfo(np.int64).max


def byte_names() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary: printable Latin-1 ones for themselves, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Merges:
    """A tokenizer's vocabulary and merge rules, applied to many words at once."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        before, model = spec["pre_tokenizer"], spec["model"]
        if before["type"] != "ByteLevel" or before["add_prefix_space"] or spec["normalizer"] or model["type"] != "BPE":
            raise ValueError("a byte-level BPE tokenizer without normalizer or prefix space is needed")
        names, vocab = byte_names(), model["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.texts = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for word, i in vocab.items():
            self.texts[i] = bytes(map(names.__getitem__, word))
        for word, i in self.special.items():
            self.texts[i] = word.encode()
        self.of_byte = np.zeros(256, np.int64)
        for name, b in names.items():
            self.of_byte[b] = vocab[name]
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.slots = 1 << 19
        self.keys, self.ranks = np.full(self.slots + 64, -1, np.int64), np.full(self.slots + 64, DONE, np.int64)
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slot(keys).tolist())):
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.ranks[slot] = key, rank
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.split = regex.compile(PATTERN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(45)).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; DONE for pairs that never merge."""
        keys = left << 32 | right
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ranks[slot], DONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0))
        while len(open_):
            slot[open_] += 1
            held = self.keys[slot[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
        return out

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, merged as a whole; no word may be empty."""
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        closed_ids, closed_words = [], []
        while len(ids):
            rank = np.full(len(ids), DONE)
            rank[:-1] = np.where(word[1:] == word[:-1], self._rank(ids[:-1], ids[1:]), DONE)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(ids)))
            least = np.minimum.reduceat(rank, starts)
            live = np.repeat(least != DONE, sizes)
            if not live.all():
                closed_ids.append(ids[~live])
                closed_words.append(word[~live])
                ids, word, rank, least = ids[live], word[live], rank[live], np.repeat(least, sizes)[live]
            else:
                least = np.repeat(least, sizes)
            at = np.flatnonzero((rank == least) & (rank != DONE))
            if len(at) > 1 and (np.diff(at) == 1).any():  # in a run such as "aaa" every other pair merges, from the left
                run = np.cumsum(np.concatenate(([True], np.diff(at) != 1))) - 1
                first = np.flatnonzero(np.concatenate(([True], np.diff(at) != 1)))
                at = at[(np.arange(len(at)) - first[run]) % 2 == 0]
            if len(at):
                ids[at] = self.made[rank[at]]
                keep = np.ones(len(ids), bool)
                keep[at + 1] = False
                ids, word = ids[keep], word[keep]
        ids, word = np.concatenate([np.zeros(0, np.int64), *closed_ids]), np.concatenate([np.zeros(0, np.int64), *closed_words])
        order = np.argsort(word, kind="stable")
        raw = ids[order].astype(IDS).tobytes()
        cuts = (4 * np.searchsorted(word[order], np.arange(len(words) + 1))).tolist()
        return list(map(raw.__getitem__, map(slice, cuts, cuts[1:])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text: special tokens are cut out, the rest is split by the pattern and merged."""
        pieces: list[list[str]] = []
        for text in texts:
            parts = self.cut.split(text) if self.cut else [text]
            pieces.append([y for x in parts for y in ([x] if x in self.special else self.split.findall(x))])
        new = sorted({x for part in pieces for x in part} - self.special.keys())
        known = dict(zip(new, self.merge([x.encode() for x in new]))) | {x: np.array([i], IDS).tobytes() for x, i in self.special.items()}
        return [b"".join(map(known.__getitem__, part)) for part in pieces]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, IDS).tolist())).decode("utf-8", "replace")


@lru_cache(2)
def merges(tokenizer: str) -> Merges:
    """One set of rules per process and tokenizer."""
    return Merges(tokenizer)


def compile_lexicon(words: dict[str, bytes]) -> np.ndarray:
    """A minimal acyclic automaton of ``words`` and their ids as one array of 64-bit numbers.

    Words are added in order; once the next word leaves a branch, its states are final and
    equal ones are shared.  The array holds the sizes of its parts, then the edges (state and
    byte, target, words passed over), then where each word's ids start, then the ids.
    """
    entries = sorted((w.encode(), ids) for w, ids in words.items())
    shared: dict[tuple, int] = {}
    numbered: list[tuple] = []
    path: list[list] = [[False, []]]  # accepting, edges as (byte, target); one state for each byte of the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepting, edges = path.pop()
            state = (accepting, tuple(edges))
            if state not in shared:
                shared[state] = len(numbered)
                numbered.append(state)
            path[-1][1].append((last[len(path) - 1], shared[state]))

    for word, _ in entries:
        common = len(os.path.commonprefix((word, last)))
        close(common)
        path += [[False, []] for _ in word[common:]]
        path[-1][0] = True
        last = word
    close(0)
    numbered.append((path[0][0], tuple(path[0][1])))
    below = np.zeros(len(numbered), np.int64)
    edges = []
    for state, (accepting, out) in enumerate(numbered):  # targets come before their sources
        passed = int(accepting)
        for byte, target in out:
            edges.append((state << 8 | byte, target, passed))
            passed += int(below[target])
        below[state] = passed
    table = np.array(sorted(edges), np.int64).reshape(-1, 3).T
    accepts = np.array([x for x, _ in numbered], np.int64)
    starts = np.cumsum([0, *(len(ids) // 4 for _, ids in entries)])
    ids = np.frombuffer(b"".join(x for _, x in entries), IDS).astype(np.int64)
    return np.concatenate(([table.shape[1], len(accepts), len(starts)], table.ravel(), accepts, starts, ids)).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled automaton, all of them one byte at a time."""

    def __init__(self, compiled: np.ndarray):
        edges, states, words = compiled[:3].tolist()
        self.keys, self.targets, self.passed, self.accepts, self.starts, self.ids = np.split(
            compiled[3:], np.cumsum([edges, edges, edges, states, words]))
        self.root = states - 1

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number in the lexicon, or -1."""
        out = np.full(len(words), -1)
        if not len(self.keys) or not words:
            return out
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        values = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        live, depth = np.arange(len(words)), 0
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        while len(live):
            ended = lengths[live] == depth
            done = live[ended]
            out[done] = np.where(self.accepts[state[ended]] == 1, number[ended], -1)
            live, state, number = live[~ended], state[~ended], number[~ended]
            key = state << 8 | values[starts[live] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            live, state, number = live[found], self.targets[edge[found]], number[found] + self.passed[edge[found]]
            depth += 1
        return out

    def look_up(self, words: list[str]) -> dict[str, bytes]:
        """The ids of those words that the lexicon has."""
        numbers = self.numbers([x.encode() for x in words])
        ids = self.ids.astype(IDS).tobytes()
        starts = (4 * self.starts).tolist()
        return {w: ids[starts[n] : starts[n + 1]] for w, n in zip(words, numbers.tolist()) if n >= 0}


@lru_cache(2)
def _mapped(name: str) -> Lexicon:
    return Lexicon(np.memmap(SparkFiles.get(name), np.int64, "r"))


def frequent_words(docs: DataFrame, most: int = 50_000, counters: int = 200_000) -> list[str]:
    """The words that follow a space most often in the corpus, counted over all texts.

    A task holds ``counters`` counts at most.  When it needs more, it lowers all counts by the
    median, which misjudges a word by no more than its task's words over half the counters.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                counts.update(text.split(" ")[1:])
            if len(counts) > counters:
                middle = int(np.median(np.fromiter(counts.values(), np.int64)))
                counts = Counter({w: n - middle for w, n in counts.items() if n > middle})
        top = counts.most_common(2 * most)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    found = docs.select(F.col("text").cast("string")).where("text is not null").mapInArrow(run, "word string, n bigint")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [r.word for r in top.collect() if r.word and len(r.word) < 100]


def share_lexicon(docs: DataFrame, tokenizer: str, most: int = 50_000) -> str:
    """Compile the corpus's frequent words, store the file in the shared folder and have executors fetch it; returns its name."""
    rules, spark = merges(tokenizer), docs.sparkSession
    words = [" " + x for x in frequent_words(docs, most) if not x[0].isspace() and not any(s in x for s in rules.special)]
    compiled = compile_lexicon(dict(zip(words, rules.encode(words))))
    target = scratch_path(spark, "lexicon")
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(compiled.tobytes()))
    out.close()
    spark.sparkContext.addFile(target)
    return os.path.basename(urlparse(target).path)


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, most_words: int = 50_000) -> DataFrame:
    """``doc_id`` and ``ids``, the whole text's ids as little-endian unsigned 32-bit integers.

    A null text is an empty one and has no ids.  Strings of special tokens in a text get
    their special ids.  Rows with null or repeated ``doc_id`` are encoded like others.
    """
    tokenizer = tokenizer_text(tokenizer_file)
    name = share_lexicon(docs, tokenizer, most_words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, lexicon = merges(tokenizer), _mapped(name)
        for part in slices(batches, "text"):
            texts = part.column("text").to_pylist()
            ids = encode_texts(texts, rules, lexicon)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(
        run, "doc_id bigint, ids binary")


def encode_texts(texts: list[str], rules: Merges, lexicon: Lexicon) -> list[bytes]:
    """Encode texts word by word; a word is cut at a space between visible characters or after white space."""
    split = [x.split(" ") for x in texts]
    words: set[str] = set()
    for x in split:
        words.update(x[1:])
    # After white space, a space is no border if white space follows too; a special token could hide it.
    unsafe = {w for w in words if not w or w[0].isspace() or any(s in w for s in rules.special)}
    spaced = [" " + w for w in words - unsafe]
    known = lexicon.look_up(spaced)
    unseen = [w for w in spaced if w not in known]
    known.update(zip(unseen, rules.encode(unseen)))
    by_word: dict[str, bytes | None] = {w[1:]: ids for w, ids in known.items()} | dict.fromkeys(unsafe)
    out = rules.encode([x[0] for x in split])
    for i, x in enumerate(split):
        try:
            out[i] += b"".join(map(by_word.__getitem__, x[1:]))
        except TypeError:
            out[i] = rules.encode([texts[i]])[0]
    return out


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``encoded`` with its ``ids`` turned back into ``text``, special tokens included; null ids give an empty text."""
    tokenizer = tokenizer_text(tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = merges(tokenizer)
        for part in slices(batches, "ids"):
            texts = [rules.decode(x or b"") for x in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")
