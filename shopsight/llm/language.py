"""Language of each document from a linear-chain conditional random field over its words.

Every word gets a label, so texts that switch between languages are labelled word by
word.  A word's features are the word itself (the lexicon), its prefixes and suffixes of
one to three bytes, and the byte trigrams inside it, all hashed into one weight table.
Learned transitions link the labels of neighbouring words.  Forward-backward gives each
word's label probabilities, and a document's language is the one with the largest mean.

Words are read in chains of ``CHAIN`` consecutive words, so many chains advance together
and no text is too long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shopsight.llm.arrow import add_columns, text_bytes
from shopsight.llm.spans import LETTERS, hashes, spans

CHAIN = 64
TABLE_BITS = 16


def _slot(code: np.ndarray) -> np.ndarray:
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)).astype(np.int64)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word: weight-table rows of its whole-word features, and where its trigrams start; trigram rows; the text of each word."""
    values, offsets = text_bytes(pc.utf8_lower(texts))
    starts, ends, owner = spans(values, offsets, LETTERS)
    padded = np.concatenate(([0], np.where(LETTERS[values], values, 0), [0])).astype(np.uint32)
    grams = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]  # centred on each byte, 0 beyond the word
    first, second, third = (np.where(starts + i < ends, padded[np.minimum(starts + 1 + i, len(values))], 0) for i in range(3))
    last, before, earlier = (np.where(ends - 1 - i >= starts, padded[np.maximum(ends - i, 0)], 0) for i in range(3))
    whole = (hashes(values, starts, ends) >> np.uint64(32)).astype(np.uint32)
    kinds = [whole, first, first << 8 | second, first << 16 | second << 8 | third, last, last << 8 | before, last << 16 | before << 8 | earlier]
    rows = np.stack([_slot((x.astype(np.uint32) + np.uint32(n + 1)) * np.uint32(2246822519 + 2 * n)) for n, x in enumerate(kinds)], axis=1) if len(starts) else np.zeros((0, 7), np.int64)
    inside = np.flatnonzero(LETTERS[values])
    return rows, np.searchsorted(inside, starts), _slot(grams[inside]), owner


def _chains(scores: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores as chains x positions x labels, which positions hold a word, and each word's place."""
    position = np.arange(len(owner)) - np.searchsorted(owner, owner)
    begins = position % CHAIN == 0
    chain = np.cumsum(begins) - 1
    place = chain * CHAIN + position % CHAIN
    count = int(chain[-1]) + 1
    laid = np.zeros((count * CHAIN, scores.shape[1]), np.float32)
    laid[place] = scores
    real = np.zeros(count * CHAIN, bool)
    real[place] = True
    return laid.reshape(count, CHAIN, -1), real.reshape(count, CHAIN), place


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and the expected number of moves between each two labels."""
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0]
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, CHAIN):
        x = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = x / x.sum(axis=1, keepdims=True)
    for t in range(CHAIN - 2, -1, -1):
        x = (local[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(real[:, t + 1, None], x / x.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    both /= both.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (local * back)[:, 1:, None, :] if len(local) < 5000 else None
    moved = None
    if pairs is not None:
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        moved = pairs[real[:, 1:]].sum(axis=0)
    return both, moved


@dataclass
class LanguageModel:
    """The field's weights; the size is fixed by the table and the number of languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_scores(self, rows: np.ndarray, gram_starts: np.ndarray, grams: np.ndarray) -> np.ndarray:
        scores = self.weights[rows[:, 0]]
        for n in range(1, rows.shape[1]):
            scores += self.weights[rows[:, n]]
        return scores + np.add.reduceat(self.weights[grams], gram_starts, axis=0)

    def word_labels(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every word, and the text it belongs to."""
        rows, gram_starts, grams, owner = _features(texts)
        if not len(owner):
            return np.zeros((0, len(self.languages))), owner
        laid, real, place = _chains(self.word_scores(rows, gram_starts, grams), owner)
        both = np.concatenate([forward_backward(laid[i : i + 8192], real[i : i + 8192], self.moves)[0] for i in range(0, len(laid), 8192)])
        return both.reshape(-1, len(self.languages))[place], owner

    def text_labels(self, texts: pa.Array) -> np.ndarray:
        """Mean label probabilities of each text's words; zeros for a text without words."""
        words, owner = self.word_labels(texts)
        sums = np.stack([np.bincount(owner, words[:, i], minlength=len(texts)) for i in range(len(self.languages))], axis=1)
        return sums / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]


def fit_model(texts: list[str], langs: list[str], rounds: int = 40, most_words: int = 150_000) -> LanguageModel:
    """Maximise the likelihood of the labels by gradient ascent with momentum and step sizes per weight.

    Texts of one language have no switches to learn from, so the training chains splice
    passages of ``CHAIN // 4`` words from texts in turn.
    """
    languages = sorted(set(langs))
    k = len(languages)
    model = LanguageModel(languages, np.zeros((1 << TABLE_BITS, k), np.float32), np.zeros((k, k), np.float32))
    if k < 2:
        return model
    rows, gram_starts, grams, owner = _features(pa.array(texts))
    truth = np.array([languages.index(x) for x in langs])[owner]
    passage = np.cumsum(np.concatenate(([0], (owner[1:] != owner[:-1]) | (np.arange(1, len(owner)) % (CHAIN // 4) == 0))))
    mixed = np.random.default_rng(7).permutation(passage[-1] + 1)
    order = np.argsort(mixed[passage], kind="stable")[:most_words]
    ends = np.append(gram_starts[1:], len(grams))
    lengths = (ends - gram_starts)[order]
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    grams = grams[np.repeat(gram_starts[order] - starts, lengths) + np.arange(lengths.sum())]
    rows, truth, gram_owner = rows[order], truth[order], np.repeat(np.arange(len(order)), lengths)
    flat = np.concatenate((rows.ravel(), grams))
    word_of = np.concatenate((np.repeat(np.arange(len(order)), rows.shape[1]), gram_owner))
    known_moves = np.zeros((k, k))
    inner = np.arange(1, len(order)) % CHAIN != 0
    np.add.at(known_moves, (truth[:-1][inner], truth[1:][inner]), 1)
    goal = np.eye(k, dtype=np.float32)[truth]
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (model.weights, model.moves)]
    for n in range(1, rounds + 1):
        laid, real, place = _chains(model.word_scores(rows, starts, grams), np.zeros(len(order), int))
        both, moved = forward_backward(laid, real, model.moves)
        gap = (goal - both.reshape(-1, k)[place])[word_of]
        slope = np.stack([np.bincount(flat, gap[:, i], minlength=1 << TABLE_BITS) for i in range(k)], axis=1)
        for x, g, (mean, square) in zip((model.weights, model.moves), (slope - 0.05 * model.weights, known_moves - moved), state):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x += 0.05 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-3)
    return model


def learn_language(docs: DataFrame, most_per_language: int = 300, most_chars: int = 20_000) -> LanguageModel:
    """Fit a model on about ``most_per_language`` documents of each value of ``lang``.

    Rows without text or ``lang`` are left out, and of a sampled text the first
    ``most_chars`` characters are read.  The sample is chosen by a hash of ``doc_id``.
    """
    named = docs.where("lang is not null and text is not null").select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    sizes = {r.lang: r["count"] for r in named.groupBy("lang").count().collect()}
    share = F.coalesce(*(F.when(F.col("lang") == x, F.lit(min(1.0, most_per_language / n))) for x, n in sizes.items()), F.lit(0.0))
    sample = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = sorted((r.text, r.lang) for r in sample.select("lang", F.substring("text", 1, most_chars).alias("text")).toLocalIterator())
    return fit_model([x for x, _ in found], [y for _, y in found])


def with_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default), ``lang_pred`` and ``lang_score``, from the whole ``text`` alone.

    ``lang_score`` is the mean probability of the predicted language over the words.  A text
    that is null or has no letter gets ``und`` with score 0, and so does every text when the
    model knows no language.  Columns named like the two new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed table of weights
    keep = [x for x in keep or docs.columns if x not in ("lang_pred", "lang_score")]

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        names = np.array([*shared.value.languages, "und"], object)
        labels = shared.value.text_labels(part.column("text")) if len(names) > 1 else np.zeros((part.num_rows, 1))
        known = part.column("__has_letter").to_numpy(zero_copy_only=False).astype(bool) & (len(names) > 1)
        best = np.where(known, labels.argmax(axis=1), len(names) - 1)
        return [pa.array(names[best], pa.string()), pa.array(np.where(known, np.clip(labels.max(axis=1), 0, 1), 0.0))]

    lettered = docs.withColumn("__has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return add_columns(lettered, keep, StructType([StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]), work)
