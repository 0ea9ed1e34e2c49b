"""Fast whole-text encoding with a byte-level BPE tokenizer file.

In such a tokenizer no token spans the border between a visible character and a
following space, so a text can be encoded word by word.  Each task keeps the ids of
the words it has met and asks the tokenizer for new ones only.  Texts where a cut
at a space might change the result go to the tokenizer whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

IDS = np.dtype("<u4")


def tokenizer_text(path: str | None = None) -> str:
    """The contents of a tokenizer file; ``path`` defaults to the byte-level file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``Tokenizer.encode`` does without added special tokens."""

    def __init__(self, tokenizer: str, most_words: int = 350_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer)
        before = spec["pre_tokenizer"] or {}
        self.special = [x["content"] for x in spec["added_tokens"]]
        self.by_word = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and spec["normalizer"] is None and not any(" " in x["content"] or x["lstrip"] or x["rstrip"] for x in spec["added_tokens"]))
        self.starts_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts_word[[i for w, i in self.tokenizer.get_vocab().items() if w.startswith("Ġ")]] = True
        self.most_words = most_words
        self.known: dict[str, bytes | None] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, IDS).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> list[str]:
        """Add words and return the new ones; None marks one that must not be cut from its text."""
        new = list(words.difference(self.known))
        plain = [w for w in new if w and not w[0].isspace()]
        text = " " + " ".join(plain)
        if any(x in text for x in self.special):
            plain = [w for w in plain if not any(x in w for x in self.special)]
            text = " " + " ".join(plain)
        self.known.update(dict.fromkeys(new))
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, IDS)
            cuts = (4 * np.flatnonzero(self.starts_word[ids])).tolist()
            raw = ids.tobytes()
            self.known.update(zip(plain, map(raw.__getitem__, map(slice, cuts, cuts[1:] + [len(raw)])), strict=True))
        return new

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self.whole(texts)
        split = [x.split(" ") for x in texts]
        words: set[str] = set()
        for x in split:
            words.update(x[1:])
        new = self._learn(words)
        out = self.whole([x[0] for x in split])
        get = self.known.__getitem__
        for i, x in enumerate(split):
            try:
                out[i] += b"".join(map(get, x[1:]))
            except TypeError:
                out[i] = self.whole([texts[i]])[0]
        if len(self.known) > self.most_words:  # full: frequent words came early, so later ones are not worth keeping
            for w in new:
                del self.known[w]
        return out


@lru_cache(2)
def encoder(tokenizer: str) -> WordEncoder:
    """One encoder per process and tokenizer, so tasks share the words they have met."""
    return WordEncoder(tokenizer)
