"""Token files, packing and lexicon encoding against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopsight.llm import lexicon_bpe, packing, token_files, words
from shopsight.session import scratch_path

ODD = [None, "", " ", "   ", "a  b", " a", "a ", "a \n b", "\n\n  x\ty", "<|endoftext|>", "a <|endoftext|> b\n <|endoftext|>  c", "aaaa aaaaaaaaaaaaa", "日本語　全角 空白", "don't WE'LL 've", "x\x1c \x85y 👩‍👩‍👧 ½", "same words here", "same words here"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    made = ["".join(draw.choice("ab '\n\t<|>é日1²  ,.") for _ in range(draw.randrange(60))) for _ in range(300)]
    return ODD + made + ["word " * 9000, "x" * 5000, " ".join(f"w{draw.randrange(500)}" for _ in range(4000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, x, "other", 7) for i, x in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, shard int").repartition(5)


@pytest.fixture(scope="module")
def expected(texts):
    tokenizer = Tokenizer.from_str(words.tokenizer_text())
    return {3 * i: np.array(tokenizer.encode(x or "", add_special_tokens=False).ids, "<u4").tobytes() for i, x in enumerate(texts)}


def test_token_files_hold_all_ids_in_order(spark, docs, expected):
    path = scratch_path(spark, "token-test")
    token_files.write_token_files(docs, path, end_id=2)
    got = {r.doc_id: tuple(r)[1:] for r in token_files.checksums(token_files.read_token_files(spark, path)).collect()}
    before = 0
    for doc, ids in sorted(expected.items()):
        ids += (2).to_bytes(4, "little")
        assert got[doc] == (before, len(ids) // 4, zlib.crc32(ids))
        before += len(ids) // 4
    assert len(got) == len(expected)
    assert "tokens" not in token_files.read_token_files(spark, path).select("doc_id", "start")._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


def test_packing_is_gapless_and_complete(docs, expected):
    rows = packing.pack_documents(docs, length=256, end_id=1).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r.length > 0 and len(r.ids) == 4 * r.length
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc, ids in expected.items():
        parts = sorted(by_doc[doc], key=lambda r: r.start)
        assert b"".join(r.ids for r in parts) == ids + (1).to_bytes(4, "little")
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts)])[:-1].tolist()
        assert {r.doc_tokens for r in parts} == {len(ids) // 4 + 1}
    padded = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in parts])
        assert [r.offset for r in parts] == [0, *ends[:-1].tolist()] and ends[-1] <= 256
        padded += 0 if ends[-1] & (ends[-1] - 1) == 0 else 256 - ends[-1]
    assert padded <= 0.06 * sum(r.length for r in rows)


def test_tightest_window_is_found():
    draw, tree, rooms = random.Random(4), packing.OpenWindows(100), []
    for n in range(3000):
        if draw.random() < 0.6:
            room = draw.randrange(1, 100)
            tree.put(n, room)
            rooms.append(room)
        else:
            need = draw.randrange(1, 101)
            found = tree.take(need)
            best = min((x for x in rooms if x >= need), default=None)
            assert (found[1] if found else None) == best
            if found:
                rooms.remove(best)


def test_lexicon_encoding_equals_the_library(docs, texts, expected):
    encoded = lexicon_bpe.encode_documents(docs, most_words=200)
    got = {r.doc_id: (bytes(r.ids), r.text) for r in lexicon_bpe.decode_documents(encoded).collect()}
    assert got == {3 * i: (expected[3 * i], x or "") for i, x in enumerate(texts)}


def test_lexicon_holds_its_words_only():
    draw = random.Random(6)
    made = {"".join(draw.choice("abcé") for _ in range(draw.randrange(1, 7))): os.urandom(4 * draw.randrange(1, 4)) for _ in range(900)}
    held = dict(list(made.items())[::2])
    lexicon = lexicon_bpe.Lexicon(lexicon_bpe.compile_lexicon(held))
    assert lexicon.look_up(list(made)) == held
    assert lexicon_bpe.Lexicon(lexicon_bpe.compile_lexicon({})).look_up(["a"]) == {}


def test_no_documents(spark, docs):
    none = docs.where("false")
    assert packing.pack_documents(none).count() == 0
    assert lexicon_bpe.decode_documents(lexicon_bpe.encode_documents(none)).count() == 0
    path = scratch_path(spark, "token-test")
    token_files.write_token_files(none, path)
    assert token_files.read_token_files(spark, path).count() == 0
