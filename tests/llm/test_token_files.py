import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from innsight.llm import queries, token_files
from innsight.session import new_workspace

SCHEMA = "doc_id long, text string, start long, ids string, file string"


def documents():
    # Made-up texts: white space of all kinds, long words, marks that look like an end mark.
    rng = random.Random(3)
    alphabet = ["a", "é", "漢", " ", "  ", "\n", " \n ", "\t", " ", " ", "\x1c", "\x85", "'s", "12", "<|endoftext|>", "?!", "\0", "😀"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " ", "word " * 30_000, "x" * 20_000, "same", "same"]
    return [(i * 7 % 1001 - 5, text) for i, text in enumerate(texts)] + [(None, "no id"), (3, "twice"), (3, "twice"), (3, "other")]


@pytest.mark.parametrize("most", [0, 1, 50_256, 2**32 - 1])
def test_blocks_round_trip(most):
    rng = np.random.default_rng(1)
    for size in (1, 7, token_files.BLOCK_IDS):
        ids = np.minimum(rng.geometric(0.01, size), most).astype(np.uint32)
        ids[rng.integers(0, size)] = most
        assert (token_files.unpack_block(b"xx" + token_files.pack_block(ids), 2) == ids).all()


def test_few_large_ids_become_exceptions():
    ids = np.full(token_files.BLOCK_IDS, 5, np.uint32)
    ids[[7, 4000]] = 50_000
    assert len(token_files.pack_block(ids)) == token_files.HEADER.size + 2 * token_files.EXCEPTION_BYTES


@pytest.mark.parametrize("segment", [1 << 18, 50])
def test_files_hold_what_the_tokenizer_gives(spark, monkeypatch, segment):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", segment)
    rows = documents()
    docs = spark.createDataFrame([(i, t, 1, "x", None) for i, t in rows], SCHEMA).repartition(5)
    path = new_workspace(spark, f"tokens-{uuid.uuid4().hex[:6]}")
    token_files.write_tokens(docs, path)
    got = token_files.read_documents(spark, path).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    wanted = sorted(((i is not None, i or 0), tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert sorted(((r.doc_id is not None, r.doc_id or 0), i) for r, i in zip(got, ids)) == wanted
    assert [r.doc_id for r in got] == [i if known else None for (known, i), _ in wanted]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert [r.n_tokens for r in got] == [len(i) for i in ids]

    stream = [i for each in ids for i in each]
    for first, last in ((0, 1), (5, 5), (100, 9000), (len(stream) - 3, len(stream) + 9)):
        assert token_files.read_window(spark, path, first, last).tolist() == stream[first:last]


def test_report_on_the_files(spark, tmp_path):
    spark.createDataFrame([(4, "b c"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = queries.token_file_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert first == (2, 0, 1, zlib.crc32(b"\2\0\0\0"))
    assert (second.doc_id, second.start, second.n_tokens) == (4, 1, 3)


def test_no_documents(spark):
    path = new_workspace(spark, "no-tokens")
    token_files.write_tokens(spark.createDataFrame([], SCHEMA), path)
    assert token_files.read_documents(spark, path).count() == 0
    assert token_files.read_window(spark, path, 0, 10).size == 0


def test_ids_are_put_together_in_portions(monkeypatch):
    with open(token_files.default_tokenizer_path(), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    texts = pa.array([["one", " two"], [], ["three"], [" two", " two", "one"], [""]], pa.list_(pa.string()))
    whole = list(encoder.streams(texts))
    monkeypatch.setattr(token_files, "PORTION_PIECES", 2)
    parts = list(encoder.streams(texts))
    assert [len(whole), *(place for place, _, _ in parts)] == [1, 0, 2, 3, 4]
    for i in (1, 2):
        assert np.concatenate([p[i] for p in parts]).tolist() == whole[0][i].tolist()


def test_texts_are_cut_only_beside_visible_signs():
    # Made-up texts: single blanks next to letters of one to four bytes and to white space of other kinds.
    space = "\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\t\n\x1f "
    texts = ["", " ", "one two  three ", "é я ế 漢 😀 x", *(f"a{s} b {s}c" for s in space), "", " d"]
    found = token_files.cut(pa.array(["left out", *texts])[1:]).to_pylist()
    assert ["".join(pieces) for pieces in found] == texts
    assert found[:4] == [[], [" "], ["one", " two  three", " "], ["é", " я", " ế", " 漢", " 😀", " x"]]
    assert all(pieces == [text] for text, pieces in zip(texts[4:-2], found[4:-2]))


def test_few_texts_are_cut_at_once(monkeypatch):
    monkeypatch.setattr(token_files, "PORTION_BYTES", 10)
    texts = ["a b", "", "1234567", "1", "longer than that", "end"]
    parts = [(place, ["".join(pieces) for pieces in part.to_pylist()]) for place, part in token_files.portions(pa.array(texts))]
    assert parts == [(0, texts[:3]), (3, texts[3:4]), (4, texts[4:5]), (5, texts[5:])]


def test_words_are_known_without_the_marks_behind_them():
    found = token_files.cut(pa.array(["The end, an end.\nNo end?! 3.5 it's", ", é, ) x"])).to_pylist()
    assert found == [["The", " end", ",", " an", " end", ".\nNo", " end", "?!", " 3", ".5", " it's"], [",", " é,", " )", " x"]]


def test_marks_keep_their_ids():
    # Made-up texts: words and numbers with marks of all kinds around them.
    rng = random.Random(5)
    signs = ["a", "The", "end", "é", "漢", "1", "250", " ", " ", " ", "\n", "'s", "'", *"!),.:;?(-\"|", "...", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(3000)]
    with open(token_files.default_tokenizer_path(), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    wanted = [each.ids for each in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # first with new pieces, then with known ones
        (_, ids, lengths), = encoder.streams(token_files.cut(pa.array(texts)))
        assert [part[:-1].tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == wanted
