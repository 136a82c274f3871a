import random

import pytest
import tiktoken

from innsight.llm import bpe

# Texts made up for these tests: several scripts, odd white space, long runs.
TEXTS = ["", " ", "Hello, world's end", "a" * 700, "ab" * 400 + "a", "=" * 333, " " * 1000 + "x", "\n\n\t x",
         "naïve Übergrößenträger über 12345678901234567890", "日本語のテキスト" * 40, "🙂🙃" * 50, "</s><|endoftext|>",
         "x" * 5000, "abcabcabd" * 300]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.default_ranks_path())


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_plain_encoding(ranks, plain):
    codec, rng = bpe.BytePairCodec(ranks), random.Random(3)
    joined = ["".join(rng.choice(["th", "e", "ion", "ß", "a", "aa", "-", "'s", " ", "of", "日"]) for _ in range(900))
              for _ in range(40)]
    for text in TEXTS + joined + [t.replace(" ", "") for t in joined]:
        assert bpe.unpack(codec.encode(text)) == plain.encode_ordinary(text), text[:40]


def test_every_sign_is_split_as_the_library_does(ranks, plain):
    codec = bpe.BytePairCodec(ranks)
    signs = [chr(i) for i in (*range(0xD800), *range(0xE000, 0x110000))]
    for start in range(0, len(signs), 50_000):
        text = "".join(f"a{c}{c} {c}1" for c in signs[start:start + 50_000])
        assert bpe.unpack(codec.encode(text)) == plain.encode_ordinary(text)


def test_tree_equals_plain_merging_at_every_leaf_size(ranks, monkeypatch):
    rng = random.Random(5)
    for leaf in (1, 3, 8):
        monkeypatch.setattr(bpe, "LEAF_BYTES", leaf)
        codec = bpe.BytePairCodec(ranks)
        for _ in range(300):
            data = "".join(rng.choice("aaabtheion =é") for _ in range(rng.randint(1, 60))).encode()
            tokens = codec.reduce(data)
            assert tokens == codec._merge_long(data) and b"".join(tokens) == data


def test_round_trip_and_odd_rows(spark, ranks):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(100, None, None), (None, "no id", "x"), (1, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    back = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    assert sorted(map(str, back)) == sorted(str(type(back[0])(doc_id=i, text=t or "")) for i, t, _ in rows)
    assert bpe.round_trip_digests(docs.limit(0), ranks).count() == 0
