"""Byte-level BPE encoding and decoding by tree reduction.

Token sequences form a monoid: two neighbouring encodings are joined into the
encoding of their joint bytes.  A long piece of text is halved until the parts
are short, the parts are encoded by plain merging, and neighbours are joined by
re-encoding a window around the seam.  The window grows until the tokens beside
it are stable.

Why stable tokens prove the join right: merges happen in order of rank, so the
merges left and right of a boundary that no merge crosses don't affect each
other.  If merging the bytes of two neighbouring tokens alone gives the same two
tokens, no merge ever crosses the boundary between them, whatever stands around.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Splits a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Signs that the pattern tells apart from all others.
CLASSES = ("L", "N")
#: Parts of up to this many bytes are encoded by plain merging.
LEAF_BYTES = 64
#: Each task remembers the encodings of this many pieces.
CACHED_PIECES = 200_000
NO_RANK = 1 << 40
#: Ids that one step of decoding turns into bytes.
LEAF_IDS = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def as_ranges(signs: set[str]) -> str:
    """What a regex class must hold to match exactly ``signs``."""
    starts = sorted(c for c in signs if chr(ord(c) - 1) not in signs)
    ends = sorted(c for c in signs if chr(ord(c) + 1) not in signs)
    return "".join(f"{a}-{b}" for a, b in zip(starts, ends))


@cache
def splitters() -> tuple[regex.Pattern, frozenset[str], regex.Pattern]:
    """(usual, newer, exact): patterns that split texts like the tokenizer's library.

    Unicode keeps growing, and two libraries may know different versions of it.
    ``newer`` holds the letters and numbers that the tokenizer doesn't know as such;
    ``exact`` takes them for other signs, and is only needed for texts with any."""
    signs = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    exact, newer = SPLIT_PATTERN, frozenset()
    for name in CLASSES:
        known = tiktoken.Encoding(name, pat_str=rf"\p{{{name}}}", mergeable_ranks=single, special_tokens={}).encode_ordinary(signs)
        extra = set(regex.findall(rf"\p{{{name}}}", signs)) - set(bytes(known).decode())
        newer |= extra
        if extra:
            exact = exact.replace(rf" ?\p{{{name}}}+", rf" ?(?:(?![{as_ranges(extra)}])\p{{{name}}})+")
    if newer:
        exact = exact.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{as_ranges(newer)}])")
    return regex.compile(SPLIT_PATTERN), newer, regex.compile(exact)


class BytePairCodec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.usual, self.newer, self.exact = splitters()
        self._packed: dict[str, bytes] = {}
        self._stable: dict[tuple[bytes, bytes], bool] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        packed, out = self._packed, []
        for piece in (self.usual if self.newer.isdisjoint(text) else self.exact).findall(text):
            ids = packed.get(piece)
            if ids is None:
                ids = self._pack(piece)
            out.append(ids)
        return b"".join(out)

    def _pack(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        # A piece that is a token as a whole needs no merging.
        ids = [self.ranks[data]] if data in self.ranks else [self.ranks[t] for t in self.reduce(data)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(data) <= LEAF_BYTES:
            if len(self._packed) >= CACHED_PIECES:
                self._packed.clear()
            self._packed[piece] = packed
        return packed

    def reduce(self, data: bytes) -> list[bytes]:
        """The tokens of ``data``: halves are encoded on their own, then joined."""
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def merge(self, data: bytes) -> list[bytes]:
        """Plain merging: join the neighbours of lowest rank, the leftmost of
        equals, until no two neighbours form a token."""
        if len(data) > LEAF_BYTES:
            return self._merge_long(data)
        parts, rank = [data[i:i + 1] for i in range(len(data))], self.ranks.get
        pairs = [rank(data[i:i + 2], NO_RANK) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < NO_RANK:
            i = pairs.index(least)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], NO_RANK)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], NO_RANK)
        return parts

    def _merge_long(self, data: bytes) -> list[bytes]:
        """The same merges, found through a heap, for windows that grew wide."""
        size, rank = len(data), self.ranks.get
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the part that starts at each place
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= size or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < size:
                before[stop] = i
                if (r := rank(data[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (j := before[i]) >= 0 and (r := rank(data[j:stop])) is not None:
                heapq.heappush(heap, (r, j, stop))
        return [data[i:e] for i, e in enumerate(end) if e]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of the joint bytes of two encodings."""
        if not left or not right:
            return left or right
        if self.stable(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            window = self.merge(b"".join(left[-a:] + right[:b]))
            left_ok = a >= len(left) or self.stable(left[-a - 1], window[0])
            right_ok = b >= len(right) or self.stable(window[-1], right[b])
            if left_ok and right_ok:
                return left[:-a] + window + right[b:]
            a, b = (a if left_ok else min(2 * a, len(left))), (b if right_ok else min(2 * b, len(right)))

    def stable(self, left: bytes, right: bytes) -> bool:
        """Whether no merge crosses the boundary between two tokens."""
        known = self._stable.get((left, right))
        if known is None:
            if len(self._stable) >= CACHED_PIECES:
                self._stable.clear()
            known = self._stable[left, right] = self.merge(left + right) == [left, right]
        return known

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``, concatenated up the same kind of tree."""
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


_codec: BytePairCodec | None = None


def _codec_for(ranks: dict[bytes, int]) -> BytePairCodec:
    """One codec for each Python worker, so that later tasks find its caches filled."""
    global _codec
    if _codec is None or _codec.ranks is not ranks:
        _codec = BytePairCodec(ranks)
    return _codec


def _by_text(docs: DataFrame, ranks: dict[bytes, int], columns: str,
             of: Callable[[BytePairCodec, str], tuple]) -> DataFrame:
    """(doc_id, *columns): ``of`` applied to the whole text of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary is a few MB
    schema = StructType.fromDDL(f"doc_id long, {columns}")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, arrow = _codec_for(shared.value), to_arrow_schema(schema)
        for part in parts:
            # One text at a time: long texts never add up in Python.
            rows = [of(codec, text.as_py() or "") for text in part.column(1)]
            made = [pa.array([row[i] for row in rows], arrow.field(i + 1).type) for i in range(len(arrow) - 1)]
            yield pa.RecordBatch.from_arrays([part.column(0), *made], schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, schema)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids): the ids of every whole text, packed as little-endian
    unsigned 32-bit integers.

    NULL counts as the empty text, which has no ids.  Every row of ``docs`` gives
    one row, repeated ones too; other columns are left out."""
    return _by_text(docs, ranks, "ids binary", lambda codec, text: (codec.encode(text),))


def encode_verified(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """As ``encode_texts``, with ``n_tokens`` and whether decoding the ids gives
    back the text (``exact``)."""
    def verified(codec: BytePairCodec, text: str) -> tuple[bytes, int, bool]:
        ids = codec.encode(text)
        return ids, len(ids) // 4, codec.decode(unpack(ids)) == text.encode("utf-8")

    return _by_text(docs, ranks, "ids binary, n_tokens long, exact boolean", verified)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, text) from the result of ``encode_texts``."""
    packed = encoded.select("doc_id", F.base64("ids").alias("text"))
    return _by_text(packed, ranks, "text string",
                    lambda codec, ids: (codec.decode(unpack(base64.b64decode(ids))).decode("utf-8"),))


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every whole text encoded
    and decoded again, reduced to digests of the packed ids and of the bytes."""
    def digests(codec: BytePairCodec, text: str) -> tuple[int, str, str]:
        ids = codec.encode(text)
        decoded = codec.decode(unpack(ids))
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _by_text(docs, ranks, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
