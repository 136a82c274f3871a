"""Token ids of a corpus as compressed files with random access.

The ids of all documents, by ascending doc_id and each with an end mark behind it,
form one long stream.  It is kept as a Parquet table of segments.  A segment holds
whole documents and is cut into blocks of ``BLOCK_IDS`` ids.  Each block is packed by
patched frame of reference: its smallest id is subtracted, the rest is written in as
few bits as most of the ids need, and the upper bits of the others follow in a list
of exceptions.  Where each block starts is stored beside the data, so a reader
unpacks only the blocks that it needs.

A second table, ``index``, tells how many ids lie before each file.  Both are written
and read by Spark alone, so they may lie on any storage that it can reach.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from innsight.llm.text import small

BLOCK_IDS = 4096
#: A segment ends with the document that reaches this many ids.
SEGMENT_IDS = 1 << 18
#: Count, width, smallest id and number of exceptions of a block.
HEADER = struct.Struct("<HBIH")
EXCEPTION_BYTES = 6
#: The id behind each document.
END_ID = 2
#: The first two bytes of the signs from U+1680, U+2000, U+2040 and U+3000 on, among which
#: are all white space and separators of three bytes.
SPACES = (b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")
#: Bytes of texts that are cut into pieces at once.
PORTION_BYTES = 8 << 20
#: A piece also ends between one of these signs and a mark.
LETTERS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
MARKS = b"!),.:;?"
#: Pieces that may follow others of the same kind without a change to their ids.
PLAIN_PIECES = (r"(?s)^ [\pL\pN\pP](.*[\pL\pN\pP])?$", r"(?s)^[!),.:;?].*[0-9A-Za-z]$")
#: Bytes of pieces whose ids each task remembers, and that the tokenizer gets at once.
KNOWN_BYTES = 16 << 20
CALL_BYTES = 100_000
#: Pieces whose ids are put together at once.
PORTION_PIECES = 1 << 18
#: Up to this many files their places in the stream are broadcast.
BROADCAST_FILES = 1_000_000

SEGMENTS = ("file int, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
            "block_starts array<int>, data binary")


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most ``BLOCK_IDS`` ids below 2**32."""
    least = int(ids.min())
    rest = (ids - least).astype("<u4")
    bits = np.frexp(rest.astype(np.float64))[1]
    wider = len(ids) - np.cumsum(np.bincount(bits, minlength=33))  # how many ids need more than 0, 1, 2... bits
    width = int(np.argmin(len(ids) * np.arange(33) / 8 + EXCEPTION_BYTES * wider))
    patched = np.flatnonzero(bits > width)
    lower = np.unpackbits(rest.view(np.uint8).reshape(-1, 4)[:, :-(-width // 8)], axis=1, bitorder="little")[:, :width]
    return b"".join((HEADER.pack(len(ids), width, least, len(patched)), np.packbits(lower, bitorder="little").tobytes(),
                     patched.astype("<u2").tobytes(), (rest[patched] >> np.uint32(width)).astype("<u4").tobytes()))


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at byte ``start``."""
    count, width, least, patched = HEADER.unpack_from(data, start)
    at = start + HEADER.size
    size = (count * width + 7) // 8
    packed = np.frombuffer(data, np.uint8, size, at)
    bits = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    ids = np.zeros((count, 4), np.uint8)
    ids[:, :-(-width // 8)] = np.packbits(bits, axis=1, bitorder="little")
    ids = ids.view("<u4").ravel()
    places = np.frombuffer(data, "<u2", patched, at + size)
    ids[places] |= np.frombuffer(data, "<u4", patched, at + size + 2 * patched) << np.uint32(width)
    return ids + np.uint32(least)


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Where each block starts, and all blocks."""
    blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    return np.cumsum([0, *map(len, blocks)])[:-1].tolist(), b"".join(blocks)


def unpack(data: bytes, block_starts: list[int], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from place ``first`` up to ``last``, exclusive; only their blocks are unpacked."""
    start, stop = first // BLOCK_IDS, None if last is None else -(-last // BLOCK_IDS)
    blocks = [unpack_block(data, at) for at in block_starts[start:stop]]
    ids = np.concatenate(blocks) if blocks else np.empty(0, np.uint32)
    return ids[first - start * BLOCK_IDS:None if last is None else last - start * BLOCK_IDS]


def portions(texts: pa.StringArray) -> Iterator[tuple[int, pa.ListArray]]:
    """The place of the first of some texts, and their pieces, for about ``PORTION_BYTES`` of ``texts`` at a time."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PORTION_BYTES, "right")))
        yield first, cut(texts[first:last])
        first = last


def cut(texts: pa.StringArray) -> pa.ListArray:
    """``texts`` as lists of pieces, without a copy of their bytes.

    A text is cut before a blank that stands alone between two other signs, and between
    a word and the mark behind it: the tokenizer starts a new piece there anyway."""
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, ends[-1])
    blanks = np.flatnonzero(data[ends[0]:] == 0x20) + ends[0]
    near = lambda step: data.take(blanks + step, mode="clip")
    kind = np.zeros(1 << 8, np.uint8)
    kind[list(LETTERS)], kind[list(MARKS)] = 1, 2
    space = np.zeros(1 << 16, bool)
    space[np.frombuffer(b"".join(SPACES), ">u2")] = True
    pair = lambda first, second: space[first.astype(np.uint16) << 8 | second]
    before, after = near(-1), near(1)
    visible = (before > 0x20) & (after > 0x20) & (after != 0xC2) & ~pair(after, near(2))
    visible &= (before < 0x80) | (near(-2) != 0xC2) & ~pair(near(-3), near(-2))
    starts = np.zeros(len(data) + 1, bool)
    starts[blanks[visible]] = True
    marks = np.flatnonzero(kind[data[ends[0]:]] == 2) + ends[0]
    starts[marks[kind[data.take(marks - 1, mode="clip")] == 1]] = True
    starts[ends] = True
    starts = np.flatnonzero(starts).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), texts.buffers()[2])
    return pa.ListArray.from_arrays(np.searchsorted(starts, ends).astype(np.int32), pieces)


class WordEncoder:
    """The ids of texts that are given as lists of pieces.  Each distinct piece is encoded
    once and then known, until the known ones take ``KNOWN_BYTES``."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # a text can't hold an end mark
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a token is written with a sign for each byte
        self.bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.size = pa.array([], pa.string()), np.empty(0, np.uint32), np.empty(0, np.int64)

    def learn(self, pieces: pa.StringArray) -> np.ndarray:
        """Encodes new pieces, and says where each then stands among the known ones.  Those
        that the tokenizer keeps apart anyway go to it as long texts, and the bytes of the
        tokens tell which belong to which piece."""
        plain = [pc.match_substring_regex(pieces, kind).to_numpy(zero_copy_only=False) for kind in PLAIN_PIECES]
        groups = [np.flatnonzero(each) for each in (~np.logical_or(*plain), *plain)]
        order = np.concatenate(groups)
        known, all_ids, sizes = len(self.known), [self.ids], [self.size]
        for places, alone in zip(groups, (True, False, False)):
            group = pieces.take(pa.array(places))
            ends = np.cumsum(pc.binary_length(group).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < len(group):
                done = int(ends[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + CALL_BYTES, "right")))
                texts = group[start:stop].to_pylist()
                found = self.tokenizer.encode_batch_fast(texts if alone else ["".join(texts)], add_special_tokens=False)
                ids = np.concatenate([np.array(f.ids, np.uint32) for f in found])
                last = np.searchsorted(np.cumsum(self.bytes[ids]), ends[start:stop] - done)
                all_ids.append(ids)
                sizes.append(np.array([len(f.ids) for f in found]) if alone else np.diff(last, prepend=-1))
                start = stop
        self.known = pa.concat_arrays([self.known, pieces.take(pa.array(order))])
        self.ids, self.size = np.concatenate(all_ids), np.concatenate(sizes)
        found = np.empty(len(pieces), np.int64)
        found[order] = np.arange(known, len(self.known))
        return found

    def places(self, pieces: pa.StringArray) -> np.ndarray:
        """Where each of the distinct ``pieces`` stands among the known ones."""
        found = pc.index_in(pieces, value_set=self.known)
        if found.null_count and self.known.nbytes > KNOWN_BYTES:
            self.forget()
            return self.learn(pieces)
        new = found.is_null()
        places = found.fill_null(0).to_numpy().astype(np.int64)
        if found.null_count:
            places[new.to_numpy(zero_copy_only=False)] = self.learn(pieces.filter(new))
        return places

    def streams(self, texts: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The ids of ``texts`` with an end mark behind each, in portions of about
        ``PORTION_PIECES`` pieces: the first text's place, the ids, how many each text has."""
        words = texts.flatten().dictionary_encode()
        codes = self.places(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)]
        del words
        begin = np.cumsum(self.size) - self.size
        offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PORTION_PIECES, "right")) - 1)
            yield first, *self._stream(codes[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], begin)
            first = last

    def _stream(self, codes: np.ndarray, offsets: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts whose pieces stand at ``codes``, and how many each text has."""
        size = self.size[codes]
        before = np.concatenate(([0], np.cumsum(size)))
        lengths = np.diff(before[offsets]) + 1
        out = np.full(lengths.sum(), END_ID, np.uint32)
        within = np.ones(len(out), bool)
        within[np.cumsum(lengths) - 1] = False
        take = np.repeat(begin[codes] - before[:-1], size) + np.arange(before[-1])
        out[within] = self.ids[take]
        return out, lengths


_encoder: tuple[str, WordEncoder] | None = None


def _encoder_for(definition: str) -> WordEncoder:
    """One encoder for each Python worker, so that later tasks find its words known."""
    global _encoder
    if _encoder is None or _encoder[0] != definition:
        _encoder = definition, WordEncoder(definition)
    return _encoder[1]


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of every whole text of ``docs`` to the new folder ``path``.

    ``tokenizer`` is a definition file of the tokenizers library.  Documents go by
    doc_id, NULL first; rows that share one go by a hash of their text.  NULL counts
    as the empty text, which has only its end mark.  Other columns are left out."""
    with open(tokenizer or default_tokenizer_path(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary is a few MB
    # The row's place lets rows that are equal throughout go to different tasks.
    order, table = ["doc_id", "tie", "place"], StructType.fromDDL(SEGMENTS)
    rows = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumns({"tie": F.xxhash64("text"), "place": F.monotonically_increasing_id()})
            .repartitionByRange(*order).sortWithinPartitions(*order))

    def segments(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, schema = _encoder_for(shared.value), to_arrow_schema(table)
        file, first = TaskContext.get().partitionId(), 0
        for part in parts:
            for begin, texts in portions(part.column(1)):
                for place, ids, lengths in encoder.streams(texts):
                    ends = np.cumsum(lengths)
                    doc, start = 0, 0
                    while doc < len(lengths):
                        stop = min(int(np.searchsorted(ends, start + SEGMENT_IDS)) + 1, len(lengths))
                        end = int(ends[stop - 1])
                        starts, data = pack(ids[start:end])
                        doc_ids = part.column(0)[begin + place + doc:begin + place + stop].to_pylist()
                        row = [file, first, end - start, doc_ids, lengths[doc:stop].tolist(), starts, data]
                        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)
                        first += end - start
                        doc, start = stop, end

    packed = rows.select("doc_id", F.make_valid_utf8("text").alias("text")).mapInArrow(segments, table)
    (packed.write.option("compression", "none").option("parquet.block.size", 32 << 20).parquet(f"{path}/segments"))
    sizes = read_segments(docs.sparkSession, path).groupBy("file").agg(F.sum("n_ids").alias("n"))  # a row for each file
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("file", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(f"{path}/index")


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS).parquet(f"{path}/segments")


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``first`` counted from the start of the whole stream."""
    index = spark.read.schema("file int, before long").parquet(f"{path}/index")
    return (read_segments(spark, path).join(small(index, BROADCAST_FILES), "file")
            .withColumn("first", F.col("first") + F.col("before")).drop("file", "before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files.

    ``start`` is the number of ids before it; ``ids`` are little-endian unsigned
    32-bit integers, the end mark included."""
    schema = StructType.fromDDL("doc_id long, start long, n_tokens long, ids binary")

    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                doc_ids, lengths, first, starts, data = (c[i] for c in part.columns)
                ids = unpack(data.as_py(), starts.as_py())
                length = lengths.values.to_numpy()
                ends = np.cumsum(length)
                packed = pa.Array.from_buffers(pa.large_binary(), len(length), [
                    None, pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                columns = [doc_ids.values, pa.array(ends - length + first.as_py()), pa.array(length), packed.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, schema=to_arrow_schema(schema))

    return _placed(spark, path).select("doc_ids", "lengths", "first", "block_starts", "data").mapInArrow(documents, schema)


def read_window(spark: SparkSession, path: str, first: int, last: int) -> np.ndarray:
    """The ids at places ``first`` up to ``last``, exclusive, of the whole stream, for
    example one training window.  Only the segments and blocks that hold them are read."""
    found = (_placed(spark, path).where((F.col("first") < last) & (F.col("first") + F.col("n_ids") > first))
             .select("first", "n_ids", "block_starts", "data").orderBy("first").toLocalIterator())
    parts = [unpack(bytes(r.data), r.block_starts, max(first - r.first, 0), min(last - r.first, r.n_ids)) for r in found]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)
