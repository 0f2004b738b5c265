"""Token ids of a corpus in compressed binary files.

The ids are written with one Huffman code made from the counts of all ids in the corpus. Each
document starts on a new byte, and within it each block of ``BLOCK`` ids has a checkpoint, the
bit at which it starts. So a reader can start at any block, and decodes many at once by table.

A file holds, one after another: the 8 bytes ``MAGIC``; the size of the header (4 bytes, little
endian); the header, JSON with the number and type of each array; then the arrays:

====================  =======================================================
``lengths``           code length of each id, from which the codes follow
``keys``, ``known``   document keys, and whether each is known (0: null)
``counts``            ids per document, in ascending order of keys
``starts``            first byte of each document in ``data``, and the end
``blocks``            first bit of each block, counted from the document's first byte
``data``              the codes
====================  =======================================================
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reportflow.llm import huffman
from reportflow.llm.files import NewFile, open_store
from reportflow.llm.tables import small_batches, stored
from reportflow.llm.words import IN_WORD, chunks, prime_hashes, span_hashes

MAGIC = b"TOKENS01"
BLOCK = 512
FILE_BYTES = 64 << 20
# Ids that a reader decodes at a time.
READ_IDS = 4 << 20
# Ids that a worker turns into codes at a time.
CODED_IDS = 1 << 17
# Most pieces of text whose ids a worker remembers.
MOST_PIECES = 1_000_000

# Bytes of the white space characters beyond ASCII, such as U+00A0 and U+3000: the first ones, the
# last but one, and the last. No text is cut beside characters that may be among them.
WIDE_SPACE_STARTS = [0xC2, 0xE1, 0xE2, 0xE3]
WIDE_SPACE_MIDDLES = [0x80, 0x81, 0x9A, 0xC2]
WIDE_SPACE_ENDS = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]

MANIFEST = "part int, number int, uri string, n_docs long, n_tokens long, n_bytes long"


class Pieces:
    """Turns texts into ids, remembering the ids of pieces of text that come again.

    A text may be cut before a single space between two characters that are not white space: a
    byte-level tokenizer never joins anything across such a place. Pieces are known by two hashes of
    different kinds. The memory is bounded; when it is full it starts afresh.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer_json), end_id
        # Bytes of text per id: a byte-level vocabulary has one character per byte, added tokens are plain text.
        added = self.tokenizer.get_added_tokens_decoder()
        self.widths = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True) + 1, np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.widths[i] = len(token.encode()) if i in added else len(token)
        self.clear()

    def clear(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        # Slot 0 is a text's end. A slot's ids are ids[begins[slot]:begins[slot + 1]].
        self.begins, self.ids = np.array([0, 1]), np.array([self.end_id], np.uint32)

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Remember the ids of new pieces of ``data``; ``keys`` are in order."""
        if len(self.keys) > MOST_PIECES:
            self.clear()
        ids, sizes = self.tokenized(data, starts, ends)
        slots = np.arange(len(self.begins) - 1, len(self.begins) - 1 + len(keys), dtype=np.int32)
        self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, ids)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.slots = np.insert(self.keys, at, keys), np.insert(self.slots, at, slots)

    def tokenized(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and the number of ids of each.

        Pieces from within texts are tokenized as one text, which costs much less than one by one:
        they could have stood in it, as each begins with a single space. The bytes that the ids stand
        for then show where each piece ends.
        """
        lengths = ends - starts
        inner = (lengths > 1) & (data[starts] == 32) & IN_WORD[data[np.minimum(starts + 1, len(data) - 1)]] & IN_WORD[data[ends - 1]]
        own = lengths[inner]
        stops = np.cumsum(own)
        joined = data[np.arange(own.sum()) + np.repeat(starts[inner] - (stops - own), own)].tobytes().decode("utf-8", "replace")
        found = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int64)
        covered = np.cumsum(self.widths[found])
        last = np.searchsorted(covered, stops)
        if len(stops) and (covered[-1] != stops[-1] or (covered[last] != stops).any()):
            inner[:] = False  # the tokenizer changes texts, so its ids do not show their bytes
            found, last = found[:0], last[:0]
        rest = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[~inner].tolist(), ends[~inner].tolist(), strict=True)]
        alone = [x.ids for x in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        sizes = np.zeros(len(starts), np.int64)
        sizes[inner], sizes[~inner] = np.diff(last + 1, prepend=0), [len(x) for x in alone]
        ids, from_joined = np.zeros(sizes.sum(), np.uint32), np.repeat(inner, sizes)
        ids[from_joined], ids[~from_joined] = found, np.fromiter(chain.from_iterable(alone), np.uint32)
        return ids, sizes

    def slots_of(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.slots[at], -1)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with its end id, and the number of ids per text."""
        solid = IN_WORD[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 32) & solid[:-2] & solid[2:] & ~np.isin(data[2:], WIDE_SPACE_STARTS)
        after = np.flatnonzero(cut[2:]) + 2
        cut[after] = ~(np.isin(data[after - 1], WIDE_SPACE_ENDS) & np.isin(data[after - 2], WIDE_SPACE_MIDDLES))
        inner = bounds[1:-1]
        cut[inner] = cut[np.maximum(inner - 1, 0)] = False  # white space at a text's border has no neighbour
        cut[bounds] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))
        keys, first, piece = np.unique(span_hashes(data, starts, ends) ^ (prime_hashes(data, starts, ends) << np.uint64(33)), return_index=True, return_inverse=True)
        slots = self.slots_of(keys)
        new = np.flatnonzero(slots < 0)
        if len(new):
            at = first[new]
            self.learn(keys[new], data, starts[at], ends[at])
            slots = self.slots_of(keys)
            if (slots < 0).any():  # the memory started afresh
                return self.encode(data, bounds)
        n_pieces = np.searchsorted(starts, bounds)
        order = np.insert(slots[piece], n_pieces[1:], 0)
        begins = self.begins[order]
        sizes = self.begins[order + 1] - begins
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begins - (ends - sizes), sizes)]
        last = n_pieces[1:] + np.arange(len(bounds) - 1)
        return ids, np.diff(ends[last], prepend=0)


@lru_cache(maxsize=1)
def _pieces(tokenizer_json: str, end_id: int) -> Pieces:
    return Pieces(tokenizer_json, end_id)


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow column of byte strings of ``sizes`` elements of ``data`` each."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _tokenized(tokenizer_json: str, end_id: int, kind: str, n_ids: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each text, and at the end one row with the counts of all of the task's ids."""
        pieces, counts = _pieces(tokenizer_json, end_id), np.zeros(n_ids, np.int64)
        for batch in batches:
            for low, high, words in chunks(batch.column("text")):
                ids, sizes = pieces.encode(words.data, words.bounds)
                counts += np.bincount(ids, minlength=n_ids)
                yield pa.record_batch([batch.column("key")[low:high], _binary(ids.astype(kind), sizes), pa.nulls(high - low, pa.binary())], names=["key", "ids", "counts"])
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts.astype("<i8").tobytes()], pa.binary())], names=["key", "ids", "counts"])

    return run


def _flat(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind), np.diff(offsets) // width


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of several tasks, as one row per id."""
    for batch in batches:
        if batch.num_rows:
            counts = sum(np.frombuffer(x, "<i8") for x in batch.column("counts").to_pylist())
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], names=["id", "n"])


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch``, so many at a time that their ids take at most ``size`` bytes, or one row."""
    ends = np.cumsum(pc.binary_length(batch.column("ids")).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < batch.num_rows:
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(low, high - low)
        low = high


def _coded(kind: str, lengths: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document its codes and the bits at which its blocks start."""
        _pieces.cache_clear()  # this worker may have tokenized before, and all texts have their ids now
        codes = huffman.codes(lengths)
        for batch in batches:
            for part in _slices(batch, np.dtype(kind).itemsize * CODED_IDS):
                ids, sizes = _flat(part.column("ids"), kind)
                data, starts, bits = huffman.encode(ids, sizes, lengths, codes)
                ends = np.cumsum(sizes)
                within = np.arange(len(ids)) - np.repeat(ends - sizes, sizes)
                blocks = np.flatnonzero(within % BLOCK == 0)
                text = np.searchsorted(ends, blocks, "right")
                columns = [
                    part.column("key"),
                    pa.array(sizes, pa.int64()),
                    _binary(np.frombuffer(data, np.uint8), np.diff(starts)),
                    _binary((bits[blocks] - 8 * starts[text]).astype("<i8"), np.bincount(text, minlength=len(sizes))),
                ]
                yield pa.record_batch(columns, names=["key", "n_tokens", "data", "blocks"])

    return run


def _written(folder: str, lengths: np.ndarray, file_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, rows, held = TaskContext.get().partitionId(), 0, [], 0

        def write() -> pa.RecordBatch:
            keys, counts, data, blocks = zip(*rows, strict=True)
            arrays = {
                "lengths": lengths,
                "keys": np.array([k or 0 for k in keys], "<i8"),
                "known": np.array([k is not None for k in keys], "u1"),
                "counts": np.array(counts, "<i8"),
                "starts": np.concatenate([[0], np.cumsum([len(x) for x in data])]).astype("<i8"),
                "blocks": np.frombuffer(b"".join(blocks), "<i8"),
            }
            header = json.dumps({k: [len(x), x.dtype.str] for k, x in arrays.items()} | {"data": [held, "|u1"]}).encode()
            file = NewFile(folder, f"tokens-{part:06d}-{number:06d}.bin")
            for piece in (MAGIC, len(header).to_bytes(4, "little"), header, *(x.tobytes() for x in arrays.values())):
                file.write(piece)
            for low in range(0, len(data), 1000):  # the codes are most of a file, so they are not joined as a whole
                file.write(b"".join(data[low : low + 1000]))
            file.commit()
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "uri": file.uri, "n_docs": len(keys), "n_tokens": sum(counts), "n_bytes": file.size}], MANIFEST_SCHEMA)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append(row)
                held += len(row[2])
                if held >= file_bytes:
                    yield write()
                    number, rows, held = number + 1, [], 0
        if rows:
            yield write()

    return run


MANIFEST_SCHEMA = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("uri", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("n_bytes", pa.int64())])


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``key``.

    ``tokenizer_file`` is a byte-level tokenizer of the tokenizers library; the driver reads it.
    ``folder`` is on storage that all tasks share. Returns the manifest: one row per file in
    order, with ``start``, the number of ids in all files before it. Only listed files count.

    Texts are tokenized once. A null or empty text has only the end id. Null keys come first;
    rows that repeat a key all stay, side by side. Keys are whole numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    n_ids = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True), end_id + 1)
    kind = "<u2" if n_ids <= 1 << 16 else "<u4"
    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    rows = read.mapInArrow(_tokenized(tokenizer_json, end_id, kind, n_ids), "key long, ids binary, counts binary")
    with small_batches(spark):
        rows = stored(rows, "token-ids", "zstd")
    ids, totals = rows.where("ids is not null").select("key", "ids"), rows.where("counts is not null").select("counts")
    counts = np.zeros(n_ids, np.int64)
    for row in totals.mapInArrow(_counted, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    lengths = huffman.code_lengths(counts)
    coded = ids.mapInArrow(_coded(kind, lengths), "key long, n_tokens long, data binary, blocks binary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = coded.repartitionByRange(parts, "key").sortWithinPartitions("key", "n_tokens", "data")
    with small_batches(spark):
        manifest = stored(ordered.mapInArrow(_written(folder, lengths, file_bytes), MANIFEST), "token-manifest")
    before = F.sum("n_tokens").over(W.orderBy("part", "number")) - F.col("n_tokens")
    return stored(manifest.withColumn("start", before), "token-manifest")


def read_token_file(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Decode one file, some documents at a time: keys, whether each is known, counts, ids."""
    store, path = open_store(uri)
    with store.open_input_file(path) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        header = json.loads(file.read(int.from_bytes(file.read(4), "little")))
        arrays = {name: np.frombuffer(file.read(n * np.dtype(kind).itemsize), kind) for name, (n, kind) in header.items() if name != "data"}
        begin = file.tell()
        table = huffman.decoding_table(arrays["lengths"])
        counts, starts = arrays["counts"], arrays["starts"]
        n_blocks = -(-counts // BLOCK)
        first_block = np.concatenate([[0], np.cumsum(n_blocks)])
        ends = np.cumsum(counts)
        low = 0
        while low < len(counts):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] - counts[low] + READ_IDS, "right")))
            file.seek(begin + int(starts[low]))
            data = file.read(int(starts[high] - starts[low]))
            own = n_blocks[low:high]
            bits = arrays["blocks"][first_block[low] : first_block[high]] + np.repeat(8 * (starts[low:high] - starts[low]), own)
            sizes = np.full(len(bits), BLOCK)
            sizes[np.cumsum(own) - 1] = counts[low:high] - BLOCK * (own - 1)
            yield arrays["keys"][low:high], arrays["known"][low:high], counts[low:high], huffman.decode(data, bits, sizes, table)
            low = high


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist(), strict=True):
            for keys, known, counts, ids in read_token_file(uri):
                ends = np.cumsum(counts)
                raw = memoryview(ids.astype("<u4").tobytes())
                digests = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                columns = [pa.array(keys, mask=known == 0), pa.array(start + ends - counts, pa.int64()), pa.array(counts), pa.array(digests, pa.int64())]
                yield pa.record_batch(columns, names=["key", "start", "n_tokens", "ids_crc32"])
                start += int(ends[-1])


def read_digests(spark: SparkSession, manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read all files of a manifest back: per document the key, ``start`` (the ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as 32-bit numbers)."""
    files = manifest.select("uri", "start").repartition(max(1, manifest.count()))
    return files.mapInArrow(_digested, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)
