"""Token-id files with random access: directly addressable codes.

Every id is cut into chunks of 8 bits. Level 0 holds the lowest chunk of every
id; a bitmap says which ids go on, and level 1 holds the next chunk of just
those, and so on. A rank directory counts the set bits before every block of
512, so the place of an id's next chunk is found without decoding anything
before it. Small ids take one byte and a bit, and any token can be read alone.

A file holds whole documents in ascending ``doc_id`` order:

    header    magic, then int64: documents, tokens, levels
    documents int64 doc_id, one bit-flag byte (id is null), int64 end position
    levels    int64 length; the chunks; then, but for the last level, the
              bitmap (little bit order) and the int64 rank directory

Defined results: a null text is an empty one, which holds the end id alone; a
null ``doc_id`` sorts first; rows that repeat an id are kept, in any order; an
empty table makes no files.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.llm.files import locate, new_file
from pulseboard.llm.pieces import chunks

VOCABULARY_FILE = "byte_bpe_50k.json"
MAGIC = b"DACTOK01"
BLOCK = 512
END_ID = 2
MOST_CHUNKS = 1_000_000
"""Distinct chunks a worker remembers before it starts anew; a bound on memory only."""

MANIFEST_SCHEMA = "range int, part int, path string, documents long, tokens long"
MANIFEST = pa.schema([("range", pa.int32()), ("part", pa.int32()), ("path", pa.string()),
                      ("documents", pa.int64()), ("tokens", pa.int64())])


def pack_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray | None, np.ndarray | None]]:
    """Chunks, continuation bitmap and rank directory of each level."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        if not more.any():
            return [*levels, (rest.astype(np.uint8), None, None)]
        filled = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64)
        ranks = np.concatenate([[0], np.cumsum(filled)[:-1]]).astype("<i8")
        levels.append(((rest & 255).astype(np.uint8), np.packbits(more, bitorder="little"), ranks))
        rest = rest[more] >> 8


def pack(doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    """The content of one file."""
    levels = pack_levels(ids)
    null = np.array([x is None for x in doc_ids], np.uint8)
    parts = [MAGIC, np.array([len(doc_ids), len(ids), len(levels)], "<i8").tobytes(),
             np.array([x or 0 for x in doc_ids], "<i8").tobytes(), null.tobytes(),
             np.asarray(ends, "<i8").tobytes()]
    for chunk, bitmap, ranks in levels:
        parts += [np.array([len(chunk)], "<i8").tobytes(), chunk.tobytes()]
        if bitmap is not None:
            parts += [bitmap.tobytes(), ranks.tobytes()]
    return b"".join(parts)


class TokenFile:
    """Reads any token, or any run of tokens, of one file.

    ``source`` is a file opened for random access. Only the documents' positions
    are loaded at once; chunks, bitmap bytes and one rank are read as needed.
    """

    def __init__(self, source):
        self.source = source
        if self._at(0, 8, np.uint8).tobytes() != MAGIC:
            raise ValueError("not a token file")
        documents, self.tokens, levels = map(int, self._at(8, 3, "<i8"))
        at = 32
        self.doc_ids = self._at(at, documents, "<i8")
        self.null = self._at(at + 8 * documents, documents, np.uint8).astype(bool)
        self.ends = self._at(at + 9 * documents, documents, "<i8")
        at += 17 * documents
        self.levels = []
        for level in range(levels):
            length = int(self._at(at, 1, "<i8")[0])
            chunk, bitmap = at + 8, at + 8 + length
            ranks = bitmap + (length + 7) // 8
            self.levels.append((chunk, bitmap, ranks))
            at = ranks + 8 * -(-length // BLOCK)

    def _at(self, offset: int, count: int, kind) -> np.ndarray:
        kind = np.dtype(kind)
        self.source.seek(offset)
        return np.frombuffer(self.source.read(count * kind.itemsize), kind)

    def read(self, start: int, end: int) -> np.ndarray:
        """Tokens ``start`` to ``end``, without reading any others."""
        places = None
        for level, (chunk, bitmap, ranks) in enumerate(self.levels):
            found = self._at(chunk + start, end - start, np.uint8).astype("u4")
            if places is None:
                out = found
            else:
                out[places] |= found << (8 * level)
            if level == len(self.levels) - 1:
                break
            block = start // BLOCK
            first = block * BLOCK // 8
            bits = np.unpackbits(self._at(bitmap + first, (end + 7) // 8 - first, np.uint8),
                                 bitorder="little")
            before = start - block * BLOCK
            more = bits[before:before + end - start].astype(bool)
            start = int(self._at(ranks + 8 * block, 1, "<i8")[0]) + int(bits[:before].sum())
            places = np.flatnonzero(more) if places is None else places[more]
            end = start + len(places)
            if start == end:
                break
        return out

    def document(self, k: int) -> np.ndarray:
        """All tokens of the k-th document of the file."""
        return self.read(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


class BatchEncoder:
    """Ids of many texts; the library encodes each new chunk once, many at a time."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [chunks(text) for text in texts]
        heads = self._library([first for first, _ in cut])
        new = {x for _, rest in cut for x in rest if x not in self.known}
        if len(self.known) + len(new) > MOST_CHUNKS:
            self.known.clear()
            new = set().union(*(rest for _, rest in cut))
        self.known.update(zip(new, self._library([" " + x for x in new])))
        ids = self.known.__getitem__
        return [head + b"".join(map(ids, rest)) for head, (_, rest) in zip(heads, cut)]

    def _library(self, parts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes()
                for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]


@lru_cache(1)
def encoder_for(path: str) -> BatchEncoder:
    return BatchEncoder(path)


def text_groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of a few rows at a time, about ``most`` characters together."""
    doc_ids: list = []
    texts: list = []
    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= most:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def write_token_files(documents: DataFrame, output: str, folder: str | None = None,
                      end_id: int = END_ID, file_tokens: int = 1 << 22) -> DataFrame:
    """Encode ``doc_id, text`` and write the ids in ascending ``doc_id`` order.

    Documents are dealt out by ranges of ``doc_id``; each task writes one or more
    files. Returns the manifest, with the order of the files in ``range, part``.
    It is lazy: save it before reading, so that the files are written once.
    """
    vocabulary = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    last = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, doc_ids, ends, packed, size = 0, [], [], [], 0

        def done() -> pa.RecordBatch:
            path, out = new_file(output, ".tokens")
            with out:
                out.write(pack(doc_ids, np.array(ends), np.frombuffer(b"".join(packed), "<u4")))
            row = {"range": TaskContext.get().partitionId(), "part": part, "path": path,
                   "documents": len(doc_ids), "tokens": size}
            return pa.RecordBatch.from_pylist([row], schema=MANIFEST)

        for some, texts in text_groups(batches, 1 << 21):
            for doc_id, ids in zip(some, encoder_for(vocabulary).encode(texts)):
                packed += [ids, last]
                size += len(ids) // 4 + 1
                doc_ids.append(doc_id)
                ends.append(size)
            if size >= file_tokens:
                yield done()
                part, doc_ids, ends, packed, size = part + 1, [], [], [], 0
        if doc_ids:
            yield done()

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(write, MANIFEST_SCHEMA))


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read every document back: its id, its first position, its length and its checksum.

    ``start`` counts the ids of all documents before it, over all files.
    """
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(
        Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    kinds = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                       ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, path = locate(uri)
                with system.open_input_file(path) as source:
                    tokens = TokenFile(source)
                    begins = np.concatenate([[0], tokens.ends[:-1]])
                    ids = tokens.read(0, tokens.tokens).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, tokens.ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(tokens.doc_ids, mask=tokens.null), pa.array(begins + start),
                    pa.array(tokens.ends - begins), pa.array(sums, pa.int64())], schema=kinds)

    return (files.select("path", "start").repartition(max(1, manifest.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
