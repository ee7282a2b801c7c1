"""Byte-level BPE encoding and decoding in time linear in the text.

Instead of merging pairs over and over, the encoder walks through the bytes and
takes the longest vocabulary match at each position. A sequence of tokens is
the exact result of the merges if and only if every two neighbours are what the
merges make of their joint bytes. Where the longest match does not fit its
predecessor, the encoder tries the next shorter match, and steps back when none
is left; a position found to be a dead end is never tried again. The answers to
"do these two fit" are remembered.

The Aho-Corasick automaton works on strings, so bytes are mapped to Latin-1.

Defined results: a null text is encoded as an empty one; other columns pass
through unchanged, but those named like a new column are replaced.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.pieces import SPLIT_PATTERN, chunks

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MOST_CHUNKS = 400_000
"""Distinct chunks a worker remembers before it starts anew; a bound on memory only."""
LONGEST_CHUNK = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 of each token's bytes, then its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Fitting(dict):
    """The longest prefix of a token that may follow another token, or nothing."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __missing__(self, pair: tuple[str, str]) -> str:
        last, token = pair
        while token and not self.encoder.fits(last, token):
            token = self.encoder.shorter(token)
        if len(self) >= MOST_CHUNKS:
            self.clear()
        self[pair] = token
        return token


class Encoder:
    """Exact BPE over one vocabulary of byte strings with merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.longest_token = max(map(len, ranks))
        self.fitting = Fitting(self)

    def merged(self, text: str) -> list[str]:
        """Plain pair merging, lowest rank first; only run on the bytes of two tokens."""
        parts = list(text)
        while len(parts) > 1:
            found = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best == len(self.tokens):
                break
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether the merges of the joint bytes leave just these two tokens."""
        return self.merged(left + right) == ([left, right] if left else [right])

    def shorter(self, token: str) -> str:
        """The longest token that is a proper prefix of ``token``; empty if there is none."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks),
                    "")

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one match of the split pattern, given as Latin-1."""
        ranks, fitting, longest = self.ranks, self.fitting, self.automaton.iter_long
        if piece in ranks:
            return [ranks[piece]]
        taken: list[str] = []
        last, at, size, dead = "", 0, len(piece), set()
        token = next(longest(piece[:self.longest_token]))[1]
        while True:
            token = fitting[last, token]
            while token and at + len(token) in dead:
                token = fitting[last, self.shorter(token)]
            if token:
                taken.append(token)
                at += len(token)
                if at == size:
                    return [ranks[x] for x in taken]
                last = token
                token = next(longest(piece[at:at + self.longest_token]))[1]
            elif not taken:
                raise ValueError("the vocabulary lacks a byte of this text")
            else:
                dead.add(at)
                token = taken.pop()
                at -= len(token)
                last = taken[-1] if taken else ""

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Remembered(dict):
    """Packed ids (little-endian unsigned 32-bit) by text, made when first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, text: str) -> bytes:
        found = self.make(text)
        if len(text) <= LONGEST_CHUNK:
            if len(self) >= MOST_CHUNKS:
                self.clear()
            self[text] = found
        return found


class TextCodec:
    """Encodes whole texts to packed ids and back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoder = Encoder(ranks)
        split = regex.compile(SPLIT_PATTERN).findall
        piece = Remembered(self._piece).__getitem__
        self.first = Remembered(lambda chunk: b"".join(map(piece, split(chunk))))
        self.rest = Remembered(lambda chunk: b"".join(map(piece, split(" " + chunk))))

    def _piece(self, piece: str) -> bytes:
        ids = self.encoder.encode_piece(piece.encode().decode("latin-1"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        first, rest = chunks(text)
        return self.first[first] + b"".join(map(self.rest.__getitem__, rest))

    def decode(self, packed: bytes) -> bytes:
        return self.encoder.decode(np.frombuffer(packed, "<u4").tolist())


@lru_cache(2)
def codec_for(path: str) -> TextCodec:
    """One codec for each worker process and rank file."""
    return TextCodec(read_ranks(path))


def add_columns(df: DataFrame, column: str, fields: pa.Schema, ddl: str,
                make: Callable[[str], tuple], keep_text: bool = True) -> DataFrame:
    """Append columns that ``make`` derives from each text; the other columns pass through."""
    new = {field.name for field in fields}
    kept = [name for name in df.columns if name not in new and (keep_text or name != column)]
    df = df.select(F.col(f"`{column.replace('`', '``')}`").alias("_text"),
                   *(F.col(f"`{name.replace('`', '``')}`") for name in kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [make(text.as_py() or "") for text in batch.column(0)]
            new = [pa.array([row[i] for row in made], field.type)
                   for i, field in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new],
                                             [*batch.schema.names[1:], *fields.names])

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}"
                       for f in df.schema.fields[1:])
    schema = f"{schema}, {ddl}" if schema else ddl
    return df.mapInArrow(run, schema)


def encode(df: DataFrame, folder: str | None = None, column: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of the whole text."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)

    def make(text: str) -> tuple:
        return (np.frombuffer(codec_for(path).encode(text), "<u4").astype("i4"),)

    return add_columns(df, column, pa.schema([("token_ids", pa.list_(pa.int32()))]),
                       "token_ids array<int>", make)


def decode(df: DataFrame, folder: str | None = None, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; null ids stand for none."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)

    @F.pandas_udf("binary")
    def joined(values):
        tokens = codec_for(path).encoder.decode
        return values.map(lambda row: tokens([] if row is None else list(row)))

    return df.withColumn("decoded", joined(F.col(ids)))


def round_trip_digests(df: DataFrame, folder: str | None = None, column: str = "text",
                       keep_text: bool = True) -> DataFrame:
    """Encode each text, decode the ids, and add the count and the digests of both.

    Both steps run side by side on one text at a time, so no token list crosses
    from Python to the JVM and back.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)

    def make(text: str) -> tuple:
        codec = codec_for(path)
        packed = codec.encode(text)
        return (len(packed) // 4, hashlib.sha256(packed).hexdigest(),
                hashlib.sha256(codec.decode(packed)).hexdigest())

    fields = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string())])
    return add_columns(df, column, fields,
                       "n_tokens long, ids_sha256 string, decoded_sha256 string", make,
                       keep_text)
