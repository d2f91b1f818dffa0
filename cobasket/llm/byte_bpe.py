"""Byte-level BPE through a sentencepiece model built from a rank file.

A rank file lists byte strings with their merge rank.  The same vocabulary is
written as a sentencepiece BPE model: every byte becomes one printable
character, a piece's score is its negative rank, and text is left as it is (no
normalisation, no added spaces).  Merging the best-scored pair first then
repeats the ranked merges.  Texts are split by the tokenizer's pattern, each
part is encoded on its own, and ids decode by looking their bytes up.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Published with the rank files this module reads.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded parts kept per task, and their characters; beyond that the memory starts afresh.
REMEMBERED_PARTS = 400_000
REMEMBERED_CHARS = 5_000_000
SLICE_CHARS = 1_000_000
FIRST_BYTE = 0x4E00  # byte b is written as the character FIRST_BYTE + b
BPE, NORMAL, UNKNOWN = 2, 1, 2  # sentencepiece's model and piece types
BYTE_CHARS = [chr(FIRST_BYTE + b) for b in range(256)]


def parse_ranks(lines: Iterable[str]) -> list[bytes]:
    """Token bytes in order of rank from ``base64 rank`` lines."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: a varint, a 32-bit float or length-delimited bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The serialised model; piece 0 is the unknown piece, piece ``i + 1`` is token ``i``."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))

    pieces = [piece("<unk>", 0.0, UNKNOWN)]
    pieces += [piece("".join(BYTE_CHARS[b] for b in t), -float(rank), NORMAL) for rank, t in enumerate(tokens)]
    trainer = _field(3, BPE) + _field(4, len(tokens) + 1)
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, identity)


class ByteBpe:
    """Encodes texts to token ids and back."""

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self.tokens = tokens
        self.whole = {t: i for i, t in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _learn(self, parts: set[str]) -> None:
        """Encode the parts not met before and remember them as little-endian ids."""
        known = self.known
        fresh = [p for p in parts if p not in known]
        chars = sum(map(len, fresh))
        if len(known) + len(fresh) > REMEMBERED_PARTS or self.known_chars + chars > REMEMBERED_CHARS:
            known.clear()
            fresh = list(parts)
            self.known_chars, chars = 0, sum(map(len, fresh))
        self.known_chars += chars
        merged = []
        for part in fresh:
            raw = part.encode()
            if (rank := self.whole.get(raw)) is None:
                merged.append((part, raw.decode("latin-1").translate(_TO_CHARS)))
            else:
                known[part] = struct.pack("<I", rank)
        if merged:
            for (part, _), ids in zip(merged, self.processor.encode([m for _, m in merged], num_threads=1)):
                known[part] = struct.pack(f"<{len(ids)}I", *[i - 1 for i in ids])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        self._learn(set().union(*split))
        known = self.known
        return [b"".join([known[p] for p in parts]) for parts in split]

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in memoryview(ids).cast("I")])


_TO_CHARS = dict(enumerate(BYTE_CHARS))


def read_ranks(path: str) -> list[bytes]:
    """A rank file that lies where the session was started; tasks get its contents."""
    with open(path, encoding="ascii") as lines:
        return parse_ranks(lines)


def encode_documents(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``: token ids and the bytes they stand for.

    A null or empty text has no ids.  Special tokens are ordinary text.
    """
    return _mapped(docs, tokens, pattern, "ids array<int>, decoded binary", _full)


def encoded_digests(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Like :func:`encode_documents`, with the number of ids and SHA-256 digests in their place.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    return _mapped(docs, tokens, pattern, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _full(ids: list[bytes], decoded: list[bytes]) -> list[pa.Array]:
    numbers = [np.frombuffer(i, "<i4") for i in ids]
    return [pa.array(numbers, pa.list_(pa.int32())), pa.array(decoded, pa.binary())]


def _digests(ids: list[bytes], decoded: list[bytes]) -> list[pa.Array]:
    sha256 = [pa.array([hashlib.sha256(b).hexdigest() for b in column], pa.string()) for column in (ids, decoded)]
    return [pa.array([len(i) // 4 for i in ids], pa.int64()), *sha256]


def _slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Runs of whole texts with about ``SLICE_CHARS`` characters, so few are split at a time."""
    run, chars = [], 0
    for text in texts:
        run.append(text or "")
        chars += len(run[-1])
        if chars >= SLICE_CHARS:
            yield run
            run, chars = [], 0
    if run:
        yield run


def encoded_slices(bpe: ByteBpe, batches: Iterable[pa.RecordBatch], names: list[str], describe) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and the columns ``describe`` makes of ids and decoded bytes, one batch per slice of texts.

    A task thus holds the tokens of one slice, however many rows or long texts a batch has.
    """
    for batch in batches:
        start = 0
        for texts in _slices(text.as_py() for text in batch["text"]):
            ids = bpe.encode(texts)
            columns = describe(ids, [bpe.decode(i) for i in ids])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(texts)), *columns], ["doc_id", *names])
            start += len(texts)


def _mapped(docs: DataFrame, tokens: list[bytes], pattern: str, columns: str, describe) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((tokens, sentencepiece_model(tokens)))
    names = [c.split()[0] for c in columns.split(", ")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_slices(ByteBpe(*shared.value, pattern), batches, names, describe)

    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {dict(docs.dtypes)['doc_id']}, {columns}")
