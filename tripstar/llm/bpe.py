"""Byte-level BPE: token ids of texts and back, with sentencepiece doing the merges.

A rank file lists byte strings in the order in which they were merged.  It
becomes a sentencepiece model whose pieces are those strings, one printable
character per byte, scored by negative rank, so that the best-scored merge is
the one of the lowest rank.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from tripstar.llm.package import ship

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern means it; Python's own also holds four control characters.
_BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Words with their punctuation and the space before them, and other white space.  The split
#: pattern never joins characters of two of these, so each can be encoded by itself.
CHUNK_PATTERN = rf" ?[^{_BLANKS}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+"

#: A byte that no UTF-8 text holds.
GAP = b"\xff"

#: Chunks whose ids a Python worker remembers; it starts afresh beyond that.
REMEMBERED_CHUNKS = 600_000


def byte_characters() -> list[str]:
    """A printable character for each byte: itself if it is one, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, which holds a base64 string and its rank on each line, by rank."""
    with open(path, "rb") as file:
        ranked = [line.split() for line in file if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(ranked, key=lambda pair: int(pair[1]))]


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model; token k of the list is its piece k + 1, after the unknown piece."""
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.trainer_spec.unk_id = 0
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    characters = byte_characters()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(characters[b] for b in token), score=-float(rank))
    return model.SerializeToString()


class Codec:
    """Encodes and decodes with a model made by :func:`build_model`, inside one Python process."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.characters = byte_characters()
        to_byte = {c: b for b, c in enumerate(self.characters)}
        pieces = self.processor.id_to_piece(list(range(1, self.processor.vocab_size())))
        self.tokens = [bytes(to_byte[c] for c in piece) for piece in pieces]
        self.whole = {token: k for k, token in enumerate(self.tokens)}
        if GAP not in self.whole or any(GAP in token for token in self.tokens if token != GAP):
            raise ValueError("byte 255, which no text holds, must be a token and part of no other")
        self.coded = np.arange(len(self.tokens), dtype=np.int32).tobytes()
        self.code_points = np.array([ord(c) for c in self.characters], dtype=np.uint32)
        self.chunks = re.compile(CHUNK_PATTERN).findall
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def learn(self, chunks: list[str]) -> None:
        """Find the ids of new chunks.  A piece that is a token as a whole needs no merges."""
        pieces = [self.split(chunk) for chunk in chunks]
        ids: dict[str, bytes] = {}
        merged = []
        for piece in set(chain.from_iterable(pieces)):
            token = self.whole.get(piece.encode())
            if token is None:
                merged.append(piece)
            else:
                ids[piece] = self.coded[4 * token : 4 * token + 4]
        if merged:
            # One call encodes all pieces, with a byte between them that joins no other.
            data = np.frombuffer(GAP.join(piece.encode() for piece in merged), dtype=np.uint8)
            text = self.code_points[data].tobytes().decode("utf-32-le")
            found = np.array(self.processor.encode(text), dtype=np.int32) - 1
            ends = (np.flatnonzero(found == self.whole[GAP]) * 4).tolist()
            flat = found.tobytes()
            ids.update((piece, flat[a:b]) for piece, a, b in zip(merged, [0, *(e + 4 for e in ends)], [*ends, len(flat)]))
        self.known.update((chunk, b"".join(map(ids.__getitem__, found))) for chunk, found in zip(chunks, pieces))

    def encode(self, text: str) -> np.ndarray:
        chunks = self.chunks(text)
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        if new := set(chunks).difference(self.known):
            self.learn(list(new))
        return np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


@dataclass
class Tokenizer:
    """Column functions ``encode`` (string to array<int>) and ``decode`` (array<int> to binary).

    Null texts and null arrays stay null; an empty text has no ids.
    """

    encode: Callable[[Column | str], Column]
    decode: Callable[[Column | str], Column]


def load_tokenizer(spark: SparkSession, ranks_path: str) -> Tokenizer:
    """The tokenizer of a rank file, which only Spark's driver reads."""
    ship(spark)
    model: Broadcast[bytes] = spark.sparkContext.broadcast(build_model(read_ranks(ranks_path)))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        ids = [codec.encode(t.as_py()) if t.is_valid else None for t in texts]
        ends = np.cumsum([0, *(0 if x is None else len(x) for x in ids)], dtype=np.int32)
        values = np.concatenate([np.empty(0, dtype=np.int32), *(x for x in ids if x is not None)])
        missing = pa.array([x is None for x in ids], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values), mask=missing)

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        values = rows.values.to_numpy(zero_copy_only=False)
        starts = rows.offsets.to_numpy()
        valid = rows.is_valid().to_pylist()
        return pa.array(
            [codec.decode(values[a:b]) if ok else None for a, b, ok in zip(starts[:-1], starts[1:], valid)],
            pa.binary(),
        )

    return Tokenizer(encode, decode)


def token_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document, its number of tokens and the hashes of its ids and of the text decoded from them."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = load_tokenizer(spark, path)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = docs.select("doc_id", tokenizer.encode(F.coalesce("text", F.lit(""))).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )
