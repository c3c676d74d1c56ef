"""SentencePiece encoding and decoding, with the merges of many words done at once in numpy.

A sentencepiece BPE model joins, again and again, the two neighbouring symbols
whose joint piece scores best, the leftmost first.  Here the symbols of all new
words stand in one flat array.  Each round finds the best pair of every word,
joins it wherever that cannot change a later choice, and closes the gaps; words
without a pair left are done.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from tripstar.llm.bpe import Tokenizer
from tripstar.llm.package import ship

SPACE = "▁"
#: Words whose ids a Python worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 400_000
#: Characters that are split into words at a time.
SLICE_CHARACTERS = 500_000
#: Rounds after which the few words not yet done, such as very long rules of dashes, go one by one.
ROUNDS = 300

_NO_RANK = np.iinfo(np.int32).max


class Pieces:
    """A sentencepiece BPE model as arrays, inside one Python process.

    Symbols are piece ids; a character that is no piece has the number of
    pieces plus its code point.  Raises ``ValueError`` for models whose encoding
    needs more than merges and byte fallback.
    """

    def __init__(self, model: bytes):
        parsed = proto.ModelProto.FromString(model)
        kinds = proto.ModelProto.SentencePiece
        rules = parsed.normalizer_spec
        plain = not (rules.precompiled_charsmap or rules.remove_extra_whitespaces) and rules.escape_whitespaces
        if parsed.trainer_spec.model_type != proto.TrainerSpec.BPE or not parsed.trainer_spec.byte_fallback or not plain:
            raise ValueError("only BPE models with byte fallback and identity normalisation are supported")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in parsed.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.size = len(parsed.pieces)
        self.end = parsed.trainer_spec.eos_id
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.ids = {p.piece: k for k, p in enumerate(parsed.pieces) if p.type == kinds.NORMAL}
        self.characters = self.size + np.arange(sys.maxunicode + 1, dtype=np.int32)
        for piece in self.ids:
            if len(piece) == 1:
                self.characters[ord(piece)] = self.ids[piece]
        self.bytes = np.zeros(256, dtype=np.int32)
        self.surfaces = [b""] * self.size
        for k, p in enumerate(parsed.pieces):
            if p.type == kinds.BYTE:
                value = int(p.piece[1:-1], 16)
                self.bytes[value], self.surfaces[k] = k, bytes([value])
            elif p.type == kinds.NORMAL:
                self.surfaces[k] = p.piece.replace(SPACE, " ").encode()
        self._order(np.array([p.score for p in parsed.pieces]))
        self._split_at()

    def symbol(self, part: str) -> int | None:
        return self.ids.get(part, self.size + ord(part) if len(part) == 1 else None)

    def _order(self, scores: np.ndarray) -> None:
        """The joint piece of each pair of symbols, and the rank of each piece, 0 for the best score."""
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pairs = {}
        # A piece is easily outdone if joining it to a neighbour can score at least as well as it does.
        outdone = np.zeros(self.rank.max() + 1, dtype=bool)
        for piece, whole in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.symbol(piece[:cut]), self.symbol(piece[cut:])
                if left is None or right is None:
                    continue
                pairs[left << 21 | right] = whole
                for part in (left, right):
                    if part < self.size and self.rank[part] >= self.rank[whole]:
                        outdone[self.rank[part]] = True
        self.outdone, self.pairs = outdone, pairs
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.joint = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int32)

    def _split_at(self) -> None:
        """Texts are split where no piece reaches across: before white space and around lone characters."""
        longer = [piece for piece in self.ids if len(piece) > 1]
        inside = {c for piece in longer for c in piece}
        lone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in inside)
        if any(SPACE in piece.lstrip(SPACE) for piece in longer):
            raise ValueError("pieces that hold white space after other characters are not supported")
        self.words = re.compile(f"{SPACE}*[^{SPACE}{lone}]+|{SPACE}+|[{lone}]").findall
        self.gap = re.compile(f"[^{SPACE}](?={SPACE})")

    def _joint(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joint piece of neighbouring symbols."""
        wanted = left.astype(np.int64) << 21 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        joint = self.joint[at]
        return np.where(self.keys[at] == wanted, self.rank[joint], _NO_RANK), joint

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of all words, one word after the other, and the number of each word's."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int32)
        symbols = self.characters[points]
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        rank = np.full(len(symbols), _NO_RANK, dtype=np.int32)
        joint = np.zeros(len(symbols), dtype=np.int32)
        within = np.flatnonzero(word[1:] == word[:-1])
        rank[within], joint[within] = self._joint(symbols[within], symbols[within + 1])
        done = []
        for _ in range(ROUNDS):
            if not len(symbols):
                break
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            open_ = best != _NO_RANK
            if not open_.all():
                done.append((word[~open_], symbols[~open_]))
                symbols, word, rank, joint, best = (x[open_] for x in (symbols, word, rank, joint, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            first = np.concatenate([[True], word[hits[1:]] != word[hits[:-1]]])
            # Of hits side by side, which share symbols, every other one counts, from the left.
            number = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.concatenate([[True], np.diff(hits) > 1]), number, 0))
            hits = hits[first | (~self.outdone[best[hits]] & ((number - run) % 2 == 0))]
            symbols[hits] = joint[hits]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            symbols, word, rank, joint = (x[keep] for x in (symbols, word, rank, joint))
            changed = hits - np.arange(len(hits))
            changed = np.concatenate([changed, np.maximum(changed - 1, 0)])
            last = changed == len(symbols) - 1
            after = np.where(last, changed, changed + 1)
            found, whole = self._joint(symbols[changed], symbols[after])
            rank[changed] = np.where(last | (word[changed] != word[after]), _NO_RANK, found)
            joint[changed] = whole
        for k in np.unique(word):
            left = self._merge_one(symbols[word == k].tolist())
            done.append((np.full(len(left), k, dtype=np.int32), np.array(left, dtype=np.int32)))
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """The symbols of one word after all merges, best pair first."""
        joint, ranks = self.pairs, self.rank
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        waiting: list[tuple[int, int, int, int]] = []

        def meet(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (whole := joint.get(symbols[a] << 21 | symbols[b])) is not None:
                heapq.heappush(waiting, (int(ranks[whole]), a, symbols[a], symbols[b]))

        for k in range(len(symbols) - 1):
            meet(k, k + 1)
        while waiting:
            _, a, left, right = heapq.heappop(waiting)
            b = after[a]
            if symbols[a] != left or b < 0 or symbols[b] != right:
                continue
            symbols[a], symbols[b] = joint[left << 21 | right], -1
            after[a] = after[b]
            if after[b] >= 0:
                before[after[b]] = a
            meet(before[a], a)
            meet(a, after[a])
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit numbers."""
        symbols, counts = self.merge(words)
        other = np.flatnonzero(symbols >= self.size)
        if len(other):
            # Characters without a piece become one id for each of their bytes.
            spelt = [chr(s - self.size).encode() for s in symbols[other].tolist()]
            sizes = np.ones(len(symbols), dtype=np.int64)
            sizes[other] = [len(s) for s in spelt]
            counts = np.add.reduceat(sizes, np.cumsum(counts) - counts)
            symbols, byte = np.repeat(symbols, sizes), np.repeat(symbols >= self.size, sizes)
            symbols[byte] = self.bytes[np.frombuffer(b"".join(spelt), dtype=np.uint8)]
        data, ends = symbols.astype(np.int32).tobytes(), (np.cumsum(counts) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


class Codec:
    """Encodes and decodes texts, remembering the words it has met."""

    def __init__(self, model: bytes):
        self.pieces = Pieces(model)
        self.known: dict[str, bytes] = {}

    def slices(self, text: str) -> Iterator[str]:
        """The text in parts that end where a word ends."""
        at = 0
        while at < len(text):
            gap = self.pieces.gap.search(text, at + SLICE_CHARACTERS)
            end = gap.end() if gap else len(text)
            yield text[at:end]
            at = end

    def encode(self, texts: list[str | None], end: bool) -> list[list[bytes]]:
        """The ids of each text in parts, as the bytes of 32-bit numbers; none for null."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        characters = 0
        for k, text in enumerate(texts):
            for part in self.slices(self.pieces.prefix + text.replace(" ", SPACE)) if text else ():
                waiting.append((k, self.pieces.words(part)))
                characters += len(part)
                if characters > SLICE_CHARACTERS:
                    self._look_up(waiting, found)
                    waiting, characters = [], 0
        self._look_up(waiting, found)
        if end:
            for text, parts in zip(texts, found):
                if text is not None:
                    parts.append(np.int32(self.pieces.end).tobytes())
        return found

    def _look_up(self, waiting: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        """Add the ids of the waiting words, after finding those of new words."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set(chain.from_iterable(words for _, words in waiting)).difference(self.known))
        if new:
            self.known.update(zip(new, self.pieces.encode_words(new)))
        for k, words in waiting:
            found[k].append(b"".join(map(self.known.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.pieces.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.pieces.prefix else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def load_sentencepieces(spark: SparkSession, model_path: str, end: bool = False) -> Tokenizer:
    """The tokenizer of a model file, which only Spark's driver reads.

    ``encode`` gives the ids that the sentencepiece library gives, without
    sampling, and with the end id after them if ``end``; ``decode`` turns such
    ids back into text.  Null texts and null arrays stay null; an empty text has
    no ids but the end id.
    """
    ship(spark)
    with open(model_path, "rb") as file:
        content = file.read()
    Pieces(content)
    model: Broadcast[bytes] = spark.sparkContext.broadcast(content)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        found = _codec(model.value).encode(texts, end)
        ends = np.cumsum([0, *(sum(map(len, parts)) // 4 for parts in found)], dtype=np.int32)
        values = np.frombuffer(b"".join(chain.from_iterable(found)), dtype=np.int32)
        missing = pa.array([t is None for t in texts], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values), mask=missing)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        values, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_pylist()
        valid = rows.is_valid().to_pylist()
        # One text at a time becomes Python numbers, which take ten times the room.
        texts = [codec.decode(values[a:b].tolist()) if ok else None for a, b, ok in zip(ends, ends[1:], valid)]
        return pa.array(texts, pa.string())

    return Tokenizer(encode, decode)


def piece_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document, its number of pieces, the end id included, and the hashes of its ids and of the text decoded from them."""
    tokenizer = load_sentencepieces(spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), end=True)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = docs.select("doc_id", tokenizer.encode(F.coalesce("text", F.lit(""))).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids").cast("binary"), 256).alias("decoded_sha256"),
    )
