"""SentencePiece encoding that keeps each piece's place in the original bytes.

The model's normaliser is applied here, with the alignment it needs: at each
position the longest entry of the model's compiled character map replaces the
source bytes it covers, and every normalised byte remembers where its source
began. The pieces of the normalised text then map back to spans of the input.
Pieces never reach across the start of a word, so words are encoded one by one
and remembered while a worker goes through its documents.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Memory for words that were encoded before: bytes in all, for a character and for each word besides.
REMEMBERED_BYTES = 96_000_000
CHAR_BYTES, WORD_BYTES = 8, 200
# Characters that are encoded together, and pieces that leave a task together.
CHARS_AT_ONCE = 1_000_000
PIECES_AT_ONCE = 1_000_000
END = object()


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 bytes, then the replacements."""

    def __init__(self, blob: bytes):
        (size,) = struct.unpack_from("<I", blob) if blob else (0,)
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size :]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """(bytes covered, replacement) of the longest entry that begins at `start`."""
        if not self.units:
            return None

        def children(unit: int) -> int:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        found, node = None, children(self.units[0])
        for end in range(start, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= children(unit)
            if unit & 0x100:
                found = (end + 1 - start, self.units[node] & 0x7FFFFFFF)
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]


class Codec:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if any(p.type == p.USER_DEFINED for p in proto.pieces) or not proto.trainer_spec.byte_fallback:
            raise ValueError("models need byte fallback and no user-defined symbols")
        self.dummy_prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.characters = CharacterMap(spec.precompiled_charsmap)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        across = any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.words = re.compile(".+" if across else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.DOTALL)
        # The same pieces without a normaliser, for text that is normalised already.
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = "identity", False, False, False
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte from which each of its bytes comes (and the end)."""
        data = text.encode()
        if not data:
            return "", np.zeros(1, np.int64)
        if not self.characters.units and not self.squeeze:
            source = np.frombuffer(data, np.uint8)
            origin = np.repeat(np.arange(len(data)), np.where(source == 32, 3, 1))
            prefix = SPACE if self.dummy_prefix else ""
            return prefix + text.replace(" ", SPACE), np.concatenate((np.zeros(len(prefix.encode()), np.int64), origin, [len(data)]))
        out, origin, at = bytearray(), [], 0
        mark = SPACE.encode()
        gap = self.squeeze
        if self.dummy_prefix:
            out += mark
        while at < len(data):
            size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
            size, chars = self.characters.longest(data, at) or (size, data[at : at + size])
            if gap:
                chars = chars.lstrip(b" ")
            if chars:
                if not origin:
                    origin += [at] * len(out)
                gap = self.squeeze and chars.endswith(b" ")
                chars = chars.replace(b" ", mark)
                out += chars
                origin += [at] * len(chars)
            at += size
        end = len(data)
        while self.squeeze and out.endswith(mark) and origin:
            end = origin[-3]
            del out[-3:], origin[-3:]
        return (out.decode(), np.array([*origin, end], np.int64)) if origin else ("", np.zeros(1, np.int64))

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if self.known_bytes + _memory(new) > REMEMBERED_BYTES:
            self.known, self.known_bytes, new = {}, 0, list(words)
        self.known_bytes += _memory(new)
        self.known.update((w, array("i", ids).tobytes()) for w, ids in zip(new, self.pieces.encode(new, num_threads=1)))

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its piece ids, with begin and end marks, and the source byte at which each piece starts (and the end).

        Missing text counts as empty.
        """
        waiting, size = [], 0
        texts = iter(texts)
        while True:
            text = next(texts, END)
            if text is not END:
                normalised, origin = self.normalise(text or "")
                waiting.append((self.words.findall(normalised), origin))
                size += len(normalised)
            # One call of the library for the new words of many texts, as each call has a fixed cost.
            if waiting and (text is END or size > CHARS_AT_ONCE):
                self._learn({w for words, _ in waiting for w in words})
                for words, origin in waiting:
                    ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
                    starts = origin[np.concatenate(([0], np.cumsum(self.lengths[ids])))]
                    ids = np.concatenate(([self.library.bos_id()], ids, [self.library.eos_id()]))
                    yield ids, np.concatenate((starts[:1], starts, starts[-1:]))
                waiting, size = [], 0
            if text is END:
                return

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def _memory(words: list[str]) -> int:
    return CHAR_BYTES * sum(map(len, words)) + WORD_BYTES * len(words)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts), pa.int32()))


def encode_documents(docs: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """The `keep` columns of `docs`, and ids, starts and ends: the pieces of its text and the source bytes each covers.

    Missing text counts as empty, and every row is encoded, repeated ones too.
    Rows leave each task in parts of bounded size.
    """
    rows = docs.select(*keep, F.col("text").alias("text_to_encode"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            first, part, size = 0, [], 0
            for k, (ids, at) in enumerate(codec.encode(t.as_py() for t in batch["text_to_encode"])):
                part.append((ids.astype(np.int32), at.astype(np.int32)))
                size += len(ids)
                if size > PIECES_AT_ONCE or k == len(batch) - 1:
                    kept = [batch[c].slice(first, len(part)) for c in keep]
                    pieces = [_lists([ids for ids, _ in part]), _lists([at[:-1] for _, at in part]), _lists([at[1:] for _, at in part])]
                    yield pa.RecordBatch.from_arrays([*kept, *pieces], [*keep, "ids", "starts", "ends"])
                    first, part, size = k + 1, [], 0

    pieces = ", ".join(f"{c} array<int>" for c in ("ids", "starts", "ends"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("text_to_encode").schema)
    return rows.mapInArrow(coded, f"{kept}, {pieces}")


def decode_column(ids: Column, model: bytes) -> Column:
    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([codec.decode(v.values.to_numpy()) if v.is_valid else None for v in values], pa.string())

    return decoded(ids)


def digest_encodings(docs: DataFrame, model: bytes) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them, to compare encodings without storing them.

    doc_id, n_tokens (begin and end marks included), ids_sha256 (ids as
    little-endian 32-bit integers), decoded_sha256 and covered_bytes (source
    bytes that the pieces' spans cover). Missing text counts as empty.
    """

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string, covered_bytes: long>")
    def digests(texts: pa.Array) -> pa.Array:
        codec, out = _codec(model), []
        for ids, at in codec.encode(t.as_py() for t in texts):
            decoded = codec.decode(ids).encode()
            out.append((len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(decoded).hexdigest(), int(at[-1] - at[0])))
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
        columns = zip(*out) if out else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    return docs.select("doc_id", digests(F.col("text")).alias("d")).select("doc_id", "d.*")
