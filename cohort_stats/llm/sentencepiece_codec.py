"""SentencePiece encoding and decoding with the tokenizers library.

The model file is read directly: its pieces, scores and settings become a BPE
or unigram tokenizer with the same normaliser, white-space marker and byte
fallback. Its ids are returned. The sentencepiece library encodes the same pieces
of text beside it, and a warning says if the two ever differ.
"""

from __future__ import annotations

import re
import struct
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from cohort_stats.llm.chunk_encoding import ChunkEncoder
from cohort_stats.llm.text_arrays import text_bytes, with_columns

MARKER = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
BLOCK_BYTES = 2_000_000
#: White space at which chunks may begin. Pieces can end in a carriage return.
_SPACES = b" \t\n\v\f"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            value: int | bytes = varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            value = message[at : at + size]
            at += size
        yield tag >> 3, value


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    raw: bytes
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    dummy_prefix: bool = True
    collapse_spaces: bool = True

    @classmethod
    def read(cls, raw: bytes) -> PieceModel:
        out = cls(raw)
        for number, value in _fields(raw):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                out.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                out.kind = trainer.get(3, UNIGRAM)
                out.byte_fallback = bool(trainer.get(35, 0))
            elif number == 3:
                normaliser = dict(_fields(value))
                out.character_map = normaliser.get(2, b"")
                out.dummy_prefix = bool(normaliser.get(3, 1))
                out.collapse_spaces = bool(normaliser.get(4, 1))
        if out.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models can be read")
        return out

    @property
    def in_chunks(self) -> bool:
        """Whether chunks of a text can be encoded one by one."""
        across = any(re.search(r"[^▁]▁|\r[^\r]|.[ \t\n\v\f]|[ \t\n\v\f].", piece, re.DOTALL) for piece, _, _ in self.pieces)
        return not (self.character_map or self.collapse_spaces or across)

    @property
    def punctuation_apart(self) -> bool:
        """Whether no piece continues from a letter or digit into punctuation."""
        return not any(kind == NORMAL and re.search(r"[0-9A-Za-z][!-/:-@[-`{-~]", piece) for piece, _, kind in self.pieces)

    def tokenizer(self) -> Tokenizer:
        """The model as a tokenizer, for texts that have their dummy prefix."""
        names = [piece for piece, _, _ in self.pieces]
        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), None)
        if self.kind == UNIGRAM:
            scores = [(piece, score) for piece, score, _ in self.pieces]
            out = Tokenizer(models.Unigram(scores, unknown, self.byte_fallback))
        else:
            ids = {piece: i for i, (piece, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}
            # Runs of spaces share one score. Longer ones first lets them grow from the left, as ties are settled.
            merges = [
                (-self.pieces[i][1], -len(piece), ids[piece[:cut]], ids[piece[cut:]])
                for piece, i in ids.items()
                for cut in range(1, len(piece))
                if piece[:cut] in ids and piece[cut:] in ids
            ]
            pairs = [(names[a], names[b]) for _, _, a, b in sorted(merges)]
            vocabulary = {piece: i for i, piece in enumerate(names)}
            unknown_name = None if unknown is None else names[unknown]
            out = Tokenizer(models.BPE(vocabulary, pairs, unk_token=unknown_name, fuse_unk=True, byte_fallback=self.byte_fallback))
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.collapse_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
            steps += [normalizers.Prepend(MARKER)] if self.dummy_prefix else []
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
        return out

    def piece_bytes(self) -> list[bytes]:
        """The text that each id stands for."""
        out = []
        for piece, _, kind in self.pieces:
            if kind == BYTE:
                out.append(bytes([int(piece[3:5], 16)]))
            else:
                out.append({CONTROL: b"", UNKNOWN: " ⁇ ".encode()}.get(kind, piece.replace(MARKER, " ").encode()))
        return out


def _compared(found: list[list[int]], wanted: list[list[int]]) -> list[list[int]]:
    """``found``, with a warning if ``wanted`` differs."""
    apart = sum(a != b for a, b in zip(wanted, found, strict=True))
    if apart:
        warnings.warn(f"the tokenizers library gives other ids than sentencepiece for {apart} of {len(wanted)} pieces of text", RuntimeWarning, stacklevel=2)
    return found


class Codec:
    """Encodes and decodes the texts of a block."""

    def __init__(self, raw: bytes):
        self.model = PieceModel.read(raw)
        self.fast = self.model.tokenizer()
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=raw)
        self.newline = len(self.reference.encode("\n"))
        self.chunks = ChunkEncoder(self._checked, self.model.punctuation_apart, _SPACES) if self.model.in_chunks else None
        pieces = self.model.piece_bytes()
        self.piece_sizes = np.array([len(p) for p in pieces], np.int64)
        self.piece_begins = np.cumsum(self.piece_sizes) - self.piece_sizes
        self.piece_data = np.frombuffer(b"".join(pieces), np.uint8)

    def _checked(self, chunks: list[str]) -> list[list[int]]:
        # A line feed keeps the reference from putting its dummy prefix before the chunk.
        wanted = [ids[self.newline :] for ids in self.reference.encode(["\n" + c for c in chunks], num_threads=1)]
        found = [e.ids for e in self.fast.encode_batch_fast(chunks, add_special_tokens=False)]
        return _compared(found, wanted)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's first (with the total at the end)."""
        texts = texts.fill_null("")
        prefixed = texts
        if self.model.dummy_prefix and not self.model.collapse_spaces:
            prefixed = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
        if self.chunks is None:
            found = [e.ids for e in self.fast.encode_batch_fast(prefixed.to_pylist(), add_special_tokens=False)]
            ids = _compared(found, self.reference.encode(texts.to_pylist(), num_threads=1))
            return np.array([i for row in ids for i in row], np.int32), np.cumsum([0, *map(len, ids)])
        return self.chunks.ids_of(prefixed)

    def decode(self, ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in a row, and where each begins; each still has its dummy prefix."""
        sizes = self.piece_sizes[ids]
        ends = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(sizes, out=ends[1:])
        places = np.repeat(self.piece_begins[ids] - ends[:-1], sizes)
        places += np.arange(len(places))
        return self.piece_data[places], ends[firsts]

    def texts(self, ids: np.ndarray, firsts: np.ndarray) -> list[bytes]:
        data, begins = self.decode(ids, firsts)
        raw, skip = data.tobytes(), self.model.dummy_prefix
        return [raw[a + (skip and raw[a : a + 1] == b" ") : b] for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]


@lru_cache(maxsize=1)
def _codec(raw: bytes) -> Codec:
    """Kept from task to task, with the chunks it knows."""
    return Codec(raw)


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``round_trip``, whether decoding them gives the text again.

    ``model_path`` is read on the driver. Null and empty texts have no ids.
    Columns of ``docs`` with one of the two names are replaced.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> list:
        codec = _codec(shared.value)
        ids, firsts = codec.encode(texts)
        data, offsets = text_bytes(texts)
        raw, cuts = data.tobytes(), offsets.tolist()
        same = [raw[a:b] == found for a, b, found in zip(cuts[:-1], cuts[1:], codec.texts(ids, firsts), strict=True)]
        return [pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(ids)), same]

    return with_columns(docs, text, "token_ids array<int>, round_trip boolean", encode, keep, limit=BLOCK_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of the ids. Null ids give an empty text."""
    with open(model_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decoded(column):
        rows = [np.asarray(row if row is not None else [], np.int64) for row in column]
        firsts = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int64)
        found = _codec(shared.value).texts(np.concatenate([np.zeros(0, np.int64), *rows]), firsts)
        return column.__class__([t.decode("utf-8", "replace") for t in found])

    return encoded.withColumn("decoded", decoded(ids))
