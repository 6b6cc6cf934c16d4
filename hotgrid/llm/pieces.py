"""SentencePiece encoding that keeps, for every piece, the bytes of the text it came from.

A text is normalised by longest prefixes: at every position the longest key of
the model's compiled character map is replaced, or one character is copied.
Each normalised byte remembers the original byte it came from. The library
splits the text into pieces; their lengths in the normalised text, looked up in
that alignment, give each piece's span of original bytes.

A null text is encoded as an empty one: no pieces.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from hotgrid.llm.text import tokenizer_file
from hotgrid.sources import load_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁".encode()
#: Pieces after which a task hands over the rows it has encoded.
PIECES_PER_BATCH = 1_000_000


class CharacterMap:
    """The compiled map of a model: a double-array trie of UTF-8 keys, then their replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """(replacement, bytes replaced) of the longest key that starts at ``at``."""
        if not self.units:
            return None
        found, node = None, 0
        node = self._child(self.units[0], node)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node = self._child(unit, node)
            if unit >> 8 & 1:
                found = self.units[node] & 0x7FFFFFFF, i + 1 - at
        if found is None:
            return None
        end = self.replacements.index(b"\0", found[0])
        return self.replacements[found[0] : end], found[1]

    @staticmethod
    def _child(unit: int, node: int) -> int:
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)


def repair(text: bytes) -> tuple[bytes, np.ndarray]:
    """Replace what is no UTF-8 by U+FFFD; also the original position of each byte, and of the end."""
    broken: list[tuple[int, int]] = []

    def note(error: UnicodeDecodeError) -> tuple[str, int]:
        broken.append((error.start, error.end))
        return "\ufffd", error.end

    codecs.register_error("hotgrid-note", note)
    repaired = text.decode("utf-8", "hotgrid-note").encode()
    places, at = [], 0
    for start, end in broken:
        places += [np.arange(at, start), np.full(3, start)]
        at = end
    return repaired, np.concatenate([*places, np.arange(at, len(text) + 1)])


class PieceEncoder:
    """Encodes texts with one model file."""

    def __init__(self, model_file: str) -> None:
        self.library = SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as data:
            model.ParseFromString(data.read())
        self.rules = model.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces])
        self.unknown = None if model.trainer_spec.byte_fallback else self.library.unk_id()

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the original position."""
        space = SPACE if self.rules.escape_whitespaces else b" "
        out, origin = bytearray(), []
        collapse, at, before_space = self.rules.remove_extra_whitespaces, 0, self.rules.remove_extra_whitespaces
        while at < len(text):
            found = self.map.longest(text, at)
            if found is None:
                width = 1
                while at + width < len(text) and text[at + width] & 0xC0 == 0x80:
                    width += 1
                found = text[at : at + width], width
            piece, used = found
            if before_space:
                piece = piece.lstrip(b" ")
            if piece:
                if not origin and self.rules.add_dummy_prefix:
                    out += space
                    origin += [at] * len(space)
                before_space = collapse and piece.endswith(b" ")
                piece = piece.replace(b" ", space)
                out += piece
                origin += [at] * len(piece)
            at += used
        end = len(text)
        while collapse and out.endswith(space):
            end = origin[-len(space)]
            del out[-len(space) :], origin[-len(space) :]
        return bytes(out), np.array([*origin, end], np.int64)

    def alignment(self, text: bytes) -> np.ndarray:
        """Original position of each normalised byte and of the end."""
        if self.map.units or self.rules.remove_extra_whitespaces or not self.rules.escape_whitespaces or not text:
            return self.normalise(text)[1]
        # Without a map only spaces change: each becomes a mark of three bytes.
        widths = np.where(np.frombuffer(text, np.uint8) == 32, len(SPACE), 1)
        first = np.zeros(len(SPACE) * self.rules.add_dummy_prefix, np.int64)
        return np.concatenate([first, np.repeat(np.arange(len(text)), widths), [len(text)]])

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, ends): the pieces and their spans of original bytes."""
        words = text.decode("utf-8", "replace")
        repaired, places = (text, None) if "\ufffd" not in words else repair(text)
        ids = np.array(self.library.encode(words), np.int32)
        lengths = self.lengths[ids]
        if self.unknown is not None and (ids == self.unknown).any():
            lengths = np.array([len(p.encode()) for p in self.library.encode(words, out_type=str)])
        edges = self.alignment(repaired)[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
        if places is not None:
            edges = places[edges]
        return ids, edges[:-1].astype(np.int32), edges[1:].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays), pa.int32()))


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, starts, ends, decoded) of every row of ``docs`` (``doc_id, text``).

    ``starts`` and ``ends`` are byte positions in the text's UTF-8 form;
    ``decoded`` is the text that the ids stand for.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        for b in batches:
            begun, size, rows = 0, 0, []
            for i, text in enumerate(b["text"]):
                rows.append(encoder.encode(text.as_py() or b""))
                size += len(rows[-1][0])
                if size > PIECES_PER_BATCH or i == b.num_rows - 1:
                    ids, starts, ends = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([
                        b["doc_id"].slice(begun, len(rows)), _lists(ids), _lists(starts), _lists(ends),
                        pa.array([encoder.decode(x) for x in ids], pa.string()),
                    ], ["doc_id", "ids", "starts", "ends", "decoded"])
                    begun, size, rows = i + 1, 0, []

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, ids array<int>, starts array<int>, ends array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encoding and round trip of every document: doc_id, n_tokens, ids_sha256, decoded_sha256, starts, ends.

    The first digest is taken over the decimal ids joined by commas. starts and
    ends hold the bytes of the text that each piece came from.
    """
    encoded = encode_pieces(load_table(spark, tables_dir, "documents"), tokenizer_file(MODEL, tokenizer_dir))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "starts", "ends")
