"""Encode texts into the pieces of a merge-type SentencePiece model, and decode them.

A merge-type model joins neighbouring symbols, best score first, until no
pair forms a piece. The result is the only split of a text into pieces in
which every two neighbours stay apart when they are merged anew on their own.
So instead of merging whole texts, the encoder takes the longest piece that
fits at each position, checks it against its left neighbour, and steps back
when no piece fits; positions from which nothing fits are flagged and not
entered again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.llm.texts import bound_batches, read_texts

SPACE = "▁"  # how pieces write a space
MODEL_FILE = "piece_bpe_32k.model"


class Remembered(dict):
    """Packed ids of the words met so far; a word holds a leading space unless it starts with a line end."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> bytes:
        ids = self.model.word(word if word[:1] == "\n" else SPACE + word)
        if len(self) < PieceModel.REMEMBERED and len(word) < 64:
            self[word] = ids
        return ids


class PieceModel:
    """Pieces of a merge-type model, ready to encode and decode.

    Texts get one leading space and are otherwise taken as they are, which is
    what models with the identity normalizer ask for. Characters without a
    piece become the pieces of their UTF-8 bytes.
    """

    # Words and neighbour checks remembered by a task; further ones are computed each time.
    REMEMBERED = 200_000

    def __init__(self, serialized: bytes) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        self.first, self.last = (array("I", [i]).tobytes() for i in (model.bos_id(), model.eos_id()))
        self.ids: dict[str, int] = {}
        surfaces: list[bytes] = []
        self.bytes = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value] = i
                surfaces.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                surfaces.append(b"")
            else:
                self.ids[piece] = i
                surfaces.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or "\n" in "".join(self.ids):
            raise ValueError("the model has pieces that reach over a space or a line end")
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.sizes = np.array([len(x) for x in surfaces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pieces = {i: p for p, i in self.ids.items()}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.characters = frozenset(p for p in self.ids if len(p) == 1)
        whole = {p: i for p, i in self.ids.items() if self.merged(p) == [p]}
        self.matches = ahocorasick.Automaton()
        self.length = {i: len(p) for p, i in whole.items()}
        self.shorter: dict[int, int | None] = {}  # the next longest piece that begins a piece
        for piece, i in whole.items():
            self.matches.add_word(piece, i)
            self.shorter[i] = next((whole[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in whole), None)
        self.matches.make_automaton()
        self.words = Remembered(self)
        self.apart: dict[tuple[int, int], bool] = {}

    def merged(self, text: str, border: int = 0) -> list[str] | None:
        """Merge a short text, best score first and leftmost among equals; None if a merge crosses ``border``."""
        parts, scores = list(text), self.scores
        while True:
            best, at = -float("inf"), -1
            for k in range(len(parts) - 1):
                s = scores.get(parts[k] + parts[k + 1])
                if s is not None and (s > best or at < 0):
                    best, at = s, k
            if at < 0:
                return parts
            if border and sum(map(len, parts[: at + 1])) == border:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces remain as they are when their joined text is merged."""
        a, b = self.pieces[left], self.pieces[right]
        apart = self.merged(a + b, len(a)) is not None
        if len(self.apart) < self.REMEMBERED:
            self.apart[left, right] = apart
        return apart

    def split(self, text: str) -> list[int]:
        """Pieces of a text whose characters all have pieces."""
        longest, shorter, length, apart = self.matches.iter_long, self.shorter, self.length, self.apart
        failed = bytearray(len(text) + 1)
        out: list[int] = []
        at = 0
        while at < len(text):
            piece = next(longest(text, at))[1]
            while True:
                while piece is not None:
                    if not failed[at + length[piece]]:
                        if not out:
                            break
                        fits = apart.get((out[-1], piece))
                        if fits or fits is None and self.stay_apart(out[-1], piece):
                            break
                    piece = shorter[piece]
                if piece is not None:
                    break
                failed[at] = 1
                at -= length[out[-1]]
                piece = shorter[out.pop()]
            out.append(piece)
            at += length[piece]
        return out

    def word(self, text: str) -> bytes:
        """Packed ids of a stretch of text that no piece reaches out of."""
        if self.characters.issuperset(text):
            return array("I", self.split(text)).tobytes()
        out = array("I")
        for known, run in groupby(text, self.characters.__contains__):
            out.extend(self.split("".join(run)) if known else [self.bytes[b] for b in "".join(run).encode()])
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as native unsigned 32-bit integers, with the begin and end ids around them."""
        if not text:
            parts: Iterable[bytes] = ()
        elif text[0] == " " or "  " in text or SPACE in text:
            spaced = (SPACE + text).replace(" ", SPACE)
            parts = map(self.word, re.findall(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n", spaced))
        else:
            parts = map(self.words.__getitem__, text.replace("\n", " \n").split(" "))
        return b"".join((self.first, *parts, self.last))

    def decode(self, packed: bytes) -> bytes:
        """UTF-8 text of packed ids, without the leading space that encoding adds."""
        ids = np.frombuffer(packed, np.uint32)
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids) or not ends[-1]:
            return b""
        places = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1])
        return self.surfaces[places].tobytes().removeprefix(b" ")


_LOADED: dict[bytes, PieceModel] = {}


def loaded(serialized: bytes) -> PieceModel:
    """The model of this worker process; its remembered words serve all tasks that the worker runs."""
    if serialized not in _LOADED:
        _LOADED.clear()
        _LOADED[serialized] = PieceModel(serialized)
    return _LOADED[serialized]


def read_model(path: str | None = None) -> bytes:
    """Contents of a model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def _convert(frame: DataFrame, column: str, made: T.StructField, model: bytes,
             convert: Callable[[PieceModel, pa.Array], pa.Array]) -> DataFrame:
    """Replace ``column`` by ``made``, the other columns staying as they are."""
    rest = [c for c in frame.columns if c not in (column, made.name)]
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(shared.value)
        for batch in batches:
            last = convert(pieces, batch.column(len(rest)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], last], names=[*rest, made.name])

    return frame.select(*rest, column).mapInArrow(run, T.StructType([*(frame.schema[c] for c in rest), made]))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Replace column ``text`` by ``ids``: piece ids as unsigned 32-bit integers, low byte first.

    Begin and end ids are included; a null text is encoded as an empty one.
    An existing column ``ids`` is replaced.
    """
    bound_batches(docs.sparkSession)
    return _convert(
        docs, "text", T.StructField("ids", T.BinaryType()), model,
        lambda m, texts: pa.array([m.encode(t or "") for t in texts.to_pylist()], pa.binary()),
    )


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace column ``ids`` (as made by ``encode_texts``) by the decoded ``text``."""
    return _convert(
        encoded, "ids", T.StructField("text", T.StringType()), model,
        lambda m, ids: pa.array([m.decode(i or b"") for i in ids.to_pylist()], pa.binary()).cast(pa.string()),
    )


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every text, and describe both results.

    Returns doc_id, n_tokens (begin and end ids counted) and the SHA-256 of
    the packed ids and of the decoded text. Repeated rows give repeated rows.
    """
    encoded = encode_texts(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    return decode_ids(encoded, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the given model."""
    return token_digests(read_texts(spark, base_dir), read_model(model_path))
