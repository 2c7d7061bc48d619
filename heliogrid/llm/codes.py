"""Words of many texts at once as 64-bit codes in numpy arrays, and filters of such codes.

Even among 50 million different words, two share a code with a chance of less than 1 in 1,000.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN_MARK, END_MARK = b"\xfe", b"\xff"  # no UTF-8 text holds these bytes
SPACE = 32
PREPARED = bytes.maketrans(b"\t\n\v\f\r" + bytes(range(65, 91)), b" " * 5 + bytes(range(97, 123)))
# Bytes handled at once, so that long texts need little more memory than short ones.
WINDOW = 1 << 18
# Groups of words by their last two bytes.
ENDINGS = 64
ENDING_OF = np.array([crc32(bytes([a, b]) if a else bytes([b])) % ENDINGS for a in range(256) for b in range(256)], np.uint8)
# Filters have this many bits (8 MB) for any corpus.
FILTER_BITS = 26

FACTOR = np.uint64(0x9E3779B97F4A7C15)
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def marked_texts(texts: list[bytes]) -> bytes:
    """Texts in one sequence with A-Z in lower case, each between a word for its beginning and one for its end."""
    between = b" " + END_MARK + b" " + BEGIN_MARK + b" "
    return b"".join([BEGIN_MARK, b" ", between.join(texts).translate(PREPARED), b" ", END_MARK]) if texts else b""


def word_codes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Code and ending group of each word between spaces."""
    found, begin = [(np.zeros(0, np.uint64), np.zeros(0, np.uint8))], 0
    while begin < len(data):
        end = len(data)
        if end - begin > WINDOW:
            end = data.rfind(b" ", begin, begin + WINDOW) + 1 or data.find(b" ", begin + WINDOW) + 1 or end
        found.append(codes_within(data[begin:end]))
        begin = end
    codes, endings = zip(*found, strict=True)
    return np.concatenate(codes), np.concatenate(endings)


def codes_within(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    padded = b" " + data + b" " * 8
    symbols = np.frombuffer(padded, np.uint8)
    spaces = np.flatnonzero(symbols[: len(data) + 2] == SPACE)
    lengths = np.diff(spaces) - 1
    starts, lengths = spaces[:-1][lengths > 0] + 1, lengths[lengths > 0]
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    codes = lengths.astype(np.uint64) * FACTOR
    rest, at, left = slice(None), starts, lengths
    while len(at):
        mixed = (codes[rest] ^ (eights[at] & FIRST_BYTES[np.minimum(left, 8)])) * FACTOR
        codes[rest] = mixed ^ (mixed >> np.uint64(32))
        rest = np.flatnonzero(lengths > 8) if isinstance(rest, slice) else rest[left > 8]
        at, left = at[left > 8] + 8, left[left > 8] - 8
    before = np.where(lengths > 1, symbols[starts + lengths - 2], 0).astype(np.int64)
    return codes, ENDING_OF[before * 256 + symbols[starts + lengths - 1]]


def to_bytes(values: np.ndarray) -> bytes:
    """The first byte of every number, then the second ones, and so on: bytes that are alike compress well side by side."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_bytes(data: bytes, dtype: type) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T
    return np.ascontiguousarray(rows).view(dtype).ravel()


def pack_codes(codes: np.ndarray) -> bytes:
    """Sorted codes as their differences, which are much smaller."""
    return to_bytes(np.diff(codes, prepend=np.uint64(0)))


def unpack_codes(data: bytes) -> np.ndarray:
    return np.cumsum(from_bytes(data, np.uint64), dtype=np.uint64)


def code_filter(codes: DataFrame) -> np.ndarray:
    """Bits of the codes in the first column."""
    slot = F.col(codes.columns[0]).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    places = codes.select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    found = places.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def passes(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code may be in a filter: always if it is, seldom if not."""
    at = codes & np.uint64((1 << FILTER_BITS) - 1)
    return (known[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
