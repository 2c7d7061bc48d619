"""Link near-duplicate texts by fingerprints that differ in few bits.

The 64 bits are cut into parts, each with a largest number of differing bits, such
that two fingerprints within the total distance must agree that well in at least one part.
Bits that vary together are put into the same part, and the distances are shared out to give the
fewest expected candidates, which a sample of fingerprints estimates. Candidates are then found
by equal parts and checked on all bits. The sample only steers the amount of work: any
sharing-out finds every link.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.llm.texts import bound_batches, read_texts, score_texts, utf8
from heliogrid.operators.components import link_components
from heliogrid.operators.sizing import cut_lineage

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
BITS = 64
# Fingerprints that the cut into parts is chosen on.
SAMPLE_ROWS = 3000
# From this many members on, fingerprints that agree in a part are compared through their neighbours instead of in pairs.
CROWD = 200

Parts = list[tuple[list[int], int]]  # the bits of each part and the number of them that may differ


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Bitwise majority of the XXH64 hashes of a text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    # shingles are slices of the words joined by single spaces
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(begins[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = hashes[begin : begin + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_texts(docs: DataFrame, shingle: int = SHINGLE_WORDS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Signed 64-bit fingerprint of every text; a null text counts as an empty one."""
    bound_batches(docs.sparkSession)

    def start() -> Callable[[pa.Array], list]:
        return lambda column: [[fingerprint(t, shingle) for t in utf8(column)]]

    return score_texts(docs, "fingerprint long", start, keep)


def choose_parts(sample: np.ndarray, total_rows: int, distance: int = MAX_BITS) -> Parts:
    """Cut the bits into parts and share out the distance so that few candidates are expected.

    By the pigeonhole principle any cut into m parts finds all pairs if the parts' distances add up
    to ``distance - m + 1``; a part with -1 is not looked at.
    """
    bits = (sample.view(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    spread = bits.astype(float) - bits.mean(axis=0) if len(sample) else np.zeros((0, BITS))
    scale = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread / scale / scale[:, None])
    differing = bits[:, None, :] != bits[None, : min(len(sample), 500), :]
    pairs = total_rows**2 / 2
    best: tuple[float, Parts] = (float("inf"), [])
    for m in range(1, distance + 3):
        free, groups = set(range(BITS)), []
        for k in range(m):
            group = [min(free)]
            free.discard(group[0])
            while len(group) < BITS // m + (k < BITS % m):
                nearest = max(sorted(free), key=lambda b: alike[b, group].sum())
                group.append(nearest)
                free.discard(nearest)
            groups.append(sorted(group))
        # expected cost of each part for each distance: probes, and candidates as seen in the sample or by chance
        costs = []
        for group in groups:
            apart = differing[:, :, group].sum(axis=2)
            row = [0.0]
            for e in range(min(distance, 2) + 1):
                probes = sum(comb(len(group), j) for j in range(e + 1))
                seen = max(0, int((apart <= e).sum()) - apart.shape[1]) / max(1, apart.size)
                row.append(total_rows * probes + pairs * max(seen, probes / 2.0 ** len(group)))
            costs.append(row)
        # cheapest[s]: least cost of the parts so far when their distances add up to s
        cheapest: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for row in costs:
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for s, (cost, chosen) in cheapest.items():
                for e, more in enumerate(row, -1):
                    if s + e not in step or cost + more < step[s + e][0]:
                        step[s + e] = (cost + more, (*chosen, e))
            cheapest = step
        if distance - m + 1 in cheapest and cheapest[distance - m + 1][0] < best[0]:
            cost, chosen = cheapest[distance - m + 1]
            best = (cost, [(g, e) for g, e in zip(groups, chosen, strict=True) if e >= 0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def part_keys(fp: Column, parts: Parts) -> Column:
    """Array of (part, value, own): each part's bits, and the same with up to the allowed number of bits changed."""
    keys = []
    for number, (bits, distance) in enumerate(parts):
        mask = sum(1 << b for b in bits)
        for e in range(distance + 1):
            for changed in combinations(bits, e):
                value = fp.bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(_signed(sum(1 << b for b in changed))))
                keys.append(F.struct(F.lit(number).alias("part"), value.alias("value"), F.lit(e == 0).alias("own")))
    return F.array(*keys)


def link_fingerprints(fingerprints: DataFrame, distance: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` (at most 2) of each other.

    ``fingerprints`` has distinct values in column fp. Where many fingerprints agree in a part,
    comparing all pairs would take time with the square of their number. Two of them within two bits
    share a value that is at most one bit from each, so these are linked through such values.
    """
    if not 1 <= distance <= 2:
        raise ValueError("the distance must be 1 or 2 bits")
    total = fingerprints.count()
    if not total:
        return fingerprints.sparkSession.createDataFrame([], "a long, b long")
    sample = fingerprints.orderBy(F.xxhash64("fp")).limit(SAMPLE_ROWS).toPandas()["fp"].to_numpy(np.int64)
    parts = choose_parts(sample, total, distance)
    keys = fingerprints.select("fp", F.explode(part_keys(F.col("fp"), parts)).alias("key")).select("fp", "key.*")
    crowded = cut_lineage(keys.groupBy("part", "value").count().where(F.col("count") > crowd).select("part", "value"))
    sparse = keys.join(crowded, ["part", "value"], "left_anti")
    own = sparse.where("own").select("part", "value", F.col("fp").alias("a"))
    probes = sparse.select("part", "value", F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = own.join(probes, ["part", "value"]).where((F.col("a") != F.col("b")) & near).select("a", "b")

    members = keys.join(crowded, ["part", "value"], "left_semi").select("fp").distinct()
    flips = [F.col("fp")] + [F.col("fp").bitwiseXOR(F.lit(_signed(1 << b))) for b in range(BITS)]
    around = members.select("fp", F.explode(F.array(*flips)).alias("middle"))
    if distance == 1:  # the value in the middle must then be one of both
        around = around.join(members.select(F.col("fp").alias("middle")), "middle", "left_semi")
    # at most 65 fingerprints lie around a value
    met = around.groupBy("middle").agg(F.min("fp").alias("a"), F.collect_set("fp").alias("all")).where(F.size("all") > 1)
    return pairs.unionByName(met.select("a", F.explode("all").alias("b")).where("a != b")).distinct()


def group_copies(printed: DataFrame, distance: int = MAX_BITS) -> DataFrame:
    """Smallest id among all documents linked to each fingerprint, directly or through others.

    ``printed`` has doc_id and fingerprint. Returns (fingerprint, component_id), one row per fingerprint.
    """
    kinds = cut_lineage(printed.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("least_id")))
    found = link_components(link_fingerprints(kinds.select("fp"), distance))
    linked = kinds.join(found.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component"))
    least = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return linked.join(least, "component").select(F.col("fp").alias("fingerprint"), "component_id")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_BITS) -> DataFrame:
    """Fingerprint (as hex digits) and group of every document.

    A group is named by its smallest doc_id; a document without near copies is its own group. Null
    and empty texts have fingerprint zero and are grouped like others. Columns besides doc_id and text are ignored.
    """
    printed = cut_lineage(fingerprint_texts(docs, shingle))
    return printed.join(group_copies(printed, distance), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_copy(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_BITS) -> DataFrame:
    """The documents without near copies, and the one with the smallest doc_id of each group of copies.

    All columns are kept. Rows with the same doc_id stay or go together, and rows without one stay.
    """
    copies = near_duplicates(docs, shingle, distance).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_texts(spark, base_dir))
