"""Score texts with a probabilistic suffix tree over words, beside a plain word frequency model.

The tree predicts each word from the longest listed context of words before it. Contexts
grow one word at a time: a longer context is looked at if it was used often enough to learn from,
and listed if what follows it differs enough from what follows the
context without its first word. Its counts are discounted, and the freed share,
with that of symbols too rare to list, follows the shorter context. Both limits are numbers of uses, not
shares, so whatever a small corpus teaches is also learned within a large one. Words that are not frequent enough
to be symbols of the tree are grouped by their endings, and share their group's
chance by frequency.

Word counts and tree can outgrow any single machine's memory, so they are tables and never sent
out whole. Texts are scored in blocks, and each block gets the entries of just its own words and rows of words.
It asks for them by their sorted codes and gets back only the values, in the same order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from heliogrid.llm.codes import (
    BEGIN_MARK,
    END_MARK,
    ENDINGS,
    code_filter,
    from_bytes,
    marked_texts,
    pack_codes,
    passes,
    to_bytes,
    unpack_codes,
    word_codes,
)
from heliogrid.llm.storage import stored, working_tables
from heliogrid.llm.texts import bound_batches, fold, read_texts, utf8

# Uses from which a word is a symbol, and a row of words a context.
LEAST_USES = 200
LONGEST_CONTEXT = 2
# Uses from which a symbol after a context has a chance of its own there.
LEAST_AFTER = 2
DISCOUNT = 0.75
# Gain in log-likelihood over the shorter context that lists a context.
LEAST_GAIN = 50.0
# Rows of one file that are scored together.
BLOCK_ROWS = 8192
# Text that a task holds at once, unless a single batch is longer.
HELD_BYTES = 40 << 20
# Text whose words are looked up at once, unless a single text is longer.
PIECE_BYTES = 4 << 20
# Counts sent from Python at once.
SENT_ROWS = 1 << 16
# Training tokens for each part of the entries that is looked up at once.
PART_TOKENS = 1 << 19
# What an entry may hold, each with the value that stands for none.
VALUES = {"n": np.int64(0), "after": np.float32(np.nan), "step": np.float32(np.nan)}

BEGIN, END = (word_codes(mark)[0][0] for mark in (BEGIN_MARK, END_MARK))
# Symbols of the groups of rare words.
GROUPS = word_codes(b" ".join(END_MARK + b"%d" % k for k in range(ENDINGS)))[0]


def symbols_of(codes: np.ndarray, endings: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Symbol of each word: its own code if it passes the filter of frequent words, else that of its group."""
    own = passes(frequent, codes) | (codes == BEGIN) | (codes == END)
    return np.where(own, codes, GROUPS[endings])


def rows_of_symbols(symbols: np.ndarray) -> list[np.ndarray]:
    """Codes of the rows of 1, 2, ... symbols that begin at each place, up to a longest context and one more."""
    rows = [symbols]
    for length in range(1, LONGEST_CONTEXT + 1):
        rows.append((rows[-1][:-1] >> np.uint64(2 * length - 1)) ^ rows[-1][1:])
    return rows


def row_code(context: str, shorter: str, length: int) -> Column:
    """The same code from a row without its last and without its first symbol."""
    return F.shiftrightunsigned(context, 2 * length - 1).bitwiseXOR(F.col(shorter))


def blocks_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes], list[bytes]]]:
    """Training texts and others of each block (columns block, training, text); a block may come in several parts."""
    held, size = defaultdict(lambda: ([], [])), 0
    for batch in batches:
        texts = utf8(batch.column(2))
        for block, training, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
            if block not in held and size > HELD_BYTES // 4:
                yield from ((b, *t) for b, t in held.items())
                held.clear()
                size = 0
            held[block][not training].append(text)
            size += len(text)
        if size > HELD_BYTES:
            yield from ((b, *t) for b, t in held.items())
            held.clear()
            size = 0
    yield from ((b, *t) for b, t in held.items())


def signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))


def counted(**columns: np.ndarray) -> pa.Table:
    """Distinct rows with their number ``n``."""
    rows = pa.table({name: signed(c) if c.dtype == np.uint64 else pa.array(c) for name, c in columns.items()})
    return rows.group_by([*columns], use_threads=False).aggregate([([], "count_all")]).rename_columns([*columns, "n"])


def block_words(docs: DataFrame) -> DataFrame:
    """Words of each block with their number of uses in training texts (0 in a row for the others)."""
    names = ["word", "ending", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, *texts in blocks_of_texts(batches):
            for part, training in zip(texts, (1, 0), strict=True):
                found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint8))]
                for codes, endings in words_of_texts(part):
                    words = (codes != BEGIN) & (codes != END)
                    found.append((codes[words], endings[words]))
                codes, endings = map(np.concatenate, zip(*found, strict=True))
                found = counted(word=codes, ending=endings)
                columns = [found["word"], found["ending"].cast(pa.int32()), pa.array(found["n"].to_numpy() * training)]
                yield from pa.table(columns, names).to_batches(SENT_ROWS)

    return docs.select("block", "training", "text").mapInArrow(count, "word long, ending int, n long")


def count_after(texts: DataFrame, frequent: np.ndarray, length: int, candidates: np.ndarray | None) -> DataFrame:
    """How often each symbol follows each context of ``length`` symbols that passes the filter (all, if None).

    Returns the context, the row of symbols without its first one, and the count, if it is not too low to be listed.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequent, candidates))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, candidates = shared.value
        for _, part, _ in blocks_of_texts(batches):
            for words in words_of_texts(part):
                symbols = symbols_of(*words, frequent)
                rows = rows_of_symbols(symbols)[length - 1]
                chosen = symbols[length:] != BEGIN
                if candidates is not None:
                    chosen &= passes(candidates, rows[:-1])
                yield from counted(context=rows[:-1][chosen], shorter=rows[1:][chosen]).to_batches(SENT_ROWS)

    marked = texts.select(F.lit(0).cast("long").alias("block"), F.lit(True).alias("training"), "text")
    found = marked.mapInArrow(count, "context long, shorter long, n long")
    return found.groupBy("context", "shorter").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_AFTER)


def grow_tree(texts: DataFrame, frequent: np.ndarray, alone: DataFrame,
              store: Callable[[DataFrame], DataFrame] = stored) -> DataFrame:
    """List contexts of growing length, from counts over all the given texts.

    ``alone`` has each symbol's code, uses n and chance without a context. Returns, by the code of a row of symbols,
    ``after``: the chance (log10) of its last symbol after the others, if they are a listed context that lists it, and
    ``step``: if the row is a listed context, the factor (log10) of the shorter one's chance for symbols that it does not list.
    A row of symbols with both has them in two rows.
    """
    level, candidates, entries = alone, None, []
    for length in range(1, LONGEST_CONTEXT + 1):
        contexts = level.where(F.col("n") >= LEAST_USES).select(F.col("code").alias("context"), F.col("n").alias("total"))
        if length > 1:
            candidates = code_filter(contexts)
        less = level.select(F.col("code").alias("shorter"), F.col("chance").alias("less"))
        found = store(count_after(texts, frequent, length, candidates).join(less, "shorter").join(contexts, "context"))
        sums = found.groupBy("context", "total").agg(
            F.sum("n").alias("seen"), F.count("*").alias("kinds"), F.sum("less").alias("covered"),
            F.sum(F.col("n") * F.log(F.col("n") / F.col("less"))).alias("gained"))
        rest = F.col("total") - F.col("seen")
        gain = F.col("gained") - F.col("total") * F.log("total") + F.when(
            rest > 0, rest * F.log(rest / F.greatest(1 - F.col("covered"), F.lit(1e-9)))).otherwise(0)
        listed = store(sums.where(gain >= LEAST_GAIN).select("context", ((rest + DISCOUNT * F.col("kinds")) / F.col("total")).alias("freed")))
        own = (F.col("n") - DISCOUNT) / F.col("total") + F.col("freed") * F.col("less")
        level = found.join(listed, "context", "left").select(
            row_code("context", "shorter", length).alias("code"), "n", F.coalesce(own, "less").alias("chance"),
            F.col("freed").isNotNull().alias("listed"))
        if length < LONGEST_CONTEXT:
            level = store(level)
        entries += [level.where("listed").select("code", F.log10("chance").alias("after"), F.lit(None).cast("double").alias("step")),
                    listed.select(F.col("context").alias("code"), F.lit(None).cast("double").alias("after"), F.log10("freed").alias("step"))]
    tree = entries[0]
    for more in entries[1:]:
        tree = tree.unionByName(more)
    return tree.select("code", F.col("after").cast("float"), F.col("step").cast("float"))


def words_of_texts(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and endings of the words of a few texts at a time."""
    # no listed context holds an end, so ends before the first text make its contexts as long as the others
    before = (END_MARK + b" ") * (LONGEST_CONTEXT - 1)
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > PIECE_BYTES:
            yield word_codes(before + marked_texts(held))
            held, size = [], 0
    if held:
        yield word_codes(before + marked_texts(held))


def sought_codes(words: Iterable[tuple[np.ndarray, np.ndarray]], frequent: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Sorted codes of the words and of the rows of symbols within a text that pass the filter of entries.

    They don't depend on the order of the texts, nor on which texts are read together.
    """
    found = [GROUPS[passes(known, GROUPS)]]  # every symbol is a word or a group
    for codes, endings in words:
        symbols = symbols_of(codes, endings, frequent)
        piece, within = [codes[passes(known, codes)]], np.ones(len(symbols), bool)
        for length, rows in enumerate(rows_of_symbols(symbols)[1:], 1):
            within = within[:-1] & (symbols[length:] != BEGIN)
            piece.append(rows[within & passes(known, rows)])
        found.append(distinct(np.concatenate(piece)))
    return distinct(np.concatenate(found))


def ask(docs: DataFrame, shared: Broadcast, parts: int) -> DataFrame:
    """The codes that each block seeks in each part of the entries; a block that is read in pieces asks for each."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known = shared.value
        for block, *texts in blocks_of_texts(batches):
            sought = sought_codes(words_of_texts(texts[0] + texts[1]), frequent, known)
            part, first = np.unique((sought >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), return_index=True)
            packed = [pack_codes(c) for c in np.split(sought, first[1:])] if len(part) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int64)), pa.repeat(block, len(part)), pa.array(packed, pa.binary())], ["part", "block", "codes"])

    return docs.select("block", "training", "text").mapInArrow(find, "part long, block long, codes binary")


def answer(asked: pa.Table, entries: pa.Table) -> pa.Table:
    """The values of one part of the entries for each block that asks, in the order of all codes that it seeks there."""
    values = {name: Entries(entries["code"], entries[name]) for name in VALUES}
    blocks, rows = defaultdict(list), []
    for block, codes in zip(asked["block"].to_pylist(), asked["codes"].to_pylist(), strict=True):
        blocks[block].append(unpack_codes(codes))
    for block, pieces in blocks.items():
        codes = distinct(np.concatenate(pieces))
        row = {"block": block, "part": asked["part"][0].as_py()}
        for name, none in VALUES.items():
            column = np.full(len(codes), none)
            found, there = values[name].find(codes)
            column[found] = there
            row[name] = to_bytes(column)
        rows.append(row)
    names = {"block": pa.int64(), "part": pa.int64()} | dict.fromkeys(VALUES, pa.binary())
    return pa.Table.from_pylist(rows, pa.schema(names))


def answers_for_blocks(docs: DataFrame, shared: Broadcast, entries: DataFrame, parts: int) -> DataFrame:
    """Values of the entries for the words and rows of symbols in each block, by part."""
    part = F.shiftrightunsigned(F.shiftrightunsigned("code", 32) * parts, 32)
    return ask(docs, shared, parts).groupBy("part").cogroup(entries.withColumn("part", part).groupBy("part")).applyInArrow(
        answer, "block long, part long, n binary, after binary, step binary")


def distinct(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return codes[np.diff(codes, prepend=~codes[:1]) != 0]


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in sorted keys, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Entries:
    """Values by code."""

    def __init__(self, codes: pa.Array | pa.ChunkedArray, values: pa.Array | pa.ChunkedArray) -> None:
        there = values.is_valid()
        codes, values = codes.filter(there).to_numpy().view(np.uint64), values.filter(there).to_numpy()
        order = np.argsort(codes)
        self.codes, self.values = codes[order], values[order]

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which codes have a value, and those values."""
        at, found = look_up(self.codes, codes)
        return found, self.values[at[found]]


def answered(sought: np.ndarray, answers: pa.Table) -> list[Entries]:
    """Entries of the sought codes for each kind of value, from the answers of all parts."""
    answers, kinds = answers.sort_by("part"), []
    for name, none in VALUES.items():
        values = np.concatenate([np.zeros(0, none.dtype), *(from_bytes(v, none.dtype) for v in answers[name].to_pylist())])
        there = values != none if none == none else ~np.isnan(values)
        kinds.append(Entries(signed(sought), pa.array(values, mask=~there)))
    return kinds


def count_words(words: list[tuple[np.ndarray, np.ndarray]], training: np.ndarray, uses: Entries) -> list[np.ndarray]:
    """Uses of each word in training texts: the known ones, or those in these texts for words that stand nowhere else."""
    counts, alone, texts = [], [np.zeros(0, np.uint64)], 0
    for codes, _ in words:
        n = np.zeros(len(codes), np.int64)
        found, values = uses.find(codes)
        n[found] = values
        text = texts - 1 + np.cumsum(codes == BEGIN)
        alone.append(codes[~found & training[text]])
        texts = text[-1] + 1
        counts.append(n)
    kinds, times = np.unique(np.concatenate(alone), return_counts=True)
    for (codes, _), n in zip(words, counts, strict=True):
        missing = np.flatnonzero(n == 0)
        at, found = look_up(kinds, codes[missing])
        n[missing[found]] = times[at[found]]
    return counts


def chances(symbols: np.ndarray, at: np.ndarray, alone: np.ndarray, after: Entries, step: Entries) -> np.ndarray:
    """Chance (log10) of the symbols at some places after the longest listed context before each; ``alone`` is without one."""
    rows, total = rows_of_symbols(symbols), np.zeros(len(at))
    left = np.arange(len(at))
    for length in range(LONGEST_CONTEXT, 0, -1):
        found, values = after.find(rows[length][at[left] - length])
        total[left[found]] += values
        left = left[~found]
        found, values = step.find(rows[length - 1][at[left] - length])
        total[left[found]] += values
    total[left] += alone[left]
    return total


def score_documents(docs: DataFrame, block: Column | None = None) -> DataFrame:
    """Log10 probability of every text under both models, learned from rows with ``training`` true.

    ``docs`` has doc_id, text and training. ``block`` groups rows that are read together and must not
    change between reads; by default it is a hash of the id. Tokens are a text's words, with A-Z in lower
    case, and one end. A null text has no words. A word that no training text has counts
    as one more use of its group. Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    if block is None:
        block = F.pmod(F.xxhash64("doc_id"), F.lit(docs.count() // BLOCK_ROWS + 1))
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"), block.alias("block"))
    with working_tables(spark) as store:
        words = store(block_words(docs).groupBy("word", "ending").agg(F.sum("n").alias("n"), F.count("*").alias("places")).where("n > 0"))
        ends = docs.where("training").count()
        size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
        n_tokens, n_distinct = size["n"] + ends, size["distinct"] + (ends > 0)
        base = n_tokens + n_distinct + 1

        frequent = code_filter(words.where(F.col("n") >= LEAST_USES).select("word"))
        marks = spark.createDataFrame([(int(c.view(np.int64)), ends, (ends + 1) / base) for c in (BEGIN, END)], "code long, n long, chance double")
        alone = store(symbol_sums(words, frequent).select("code", "n", ((F.col("n") + F.col("kinds")) / base).alias("chance")).unionByName(marks))
        groups = {r["code"]: r["chance"] for r in alone.where(F.col("code").isin(GROUPS.view(np.int64).tolist())).collect()}
        group_logs = np.log10([groups.get(code, 1 / base) for code in GROUPS.view(np.int64).tolist()])
        tree = grow_tree(docs.where("training"), frequent, alone, store)

        # a task itself counts words that stand in its block only
        spread = words.where("places > 1").select(F.col("word").alias("code"), "n")
        entries = store(tree.unionByName(spread, allowMissingColumns=True))
        shared = spark.sparkContext.broadcast((frequent, code_filter(entries.select("code"))))
        answers = stored(answers_for_blocks(docs, shared, entries, n_tokens // PART_TOKENS + 1))
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    outputs = "n_tokens long, n_known long, base_score double, score double"
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(outputs).fields])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        frequent, known = shared.value
        words = list(words_of_texts(text for some in texts["text"].chunks for text in utf8(some)))
        uses, after, step = answered(sought_codes(words, frequent, known), answers)
        counts = count_words(words, texts["training"].to_numpy(), uses)
        sums = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
        for (codes, endings), n in zip(words, counts, strict=True):
            n[codes == END] = ends
            at = np.flatnonzero(codes != BEGIN)[LONGEST_CONTEXT - 1 :]
            plain, symbols = np.log10((n + 1) / base), symbols_of(codes, endings, frequent)
            alone = np.where(symbols == codes, plain, group_logs[endings])
            # the tree changes the chance of a word's symbol, not the word's share in it
            gained = chances(symbols, at, alone[at], after, step) - alone[at]
            last = np.flatnonzero(codes[at] == END)
            first = np.concatenate([[0], last[:-1] + 1])
            values = ((n[at] > 0).astype(np.int64), plain[at], plain[at] + gained)
            sums.append((last - first + 1, *(np.add.reduceat(v, first) for v in values)))
        columns = [pa.array(np.concatenate(c)) for c in zip(*sums, strict=True)]
        return pa.table([texts["doc_id"].cast(id_type), *columns], names=schema.names)

    scored = docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def symbol_sums(words: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Uses n and number of kinds of the words of each symbol."""
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, endings, n = (c.to_numpy() for c in batch.columns)
            yield pa.RecordBatch.from_arrays([signed(symbols_of(codes.view(np.uint64), endings, shared.value)), pa.array(n)], ["code", "n"])

    return words.select("word", "ending", "n").mapInArrow(add, "code long, n long").groupBy("code").agg(
        F.sum("n").alias("n"), F.count("*").alias("kinds"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a fixed seventh of the documents is never learned from."""
    docs = read_texts(spark, base_dir)
    held_out = fold("doc_id", 7, 2)
    # rows of a file stay together, whichever way Spark splits the file
    block = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS))
    marked = docs.select("doc_id", "text", (~held_out).alias("training"), block.alias("file_block"))
    return score_documents(marked, F.col("file_block")).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
