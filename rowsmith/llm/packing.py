"""Pack tokenised documents into training sequences of a fixed size.

The number of sequences depends on the lengths alone, and there are no more
different lengths than a sequence has tokens. So the plan is made from a histogram
of that size, however many documents there are:

1. Large lengths are cut into groups of equal cardinality and rounded up to the
   largest length of their group (linear grouping).
2. For these few sizes, a linear programme over configurations (what one sequence
   may hold) gives how often to use each; new configurations come from a knapsack
   over the programme's prices.
3. The actual lengths take the places of the rounded ones, except the smallest of each configuration: rounding
   left more room there than it would fill.
4. All that is left, small lengths above all, goes where it fits best.

The plan says, for each run of equally long pieces, which sequences take them and at
which offset. Pieces are numbered per length in salted parts, so that a length which
most documents have is no single task, and look their place up by that number.

Null texts count as empty and are one end token. Repeated rows are documents of
their own. Only a document longer than a sequence is cut; its first piece takes the
remainder.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.session import checkpoint, ship_library
from rowsmith.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Lengths over this share of a sequence are large; so many groups are made of them.
LARGE, GROUPS = 1 / 4, 64
#: The linear programme is solved to within this share of its optimum.
TOLERANCE = 1e-3
#: Parts in which the pieces of one length are numbered.
PARTS = 256
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Run(NamedTuple):
    """``sequences`` sequences from ``sequence`` on each take ``copies`` pieces of ``length``, one after the other from ``offset``."""

    length: int
    sequence: int
    sequences: int
    copies: int
    offset: int


@functools.lru_cache(maxsize=2)
def encoder(path: str):
    """The byte-level tokenizer of a rank file; one for each Python worker. Tokens that the vocabulary adds to the ranks,
    such as ``<|endoftext|>``, are named in a JSON file beside it."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)


def tokenise(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row for each piece: id, piece, start, length, ids_crc32 and, if asked for, the token ids."""
    ship_library(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_to_numpy
        for batch in batches:
            rows, columns = [], [[] for _ in range(4 + with_ids)]
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), END_TOKEN).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    own = ids[start:end]
                    for column, value in zip(columns, (piece, start, end - start, zlib.crc32(own.tobytes()), own), strict=False):
                        column.append(value)
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *arrays], [f.strip().split(" ")[0].strip("`") for f in schema.split(",")])

    return docs.select(id_col, text_col).mapInArrow(pieces, schema)


def configurations(sizes: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which configuration (a number of pieces for each of ``sizes``), rounded down."""
    n = len(sizes)
    basis = np.diag((size // sizes).astype(float))
    use = counts / np.diag(basis)
    for _ in range(20 * n):
        prices = np.linalg.solve(basis.T, np.ones(n))
        best, last = np.zeros(size + 1), np.full(size + 1, -1)
        for room in range(int(sizes.min()), size + 1):
            fits = sizes <= room
            worth = np.where(fits, best[room - np.where(fits, sizes, 0)] + prices, -1.0)
            at = int(worth.argmax())
            best[room], last[room] = (worth[at], at) if worth[at] > best[room - 1] + 1e-12 else (best[room - 1], -1)
        if best[size] <= 1 + TOLERANCE:
            break
        new, room = np.zeros(n), size
        while room >= sizes.min():
            if last[room] < 0:
                room -= 1
            else:
                new[last[room]] += 1
                room -= int(sizes[last[room]])
        change = np.linalg.solve(basis, new)
        ratio = np.where(change > 1e-9, use / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        use = np.maximum(use - ratio[out] * change, 0)
        use[out] = ratio[out]
        basis[:, out] = new
    return [(basis[:, i].round().astype(int), int(use[i] + 1e-6)) for i in range(n) if use[i] + 1e-6 >= 1]


def plan(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Run]:
    """Runs that place all pieces; ``histogram``: how many pieces of which length (1 to ``size``)."""
    left = {length: count for length, count in sorted(histogram.items(), reverse=True) if count}
    runs, free, opened = [], [], 0  # free: (room, first sequence, sequences)
    if size in left:
        runs.append(Run(size, 0, left[size], 1, 0))
        opened = left.pop(size)
    large = [length for length in left if length > LARGE * size]
    if large:
        # Group of a length: by the middle of its pieces among all large ones, longest first.
        counts = np.array([left[length] for length in large])
        group = ((np.cumsum(counts) - counts / 2) * GROUPS // counts.sum()).astype(int)
        members = [[length for length, g in zip(large, group, strict=True) if g == k] for k in np.unique(group)]
        totals = np.array([sum(left[length] for length in m) for m in members])
        for configuration, times in configurations(np.array([m[0] for m in members]), totals, size):
            open_now = [(0, opened, times)]  # (used, first sequence, sequences)
            opened += times
            for k in np.repeat(np.arange(len(members)), configuration).tolist()[:-1]:
                open_now = _substitute(open_now, members[k], left, runs)
            free += [(size - used, first, n) for used, first, n in open_now]
    free.sort()
    for length, count in left.items():
        while count:
            at = bisect_left(free, (length, -1, -1))
            room, first, n = free.pop(at) if at < len(free) else (size, opened, -(-count // (size // length)))
            opened = max(opened, first + n)
            copies = min(room // length, count)
            filled = min(n, count // copies)
            runs.append(Run(length, first, filled, copies, size - room))
            count -= filled * copies
            insort(free, (room - copies * length, first, filled))
            if n > filled:
                insort(free, (room, first + filled, n - filled))
    return runs


def _substitute(open_now: list[tuple[int, int, int]], lengths: list[int], left: dict[int, int], runs: list[Run]) -> list[tuple[int, int, int]]:
    """One actual piece of a group for each of the sequences in ``open_now``, as long as there are any."""
    after = []
    for used, first, n in open_now:
        for length in lengths:
            take = min(n, left[length])
            if take:
                runs.append(Run(length, first, take, 1, used))
                after.append((used + length, first, take))
                left[length] -= take
                first, n = first + take, n - take
        if n:
            after.append((used, first, n))
    return after


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a column ``length`` from 1 to ``size``) with sequence_id and offset. It is read more than once,
    so it should be a stored table or a checkpoint."""
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    placed, before = [], dict.fromkeys(histogram, 0)
    for run in plan(histogram, size):
        placed.append((run.length, before[run.length], *run[1:]))
        before[run.length] += run.sequences * run.copies
    runs = spark.createDataFrame(placed, "run_length bigint, first_number bigint, first_sequence bigint, sequences bigint, copies bigint, first_offset bigint")
    others = [c for c in pieces.columns if c != "ids"]
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64(*others), F.lit(PARTS)))
    sizes = parted.groupBy("length", "_part").count()
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*others)) - 1
    numbered = parted.withColumn("_number", number).join(sizes, ["length", "_part"]).withColumn("_number", F.col("_number") + F.col("_before"))
    # The runs are bounded by the number of lengths and configurations, not by the data.
    at = F.col("_number") - F.col("first_number")
    found = numbered.join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & (at >= 0) & (at < F.col("sequences") * F.col("copies")))
    offset = F.col("first_offset") + F.floor(at / F.col("sequences")) * F.col("length")
    return found.select(*pieces.columns, (F.col("first_sequence") + at % F.col("sequences")).alias("sequence_id"), offset.cast("bigint").alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves, from packed pieces that carry their ids: sequence_id, ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack; ``tokenizer``: a rank file, by default the 50k byte vocabulary in the folder TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(checkpoint(tokenise(docs, path, size=size, with_ids=with_ids)), size)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document in table ``documents`` goes."""
    return pack_documents(read_table(spark, base, "documents"))
