"""Near-duplicate documents by SimHash: pigeonhole blocks find every pair of close fingerprints.

A fingerprint has 64 bits, one for each bit position of its shingles' hashes. Two
fingerprints are linked if at most three bits differ. Cut into six blocks, such a
pair agrees in at least three of them, so it shares one of the 20 keys made of
three blocks. All distinct fingerprints meet in groups by those keys, where the
Hamming distance decides. A group of copies is one fingerprint, however many
documents it has, and a group of near copies yields one link for each member, not
one for each pair.

Null and empty texts have fingerprint zero and are linked like any other. Rows that
repeat are copies. A document without an id gets the component of its fingerprint;
a component without any id is null.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators.components import components
from rowsmith.session import checkpoint, ship_library
from rowsmith.sources.tables import read_table

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
_COUNT_AT_ONCE = 1 << 16
#: Larger groups get further keys from the bits that theirs leaves open.
LARGEST_GROUP = 4096


def _block_masks(positions: list[int], blocks: int, same: int) -> list[int]:
    """Masks of all choices of ``same`` blocks out of ``blocks`` runs of the given bit positions."""
    runs = [sum(1 << int(p) for p in run) for run in np.array_split(positions, blocks)]
    return [sum(chosen) for chosen in combinations(runs, same)]


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = list(zip(starts[: len(starts) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(spans), _COUNT_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[i : i + _COUNT_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a BIGINT with the same 64 bits."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return of(text)


def close_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect distinct fingerprints just as all pairs within ``max_bits`` would: one less than members
    for each connected set."""
    links, left, found = [], prints[1:], [prints[0]]
    while len(left):
        if not found:
            found, left = [left[0]], left[1:]
            continue
        one = found.pop()
        near = np.bitwise_count(left ^ one) <= max_bits
        if near.any():
            links += [(int(one), int(x)) for x in left[near]]
            found += list(left[near])
            left = left[~near]
    return links


def further_keys(fixed: int, max_bits: int) -> list[int]:
    """Masks with more bits than ``fixed``: those, and each choice of three out of ``max_bits`` + 3 runs of the other ones.
    Fingerprints that agree in ``fixed`` and differ in at most ``max_bits`` bits agree in one of them."""
    left = [i for i in range(64) if not fixed >> i & 1]
    return [fixed | more for more in _block_masks(left, max_bits + 3, 3)]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, largest: int = LARGEST_GROUP) -> DataFrame:
    """Links (a, b) between the distinct values of column ``fingerprint``, enough to connect all close ones.

    Groups are counted before they are gathered. One with more than ``largest`` members is dealt out again by further
    keys, until so few bits are open that it can't be larger."""

    @F.arrow_udf("array<bigint>")
    def masks(fixed: pa.Array) -> pa.Array:
        known = {f: (np.array(further_keys(f & (2**64 - 1), max_bits), np.uint64).view(np.int64)) for f in set(fixed.to_pylist())}
        return pa.array([known[f] for f in fixed.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(groups: pa.Array) -> pa.Array:
        found = []
        for group in groups:
            pairs = np.array(close_links(group.values.to_numpy(zero_copy_only=False).view(np.uint64), max_bits), np.uint64).reshape(-1, 2).view(np.int64)
            found.append([{"a": int(a), "b": int(b)} for a, b in pairs])
        return pa.array(found, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))

    first = np.array(further_keys(0, max_bits), np.uint64).view(np.int64).tolist()
    rows = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*map(F.lit, first))).alias("mask"))
    found, open_bits = [], 64
    while True:
        keys = ["mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")]
        open_bits -= 3 * (open_bits // (max_bits + 3))
        if 2**open_bits <= largest or open_bits < max_bits + 3:
            hot = None
        else:
            sizes = rows.groupBy(*keys).agg(F.count("*").alias("members"))
            hot = checkpoint(sizes.where(F.col("members") > largest).select("mask", "key"))
            hot = None if hot.isEmpty() else hot
        rows = rows.select("fingerprint", *keys)
        small = rows if hot is None else rows.join(hot, ["mask", "key"], "left_anti")
        groups = small.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("group")).where(F.size("group") > 1)
        found.append(groups.select(F.explode(links("group")).alias("link")).select("link.*"))
        if hot is None:
            return reduce(DataFrame.unionByName, found).distinct()
        # A fingerprint may come again with the same mask by way of several groups.
        again = rows.join(hot, ["mask", "key"]).select("fingerprint", F.explode(masks("mask")).alias("mask"))
        rows = checkpoint(again.distinct())


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, fingerprint, component_id) for every document; component_id is the smallest id that it is linked to,
    directly or over others, itself included."""
    ship_library(docs.sparkSession)
    prints = checkpoint(docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")))
    return _with_components(prints, id_col, max_bits)


def _with_components(prints: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    found = components(link_fingerprints(prints, max_bits))
    smallest = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    named = smallest.join(found, smallest.fingerprint == found.node, "left")
    named = named.select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "least")
    component_ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = checkpoint(named.join(component_ids, "component").select("fingerprint", "component_id"))
    return prints.join(by_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One document of each group: the one with the smallest id (of repeated ids, the smallest text hash; of rows that
    agree in both, any one). A group whose documents all lack an id keeps one of them too."""
    ship_library(docs.sparkSession)
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    prints = docs.select(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col), text_hash.alias("hash")).alias("_row"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    groups = _with_components(checkpoint(prints), "_row", max_bits)
    winners = groups.groupBy("component_id").agg(F.sum((F.col("_row") == F.col("component_id")).cast("int")).alias("copies"))
    winners = checkpoint(winners.select(F.col("component_id.*"), "copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("own_id"), text_hash.alias("own_hash"))
    kept = rows.join(winners, F.col("own_id").eqNullSafe(F.col(id_col)) & (F.col("own_hash") == F.col("hash")))
    once = kept.where("copies = 1").select("doc.*")
    rank = F.row_number().over(Window.partitionBy("own_id", "own_hash").orderBy(F.lit(1)))
    return once.unionByName(kept.where("copies > 1").withColumn("rank", rank).where("rank = 1").select("doc.*"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document in table ``documents``."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
