"""Document fingerprints by MinHash, and the near-duplicates they lead to.

A text's shingles are its runs of five words (A to Z in lower case; a shorter text is
one shingle). Each of 120 universal hash functions keeps the smallest value over all
shingles, and two texts agree in a function with the probability that their sets of
shingles have in common. Texts that agree in all six values of one of 20 bands are
candidates, and their exact Jaccard similarity decides.

The texts that agree in a band are first compared with their hub, the one among them
that meets most texts in its bands. Those that aren't similar to it are then compared
with the texts they share a telling shingle with. So every similar pair of a band ends
up connected, while a large group of near copies costs about one comparison for each
member. Equal texts are one text throughout.

Null texts count as empty; texts without a word have equal fingerprints. In the order
of documents a missing id comes first, and of equal ids the smaller text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.common import slices
from rowsmith.llm.stored_arrays import find_in, load, new_folder, part_of, ranges, save, store
from rowsmith.llm.words import item_hashes, word_hashes
from rowsmith.operators.components import components
from rowsmith.session import checkpoint, ship_library
from rowsmith.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 6
MIN_SIMILARITY = 0.8
_ROUNDING = 1e-6
_RANDOM = np.random.default_rng(20240301).integers(0, 2**63, (2, BANDS * ROWS), dtype=np.uint64)
_FACTORS, _TERMS = _RANDOM[0] | np.uint64(1), _RANDOM[1]
_SHINGLES_AT_ONCE = 1 << 15
#: A block of neighbouring documents is held in memory as a whole; so many make up a split of the input.
BLOCKS_PER_SPLIT = 4
#: Stands for a missing id.
NO_ID = -(2**63)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and the index of each text's first one (n + 1 values)."""
    words, first = word_hashes(texts)
    counts = np.diff(first)
    number = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    cuts = np.concatenate([[0], np.cumsum(number)])
    starts = np.arange(cuts[-1]) + np.repeat(first[:-1] - cuts[:-1], number)
    return item_hashes(words, starts, np.minimum(starts + SHINGLE_WORDS, np.repeat(first[1:], number))), cuts


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of minima for each text."""
    out = np.full((len(texts), BANDS * ROWS), 2**32 - 1, np.uint32)
    for at, some in slices(texts):
        hashes, cuts = shingles(some)
        # Short steps stay in the processor's cache; a text may span several.
        for low in range(0, len(hashes), _SHINGLES_AT_ONCE):
            own = hashes[low : low + _SHINGLES_AT_ONCE]
            begin = np.unique(np.maximum(cuts[:-1][(cuts[1:] > low) & (cuts[:-1] < low + len(own)) & (cuts[1:] > cuts[:-1])] - low, 0))
            rows = at + np.searchsorted(cuts, begin + low, side="right") - 1
            for k in range(BANDS * ROWS):
                values = ((own * _FACTORS[k] + _TERMS[k]) >> np.uint64(32)).astype(np.uint32)
                out[rows, k] = np.minimum(out[rows, k], np.minimum.reduceat(values, begin))
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of hash functions in which two signatures agree."""
    return (one == other).mean(axis=-1)


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def band_keys(text: Column) -> Column:
    """A BIGINT for each band of the text's signature."""

    @F.arrow_udf("array<bigint>")
    def of(texts: pa.Array) -> pa.Array:
        rows = signatures(texts).astype(np.uint64).reshape(-1, ROWS)
        starts = np.arange(len(rows)) * ROWS
        keys = item_hashes(rows.ravel(), starts, starts + ROWS).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(keys))

    return of(text)


class ShingleSets:
    """The sets of shingles of those texts whose keys are in ``keys``, stored once, however many comparisons a text is in."""

    def __init__(self, docs: DataFrame, text_col: str, keys: DataFrame):
        self.folder, self.parts = new_folder(docs.sparkSession, "shingles"), ranges(docs)
        folder, parts = self.folder, self.parts
        store(keys, folder, "texts", parts)

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(0).to_numpy().view(np.uint64)
                part, wanted = part_of(keys, parts), np.zeros(len(keys), bool)
                for p in np.unique(part).tolist():
                    wanted[part == p] = find_in(folder, "texts", p, keys[part == p])[0]
                batch, part = batch.filter(pa.array(wanted)), part[wanted]
                for at, texts in slices(batch.column(1)):
                    hashes, cuts = shingles(texts)
                    hashes = (hashes >> np.uint64(32)).astype("<u4")
                    values = [np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
                    yield pa.RecordBatch.from_arrays([pa.array(part[at : at + len(texts)], pa.int32()), batch.column(0).slice(at, len(texts)), pa.array(values, pa.binary())], ["part", "key", "shingles"])

        def keep(table: pa.Table) -> pa.Table:
            part, of_key = table["part"][0].as_py(), dict(zip(table["key"].to_numpy().view(np.uint64).tolist(), table["shingles"].to_pylist(), strict=True))
            of_key = dict(sorted(of_key.items()))
            save(folder, "ends", part, np.cumsum([len(v) // 4 for v in of_key.values()]))
            save(folder, "sets", part, np.frombuffer(b"".join(of_key.values()), "<u4"))
            return pa.table({"part": pa.array([part], pa.int32())})

        found = docs.select(text_key(F.col(text_col)).alias("key"), text_col).mapInArrow(sets, "part int, key bigint, shingles binary")
        found.groupBy("part").applyInArrow(keep, "part int").agg(F.count("*")).collect()

    def of(self, keys: pa.Array) -> Iterator[np.ndarray]:
        """The set of each text, in ascending order."""
        keys = keys.to_numpy().view(np.uint64)
        for key, part in zip(keys, part_of(keys, self.parts).tolist(), strict=True):
            at, ends = int(np.searchsorted(load(self.folder, "texts", part), key)), load(self.folder, "ends", part)
            yield load(self.folder, "sets", part)[ends[at - 1] if at else 0 : ends[at]]

    def similar(self, a: str, b: str) -> Column:
        """Whether two texts have a Jaccard similarity of at least ``MIN_SIMILARITY``."""

        @F.arrow_udf("boolean")
        def similar(a: pa.Array, b: pa.Array) -> pa.Array:
            found = []
            for one, other in zip(self.of(a), self.of(b), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                found.append(both >= MIN_SIMILARITY * (len(one) + len(other) - both))
            return pa.array(found, pa.bool_())

        return similar(a, b)

    def leading(self, hub: str, member: str) -> Column:
        """The first shingles of a text in an order that puts those that its hub lacks (``own`` of them) before the hub's.
        There are so many that any text similar to this one has one of them, whatever the order."""

        @F.arrow_udf("struct<size: int, hub_size: int, own: int, shingles: array<int>>")
        def leading(hubs: pa.Array, members: pa.Array) -> pa.Array:
            sizes, firsts = [], []
            for hub, own in zip(self.of(hubs), self.of(members), strict=True):
                known = np.isin(own, hub, assume_unique=True)
                number = len(own) - math.ceil(MIN_SIMILARITY * len(own) - _ROUNDING) + 1
                sizes.append((len(own), len(hub), len(own) - int(known.sum())))
                firsts.append(np.concatenate([own[~known], own[known]])[:number].view(np.int32))
            columns = [pa.array(c, pa.int32()) for c in np.array(sizes, np.int32).reshape(-1, 3).T]
            return pa.StructArray.from_arrays([*columns, pa.array(firsts, pa.list_(pa.int32()))], ["size", "hub_size", "own", "shingles"])

        return leading(hub, member)


def near_duplicate_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(node, component): text keys of the texts that are similar to another one, and the smallest key they connect to."""
    ship_library(docs.sparkSession)
    prints = docs.select(text_key(F.col(text_col)).alias("member"), band_keys(F.col(text_col)).alias("bands"))
    prints = checkpoint(prints).dropDuplicates(["member"]).select("member", F.posexplode("bands").alias("band", "key"))
    shared = prints.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    shared = checkpoint(prints.join(shared, ["band", "key"]))
    company = shared.groupBy("member").agg(F.sum("members").alias("company"))
    hubs = shared.join(company, "member").groupBy("band", "key").agg(F.max_by("member", F.struct("company", "member")).alias("hub"))
    members = shared.join(hubs, ["band", "key"]).groupBy("hub", "member").agg(F.collect_list(F.hash("band", "key")).alias("bands"))
    members = checkpoint(members)
    sets = ShingleSets(docs, text_col, members.select("member").distinct())
    members = checkpoint(members.withColumn("near", F.col("hub") == F.col("member")).withColumn("near", F.col("near") | sets.similar("hub", "member")))
    links = members.where("near and hub != member").select(F.col("hub").alias("a"), F.col("member").alias("b"))
    return components(links.unionByName(_away_from_hubs(members, components(links), sets)))


def _away_from_hubs(members: DataFrame, known: DataFrame, sets: ShingleSets) -> DataFrame:
    """Similar pairs (a, b) of texts that agree in a band and that ``known`` doesn't connect yet. At least one of them, x, isn't near the hub.

    If the other one, y, isn't shorter than the hub, x has more in common with y than with the hub, so the two share a
    shingle that the hub lacks. Only a shorter y is looked up by the hub's shingles too. So the texts around a hub
    don't meet through what all of them share.
    """
    open_hubs = members.where("not near").select("hub").distinct()
    rows = members.join(open_hubs, "hub").join(known.withColumnRenamed("node", "member"), "member", "left")
    rows = rows.select("hub", "member", "near", "bands", F.coalesce("component", "member").alias("component"), sets.leading("hub", "member").alias("lead"))
    rows = checkpoint(rows).select("hub", "member", "near", "bands", "component", "lead.size", "lead.hub_size", "lead.own", F.posexplode("lead.shingles").alias("at", "shingle"))
    x = rows.where("not near").alias("x")
    y = rows.where("at < own or size < hub_size").alias("y")
    most = F.least(F.expr("x.size - x.at"), F.expr("y.size - y.at"))  # in common, if this is the first shingle in common
    enough = most * (1 + MIN_SIMILARITY) + _ROUNDING >= MIN_SIMILARITY * F.expr("x.size + y.size")
    same = F.expr("x.hub = y.hub and x.shingle = y.shingle and x.component != y.component")
    agree = F.arrays_overlap("x.bands", "y.bands")
    pairs = x.join(y, same & enough & agree).select(F.least("x.member", "y.member").alias("a"), F.greatest("x.member", "y.member").alias("b"))
    return checkpoint(pairs.distinct()).where(sets.similar("a", "b"))


def edited_texts(texts: list[str]) -> list[str]:
    """Each text but the last with its second half replaced by the beginning of the next."""
    return [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:], strict=False)]


def _first_ids(keys: DataFrame, number: int) -> np.ndarray:
    """About ``number`` ids, the smallest included, that cut all ids into ranges of similar size.

    Percentiles are doubles, which large ids are not; so each stands for the first id from it on."""
    near = keys.agg(F.percentile_approx("key", [i / number for i in range(number)], 10 * number + 1000)).first()[0]
    near = np.unique(np.array(near or [0], np.int64))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full(len(near) + 1, 2**63 - 1)
        seen = np.zeros(len(least), bool)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            at = np.searchsorted(near, ids, side="right")
            np.minimum.at(least, at, ids)
            seen[at] = True
        yield pa.RecordBatch.from_pydict({"range": np.flatnonzero(seen).astype(np.int32), "key": least[seen]})

    found = keys.mapInArrow(task, "range int, key bigint").groupBy("range").agg(F.min("key")).collect()
    return np.array(sorted(r[1] for r in found) or [0], np.int64)


def _in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """node (text key), key (the id's place in the order), the id, packed text, and block: neighbouring ids share one.
    Each block also has, marked ``guest``, the first documents of the next one, and the last block those of the first."""
    number = BLOCKS_PER_SPLIT * max(docs.rdd.getNumPartitions(), 1)
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID))
    bounds = _first_ids(docs.select(key.alias("key")), number)
    names = ["node", "key", id_col, "packed", "block", "guest"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for start, texts in slices(batch.column(3)):
                own = batch.slice(start, len(texts))
                packed = pa.array([pack((t.as_py() or "").encode()) for t in texts], pa.binary())
                ids = own.column(1).to_numpy()
                at = np.searchsorted(bounds, ids, side="right") - 1
                first = np.flatnonzero(bounds[at] == ids)
                rows = pa.array(np.concatenate([np.arange(len(ids)), first]))
                block = np.concatenate([at, (at[first] - 1) % len(bounds)]).astype(np.int32)
                guest = np.arange(len(block)) >= len(ids)
                yield pa.RecordBatch.from_arrays([*(own.column(i).take(rows) for i in range(3)), packed.take(rows), pa.array(block), pa.array(guest)], names)

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(text_key(F.col(text_col)).alias("node"), key.alias("key"), id_col, text_col)
    return rows.mapInArrow(task, f"node bigint, key bigint, `{id_col}` {id_type}, packed binary, block int, guest boolean")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document in table ``documents`` and of an edited form of it, and its near-duplicates' class."""
    return fingerprints(read_table(spark, base, "documents"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id BIGINT, text), the columns of ``document_fingerprints``."""
    docs, spark = docs.select("doc_id", "text"), docs.sparkSession
    copies = near_duplicate_texts(docs)
    # Copies count once: a text that most documents have is one row of each join.
    texts = docs.groupBy(text_key(F.col("text")).alias("node")).agg(F.min("doc_id").alias("first"))
    texts = checkpoint(texts).join(copies, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = texts.groupBy("component").agg(F.coalesce(F.min("first"), F.lit(NO_ID)).alias("class"))
    folder, parts = new_folder(spark, "classes"), ranges(docs)
    store(texts.join(least, "component").select("node", "class"), folder, "texts", parts)

    def compare(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        rows = sorted(zip(table["key"].to_pylist(), (unpack(t).decode() for t in table["packed"].to_pylist()), table["guest"].to_pylist(), table["doc_id"].to_pylist(), table["node"].to_pylist(), strict=True), key=lambda r: (r[2], *r[:2]))
        own = sum(not r[2] for r in rows)
        rows = rows[: own + 1]  # one guest follows the last
        texts = [r[1] for r in rows]
        edited = edited_texts(texts)
        prints, edited_prints = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(edited, pa.large_string()))
        keys = np.array([r[4] for r in rows[:own]], np.int64).view(np.uint64)
        part, classes = part_of(keys, parts), np.zeros(own, np.int64)
        for p in np.unique(part).tolist():
            classes[part == p] = find_in(folder, "texts", p, keys[part == p], ("texts_class",))[1][0].view(np.int64)
        told = lambda rows: [r.tobytes().hex() for r in rows.astype("<u2")]
        return pa.table({
            "doc_id": pa.array([r[3] for r in rows[:own]], pa.int64()),
            "n_chars": pa.array([len(t) for t in texts[:own]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited[:own]],
            "fingerprint": told(prints[:own]),
            "edited_fingerprint": told(edited_prints[:own]),
            "near_edited": likeness(prints[:own], edited_prints[:own]),
            "near_next": likeness(prints[:own], prints[1 : own + 1]),
            "class_id": pa.array(classes, mask=classes == NO_ID),
        })

    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, class_id bigint"
    return _in_order(docs, "doc_id", "text").groupBy("block").applyInArrow(compare, schema)
