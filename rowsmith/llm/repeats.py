"""Remove passages of 100 bytes and more that already stand earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a
document with a smaller id, or before it in the same one. The result is exact (up to
64-bit hashes), though only one place in about 35 is ever indexed:

1. Each string of ``LENGTH`` bytes has an anchor, the short string inside it with the
   smallest hash. It depends on nothing else, so equal strings have equal anchors.
   Neighbouring strings with one anchor are a block.
2. Tasks send the hashes of their blocks, each different one once, and the merged
   ranges keep where a repeated block stands first. Long repeats consist of equal
   blocks; all but the first go as a whole.
3. At the ends of a repeat, blocks differ although their anchors agree. Only there the
   single strings are compared, in the same way.
4. The texts are read once more, and what the two indexes know as a repeat is cut out.

Both indexes are dealt out by the strings' own hashes, so that the many different
strings around the ends of a common passage spread over all tasks although they share
anchors. A passage that a third of all documents share is one row for each slice of a
task.

Null texts count as empty and a missing id as the smallest. Rows that agree in id are
one document each, compared by position: of equal rows, none is earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.common import slices
from rowsmith.llm.stored_arrays import every_part, find, find_in, joined, new_folder, packed_rows, part_of, save, schema, store
from rowsmith.llm.words import mix, prefix_sums, span_hashes, text_bytes
from rowsmith.session import ship_library
from rowsmith.sources.tables import read_table

LENGTH = 100
_ANCHOR = 32
_PLACES = ["keys", "docs", "starts"]


class Blocks(NamedTuple):
    """Runs of neighbouring strings with one anchor: text, first and last start in the slice, hashes of anchor and block."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def find_blocks(sums: np.ndarray, offsets: np.ndarray, length: int) -> Blocks:
    """All blocks of the texts between ``offsets``."""
    size, gram = len(sums) - 1, min(_ANCHOR, length)
    if size < length:
        none = np.zeros(0, np.int64)
        return Blocks(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    starts = np.arange(size - gram + 1)
    grams = span_hashes(sums, starts, starts + gram)
    # The low bits hold the position: of equal hashes, the first counts.
    bits, span, width = np.uint64(size.bit_length()), length - gram + 1, 1
    least = (grams >> bits << bits) | starts.astype(np.uint64)
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = offsets[1:][text] - np.arange(len(anchor)) >= length
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])]))
    last = np.append(new[1:], len(anchor)) - 1
    new, last = new[inside[new]], last[inside[new]]
    # Anchors have small hashes; mixed once more, they spread evenly over the key ranges.
    return Blocks(text[new], new, last, mix(grams[anchor[new]]), span_hashes(sums, new, last + length))


def _order(ids: pa.Array) -> np.ndarray:
    """Ids as unsigned numbers in the same order; a missing one is 0."""
    signed = ids.cast(pa.int64()).fill_null(-(2**63)).to_numpy(zero_copy_only=False)
    return signed.view(np.uint64) ^ np.uint64(1 << 63)


def _first_two(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of each key's first place, and of its second where it has one."""
    order = np.lexsort((starts, docs, keys))
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(order) else np.zeros(0, bool)
    second = np.concatenate([[False], new[:-1]]) & ~new if len(order) else new
    return order[new], order[second]


def _places(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, parts: int) -> pa.RecordBatch:
    """What one slice sends: of each key the first place, and the second to show that it repeats."""
    chosen = np.sort(np.concatenate(_first_two(keys, docs, starts)))
    columns = dict(zip(_PLACES, (keys[chosen], docs[chosen], starts[chosen].astype("<u4")), strict=True))
    return packed_rows(part_of(keys[chosen], parts), columns)


def _merge_places(folder: str, name: str):
    """A task that stores, for one range of keys, the first place of every repeated one."""

    def merge(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, docs = (joined(table[c], "<u8") for c in _PLACES[:2])
        starts = joined(table["starts"], "<u4")
        first, second = _first_two(keys, docs, starts)
        repeated = first[np.isin(keys[first], keys[second], assume_unique=True)]
        for column, values in ((name, keys), (f"{name}_doc", docs), (f"{name}_start", starts)):
            save(folder, column, part, values[repeated])
        return pa.table({"part": pa.array([part], pa.int32()), "repeated": [len(repeated)]})

    return merge


def _anchor_ranges(blocks: Blocks) -> pa.RecordBatch:
    """Of each anchor the smallest and the largest key of its blocks, as signed numbers."""
    order = np.lexsort((blocks.key.view(np.int64), blocks.anchor))
    anchors, keys = blocks.anchor[order].view(np.int64), blocks.key[order].view(np.int64)
    new = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(order) else order
    last = np.append(new[1:], len(order))[: len(new)] - 1
    return pa.RecordBatch.from_arrays([pa.array(anchors[new]), pa.array(keys[new]), pa.array(keys[last])], ["anchor", "least", "most"])


class Index(NamedTuple):
    folder: str
    parts: int
    length: int

    def earlier(self, name: str, keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which of the places come after the key's first one."""
        found = np.zeros(len(keys), bool)
        order = np.argsort(keys)
        part = part_of(keys, self.parts)
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
            at = int(part[own[0]])
            known, (doc, start) = find_in(self.folder, name, at, keys[own], (f"{name}_doc", f"{name}_start"))
            found[own] = known & ((doc < docs[own]) | ((doc == docs[own]) & (start < starts[own])))
        return found


def _single_strings(index: Index, sums: np.ndarray, offsets: np.ndarray, docs: np.ndarray, blocks: Blocks) -> tuple[np.ndarray, ...]:
    """Which blocks are repeats as a whole; of the others whose anchor has several blocks, the single strings:
    their starts, hashes and texts."""
    whole = index.earlier("block", blocks.key, docs[blocks.text], blocks.first - offsets[blocks.text])
    order = np.argsort(blocks.anchor)
    several = np.zeros(len(order), bool)
    several[order] = find(index.folder, "block_anchor", index.parts, blocks.anchor[order])
    chosen = np.flatnonzero(several & ~whole)
    counts = blocks.last[chosen] - blocks.first[chosen] + 1
    starts = np.repeat(blocks.first[chosen] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return whole, starts, span_hashes(sums, starts, starts + index.length), np.repeat(blocks.text[chosen], counts)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> Index:
    """Index where repeated strings of ``length`` bytes stand first."""
    spark = docs.sparkSession
    ship_library(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = Index(new_folder(spark, "repeats"), parts, length)

    def send(single: bool):
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, texts in slices(batch.column(1)):
                    data, offsets = text_bytes(texts)
                    sums, ids = prefix_sums(data), _order(batch.column(0).slice(at, len(texts)))
                    blocks = find_blocks(sums, offsets, length)
                    if single:
                        _, starts, keys, text = _single_strings(index, sums, offsets, ids, blocks)
                        yield _places(keys, ids[text], starts - offsets[text], parts)
                    else:
                        yield _places(blocks.key, ids[blocks.text], blocks.first - offsets[blocks.text], parts)

        return task

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                data, offsets = text_bytes(texts)
                yield _anchor_ranges(find_blocks(prefix_sums(data), offsets, length))

    ranges = docs.select(text_col).mapInArrow(anchors, "anchor bigint, least bigint, most bigint")
    ranges = ranges.groupBy("anchor").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    store(ranges.where("least < most").select("anchor"), index.folder, "block_anchor", parts)
    rows, every = docs.select(id_col, text_col), every_part(spark, parts, _PLACES)
    for name, single in (("block", False), ("string", True)):
        sent = rows.mapInArrow(send(single), schema(_PLACES)).unionByName(every)
        sent.groupBy("part").applyInArrow(_merge_places(index.folder, name), "part int, repeated bigint").agg(F.sum("repeated")).collect()
    return index


def cut_repeats(docs: DataFrame, index: Index, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_bytes, removed (the spans that went, as start and end) and kept (the bytes that are left) for every row."""
    span = pa.struct({"start": pa.int64(), "end": pa.int64()})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                own = batch.column(0).slice(at, len(texts))
                data, offsets = text_bytes(texts)
                sums, ids = prefix_sums(data), _order(own)
                blocks = find_blocks(sums, offsets, index.length)
                whole, starts, keys, text = _single_strings(index, sums, offsets, ids, blocks)
                starts = starts[index.earlier("string", keys, ids[text], starts - offsets[text])]
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, np.concatenate([blocks.first[whole], starts]), 1)
                np.add.at(change, np.concatenate([blocks.last[whole], starts]) + index.length, -1)
                gone = np.cumsum(change[:-1]) > 0
                # A span ends where its text does, even if the next text begins with another one.
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                first = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
                end = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
                of = np.searchsorted(offsets, first, side="right") - 1
                spans = pa.StructArray.from_arrays([pa.array(first - offsets[of]), pa.array(end - offsets[of])], fields=list(span))
                kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                kept = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])])
                removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), spans)
                yield pa.RecordBatch.from_arrays([own, pa.array(np.diff(offsets)), removed, kept.cast(pa.binary())], [id_col, "n_bytes", "removed", "kept"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(task, f"`{id_col}` {id_type}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document in table ``documents``."""
    docs = read_table(spark, base, "documents")
    cut = cut_repeats(docs, build_index(docs))
    gone = (F.col("n_bytes") - F.octet_length("kept")).cast("bigint")
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
