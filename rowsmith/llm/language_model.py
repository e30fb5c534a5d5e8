"""Score texts with a word bigram model, smoothed by interpolated modified Kneser-Ney.

Spark counts the words and pairs of words of the training texts: each task sends
sorted runs of (hash, count), cut into equal ranges of the hash, and a range is merged
in one task. No range grows with the frequency of a word, only with the number of
different ones. The merged ranges are stored as sorted arrays in the shared folder,
where the scoring tasks map them into memory and look words and pairs up by binary
search; neither the driver nor any task ever holds the model.

A text is its words, A to Z in lower case, and one end token. For a word w after v:

    p(w | v) = (c(vw) - D(c(vw))) / c(v) + g(v) q(w)
    q(w) = (a(w) - E(a(w))) / A + h / (V + 1)

c counts in the training texts; a(w) is the number of different words before w and A
the sum of a; D and E are discounts for counts of 1, 2 and more; g and h give what
they took to the shorter history. V known words and one unknown share the last term.

Null texts count as empty: one end token. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.common import slices
from rowsmith.llm.stored_arrays import every_part, joined, load, new_folder, packed_rows, part_of, save, schema
from rowsmith.llm.words import mix, unmix, word_hashes
from rowsmith.session import ship_library
from rowsmith.sources.tables import read_table

#: The end token's place among the word hashes.
END = np.uint64(1)
#: A task merges and sends its counts whenever it has so many tokens.
TOKENS_AT_ONCE = 1 << 22
_COLUMNS = ["keys", "counts"]
_RUNS = schema(_COLUMNS)


class Model(NamedTuple):
    """Where the arrays are, and the numbers that hold for all words."""

    folder: str
    parts: int
    firsts: tuple[int, ...]  # the id of each part's first word, and the number of words
    tokens: int
    texts: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    histories: int
    word_rest: float


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end token after each text, and the index of each text's first token."""
    hashes, firsts = word_hashes(texts)
    ends = firsts[1:] + np.arange(len(texts))
    out = np.full(len(hashes) + len(texts), END)
    inside = np.ones(len(out), bool)
    inside[ends] = False
    out[inside] = hashes
    return out, np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)


def _add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sum of their counts (without ``counts``: how often they occur)."""
    if counts is None:
        keys = np.sort(keys)
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        return keys[firsts], np.diff(np.append(firsts, len(keys)))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[firsts], np.add.reduceat(counts, firsts, axis=0) if len(keys) else counts


def _look_up(model: Model, keys: np.ndarray, key_name: str, names: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Of sorted keys: which are known, their index within all known keys of their part, and the values under ``names``."""
    known, at = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    values = [np.zeros(len(keys), np.int64) for _ in names]
    part = part_of(keys, model.parts)
    cuts = np.searchsorted(part, np.arange(model.parts + 1))
    for p in np.unique(part).tolist():
        own, stored = slice(cuts[p], cuts[p + 1]), load(model.folder, key_name, p)
        if len(stored):
            index = np.searchsorted(stored, keys[own])
            known[own] = stored[np.minimum(index, len(stored) - 1)] == keys[own]
            at[own] = np.where(known[own], index, 0)
            for value, name in zip(values, names, strict=True):
                value[own] = np.where(known[own], load(model.folder, name, p)[at[own]], 0)
            at[own] += model.firsts[p] if key_name == "words" else 0
    return known, at, values


def _pairs(token_ids: np.ndarray, firsts: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The id before each token (``start`` before the first of a text), and the pair's key."""
    before = np.concatenate([[start], token_ids[:-1]])
    before[firsts] = start
    return before, mix((before.astype(np.uint64) << np.uint64(32)) | token_ids.astype(np.uint64))


def _counted(keys_of, parts: int):
    """A task that sends the counts of ``keys_of(texts)``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                held.append(keys_of(texts))
                size += len(held[-1])
                if size >= TOKENS_AT_ONCE:
                    keys, counts = _add_up(np.concatenate(held))
                    yield packed_rows(part_of(keys, parts), {"keys": keys, "counts": counts.astype("<u4")})
                    held, size = [], 0
        if held:
            keys, counts = _add_up(np.concatenate(held))
            yield packed_rows(part_of(keys, parts), {"keys": keys, "counts": counts.astype("<u4")})

    return task


def _discounts(seen: list[int]) -> tuple[float, float, float, float]:
    """What to take off a count of 0, 1, 2 and more, from how many things were seen 1, 2, 3 and 4 times."""
    one, two, three, four = seen
    y = one / (one + 2 * two) if one else 0.5
    raw = (1 - 2 * y * two / one if one else 0.5, 2 - 3 * y * three / two if two else 1.0, 3 - 4 * y * four / three if three else 1.5)
    return 0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1))


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count the texts of ``docs``. The session's shared folder must be mounted on every machine, since workers map its files."""
    spark = docs.sparkSession
    ship_library(spark)
    folder = new_folder(spark, "bigrams")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(text_col)
    every = every_part(spark, parts, _COLUMNS)

    def merge_words(table: pa.Table) -> pa.Table:
        keys, counts = _add_up(joined(table["keys"], "<u8"), joined(table["counts"], "<u4").astype(np.int64))
        part = table["part"][0].as_py()
        save(folder, "words", part, keys)
        save(folder, "count", part, counts)
        ends = int(counts[keys == END].sum())
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum())], "texts": [ends]})

    runs = texts.mapInArrow(_counted(lambda t: tokens(t)[0], parts), _RUNS).unionByName(every)
    found = runs.groupBy("part").applyInArrow(merge_words, "part int, words bigint, tokens bigint, texts bigint").orderBy("part").collect()
    firsts = (0, *np.cumsum([r.words for r in found]).tolist())
    if firsts[-1] >= 2**32 - 1:
        raise ValueError("more than 2**32 different words")
    model = Model(folder, parts, firsts, sum(r.tokens for r in found), sum(r.texts for r in found), (), (), 0, 0.0)
    total = _count_pairs(texts, model, every)
    seen = lambda names: [total[n] or 0 for n in names]
    word_discounts = _discounts(seen(["a1", "a2", "a3", "a4"]))
    a = seen(["a1", "a2", "a", "histories"])
    rest = (word_discounts[1] * a[0] + word_discounts[2] * a[1] + word_discounts[3] * (a[2] - a[0] - a[1])) / a[3] if a[3] else 1.0
    return model._replace(pair_discounts=_discounts(seen(["c1", "c2", "c3", "c4"])), word_discounts=word_discounts, histories=a[3], word_rest=rest)


def _count_pairs(texts: DataFrame, model: Model, every: DataFrame) -> Row:
    """Store the pairs, and for each word the number of different ones before it and, by their count, after it."""
    folder, parts, firsts = model.folder, model.parts, np.array(model.firsts)
    start = model.firsts[-1]

    def pair_keys(batch: pa.Array) -> np.ndarray:
        hashes, first = tokens(batch)
        different, inverse = np.unique(hashes, return_inverse=True)
        return _pairs(_look_up(model, different, "words", [])[1][inverse], first, start)[1]

    def merge_pairs(table: pa.Table) -> pa.Table:
        keys, counts = _add_up(joined(table["keys"], "<u8"), joined(table["counts"], "<u4").astype(np.int64))
        part = table["part"][0].as_py()
        save(folder, "pairs", part, keys)
        save(folder, "pair_count", part, counts.astype("<u4"))
        pairs = unmix(keys)
        ids = np.concatenate([pairs & np.uint64(2**32 - 1), pairs >> np.uint64(32)]).astype(np.int64)
        kind = np.concatenate([np.zeros(len(keys), np.int64), np.minimum(counts, 5)])  # 0: the pair's second word
        keyed, times = _add_up((ids * 6 + kind).astype("<u8"))
        of = np.minimum(np.searchsorted(firsts, (keyed // np.uint64(6)).astype(np.int64), side="right") - 1, parts - 1)
        return pa.Table.from_batches([packed_rows(of, {"keys": keyed, "counts": times.astype("<u4")})])

    def merge_sides(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        low, size = int(firsts[part]), int(firsts[part + 1] - firsts[part]) + (part == parts - 1)
        keys, times = joined(table["keys"], "<u8").astype(np.int64), joined(table["counts"], "<u4")
        sides = np.bincount(keys - 6 * low, weights=times, minlength=6 * size).astype(np.int64).reshape(size, 6)
        before, after = sides[:, 0], sides[:, 1:]
        for name, values in (("before", before), ("after1", after[:, 0]), ("after2", after[:, 1]), ("after3", after[:, 2:].sum(axis=1))):
            save(folder, name, part, values.astype("<u4"))
        sums = {f"c{i + 1}": after[:, i].sum() for i in range(4)} | {f"a{i}": (before == i).sum() for i in range(1, 5)}
        return pa.table({k: pa.array([int(v)], pa.int64()) for k, v in (sums | {"a": (before > 0).sum(), "histories": before.sum()}).items()})

    names = ["c1", "c2", "c3", "c4", "a1", "a2", "a3", "a4", "a", "histories"]
    runs = texts.mapInArrow(_counted(pair_keys, parts), _RUNS).unionByName(every)
    sides = runs.groupBy("part").applyInArrow(merge_pairs, _RUNS).unionByName(every)
    sides = sides.groupBy("part").applyInArrow(merge_sides, ", ".join(f"{n} bigint" for n in names))
    return sides.agg(*[F.sum(n).alias(n) for n in names]).first()


def score_texts(texts: pa.Array, model: Model) -> tuple[np.ndarray, ...]:
    """Of each text: tokens, known tokens, the sum of log10 of add-one word frequencies, log10 of the model's probability."""
    hashes, first = tokens(texts)
    different, inverse = np.unique(hashes, return_inverse=True)
    known, ids, (count, before, *after) = _look_up(model, different, "words", ["count", "before", "after1", "after2", "after3"])
    words, discount = model.firsts[-1], np.array(model.pair_discounts)
    shorter = np.maximum(before - np.array(model.word_discounts)[np.minimum(before, 3)], 0) / max(model.histories, 1) + model.word_rest / (words + 1)
    follow = np.stack(after, axis=1) @ discount[1:]
    base = np.log10((count + 1) / (model.tokens + words + 1))
    # The start of a text is a history like a word; its row stands after the last word's.
    last = model.parts - 1
    start_after = [int(load(model.folder, f"after{i}", last)[-1]) for i in (1, 2, 3)]
    count, follow = np.append(count, model.texts), np.append(follow, np.dot(start_after, discount[1:]))
    history = np.concatenate([[len(different)], inverse[:-1]])
    history[first] = len(different)
    token_ids = np.where(known, ids, words)[inverse]
    keys = _pairs(token_ids, first, words)[1]
    order = np.argsort(keys)
    pair_count = np.zeros(len(keys), np.int64)
    pair_count[order] = _look_up(model, keys[order], "pairs", ["pair_count"])[2][0]
    pair_count[~known[inverse]] = 0
    seen = count[history]
    pair_count[(history < len(different)) & (seen == 0)] = 0  # an unknown history
    some = np.maximum(seen, 1)
    p = np.maximum(pair_count - discount[np.minimum(pair_count, 3)], 0) / some + np.where(seen > 0, follow[history] / some, 1) * shorter[inverse]
    of_each = lambda values: np.add.reduceat(values, first)
    return np.diff(np.append(first, len(hashes))), of_each(known[inverse].astype(np.int64)), of_each(base[inverse]), of_each(np.log10(p))


def score(docs: DataFrame, model: Model, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys``, n_tokens, n_known, base_score and score for every row."""
    types = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    names = ["n_tokens", "n_known", "base_score", "score"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(len(keys))):
                columns = [batch.column(i).slice(at, len(texts)) for i in range(len(keys))]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, score_texts(texts, model))], [*keys, *names])

    return docs.select(*keys, text_col).mapInArrow(task, f"{types}, n_tokens bigint, n_known bigint, base_score double, score double")


def held_out(key: Column) -> Column:
    """A seventh of the documents, by the checksum of the key's text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 7 == 2


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every document in table ``documents``, by a model of those that aren't held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    model = train(docs.where("not held_out"))
    scores = score(docs, model, ["doc_id", "held_out"])
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score", perplexity.alias("perplexity"))
