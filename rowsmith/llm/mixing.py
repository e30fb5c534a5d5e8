"""Mix sources to target weights over a tree of domains, languages and sources.

A token budget flows down the tree. At each node the children share it by weight,
and what a child can't hold (its tokens times the epochs allowed) goes to its
siblings by weight; only what all of them can't hold was never given to their
parent. Each leaf then passes over its documents in seeded order: as many whole
epochs as its budget has, and of one more epoch the documents whose tokens fit.

Where that last epoch ends is one hash value per leaf. It is found from sums over
4,096 ranges of the hash and the rows of one range, so a source that holds a third
of all rows is spread like any other, and texts are never shuffled for it.

Null names are names of their own; null texts have no tokens and come with every
epoch. Documents that agree in id and text are taken or left together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.common import SPACE
from rowsmith.session import checkpoint
from rowsmith.sources.tables import read_table

MAX_EPOCHS = 4
SEED = 17
#: The tree's levels below the root.
LEVELS = ("domain", "lang", "source")
#: Which domain a source belongs to; the others are ``curated``.
DOMAINS = {"src0": "crawl"}
#: Weights by path from the root; a path that isn't named has weight 1.
WEIGHTS = {("crawl",): 2.0, ("curated",): 3.0, ("crawl", "en"): 3.0, ("curated", "en"): 2.0}
#: A table of quotas with more leaves isn't broadcast.
MAX_BROADCAST_LEAVES = 100_000
_RANGE_BITS = 12


def domain(source: Column, domains: Mapping[str, str] = DOMAINS) -> Column:
    named = F.create_map(*[F.lit(x) for pair in domains.items() for x in pair])
    return F.coalesce(F.element_at(named, F.coalesce(source, F.lit(""))), F.lit("curated"))


def _weight(depth: int, weights: Mapping[tuple[str, ...], float]) -> Column:
    known = {"\x1f".join(path): float(w) for path, w in weights.items() if len(path) == depth} or {"": 1.0}
    path = F.concat_ws("\x1f", *[F.coalesce(F.get("path", F.lit(i)), F.lit("\x1e")) for i in range(depth)])
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in known.items() for x in pair]), path), F.lit(1.0))


def rows_to_mix(docs: DataFrame, levels: Sequence[Column], id_col: str, text_col: str, keep: Sequence[str] = (), seed: int = SEED) -> DataFrame:
    """``keep``, path (the levels' names), n_tokens (words) and place: the hash that orders a leaf's documents."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        *keep,
        F.array(*[level.cast("string") for level in levels]).alias("path"),
        F.regexp_count(text, F.lit(f"[^{SPACE}]+")).cast("bigint").alias("n_tokens"),
        F.xxhash64(F.lit(seed), F.col(id_col), text).alias("place"),
    )


def budgets(leaves: DataFrame, depth: int, budget: float | None, weights: Mapping[tuple[str, ...], float], max_epochs: int) -> DataFrame:
    """``leaves`` (path, tokens) with ``budget``: the tokens that each gets. No total: as many as there are."""
    prefix = lambda d: F.slice("path", 1, d)
    root = leaves.agg(F.sum("tokens").alias("tokens"), F.lit(max_epochs) * F.sum("tokens")).first()
    given = leaves.select(F.slice("path", 1, 0).alias("parent")).distinct()
    given = given.withColumn("given", F.lit(float(min(root[0] if budget is None else budget, root[1]) if root[0] else 0)))
    for d in range(1, depth + 1):
        nodes = leaves.groupBy(prefix(d).alias("path")).agg((max_epochs * F.sum("tokens")).cast("double").alias("holds"))
        nodes = nodes.withColumn("weight", _weight(d, weights)).withColumn("parent", prefix(d - 1)).join(given, "parent")
        # Children that are full soonest come first; the highest share per weight that any step offers is the final one.
        order = Window.partitionBy("parent").orderBy(F.when(F.col("weight") > 0, F.col("holds") / F.col("weight")).otherwise(F.lit(float("inf"))), "path")
        before, on = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        offer = (F.col("given") - F.coalesce(F.sum("holds").over(before), F.lit(0.0))) / F.nullif(F.sum("weight").over(on), F.lit(0.0))
        nodes = nodes.withColumn("offer", offer).withColumn("offer", F.coalesce(F.max("offer").over(Window.partitionBy("parent")), F.lit(0.0)))
        given = nodes.select(F.col("path").alias("parent"), F.least("holds", F.col("offer") * F.col("weight")).alias("given"))
    return leaves.join(given.withColumnsRenamed({"parent": "path", "given": "budget"}), "path")


def quotas(rows: DataFrame, depth: int, budget: float | None = None, weights: Mapping[tuple[str, ...], float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """For each leaf: path, epochs (whole ones), last_range and last_place, where one more epoch ends. ``rows`` is read
    more than once, so it should be a stored table or a checkpoint."""
    leaves = checkpoint(rows.groupBy("path").agg(F.sum("n_tokens").alias("tokens")))
    leaves = budgets(leaves, depth, budget, weights, max_epochs)
    epochs = F.coalesce(F.floor(F.col("budget") / F.nullif("tokens", F.lit(0)) + 1e-9), F.lit(1)).cast("int")
    leaves = leaves.withColumn("epochs", epochs).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
    leaves = checkpoint(leaves)
    placed = rows.join(leaves.select("path", "epochs"), "path").withColumn("place", epoch_place("place", "epochs"))
    placed = placed.withColumn("range", hash_range("place"))
    sums = placed.groupBy("path", "range").agg(F.sum("n_tokens").alias("tokens"))
    so_far = Window.partitionBy("path").orderBy("range")
    sums = sums.withColumn("through", F.sum("tokens").over(so_far)).join(leaves.select("path", "rest"), "path")
    last = sums.where(F.col("through") > F.col("rest")).groupBy("path").agg(F.min(F.struct("range", "through", "tokens", "rest")).alias("at"))
    last = last.select("path", F.col("at.range").alias("range"), (F.col("at.rest") - F.col("at.through") + F.col("at.tokens")).alias("room"))
    fits = placed.join(last, ["path", "range"]).withColumn("sum", F.sum("n_tokens").over(Window.partitionBy("path", "range").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)))
    fits = fits.where(F.col("sum") <= F.col("room")).groupBy("path").agg(F.max("place").alias("last_place"))
    ends = last.select("path", F.col("range").alias("last_range")).join(fits, "path", "left")
    return checkpoint(leaves.select("path", "epochs").join(ends, "path", "left"))


def epoch_place(place: str, epochs: str) -> Column:
    """Each epoch has an order of its own."""
    return F.xxhash64(F.col(place), F.col(epochs))


def hash_range(place: str) -> Column:
    return F.shiftright(place, 64 - _RANGE_BITS)


def take(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """``rows`` once for each epoch that takes them, with ``epoch`` from 0."""
    few = quotas.count() <= MAX_BROADCAST_LEAVES
    rows = rows.join(F.broadcast(quotas) if few else quotas, "path")
    at = epoch_place("place", "epochs")
    rows = rows.withColumn("_at", at).withColumn("_range", hash_range("_at"))
    more = (F.col("_range") < F.col("last_range")) | ((F.col("_range") == F.col("last_range")) & (F.col("_at") <= F.col("last_place")))
    times = F.col("epochs") + F.coalesce(more, F.lit(False)).cast("int")
    rows = rows.withColumn("_times", times).where("_times > 0")
    return rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))).drop("_at", "_range", "_times", "epochs", "last_range", "last_place")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source", budget: float | None = None) -> DataFrame:
    """The mixed corpus, in the columns of ``docs``; a document comes once for each epoch that takes it."""
    levels = [domain(F.col(source_col)), F.col(lang_col), F.col(source_col)]
    found = quotas(checkpoint(rows_to_mix(docs, levels, id_col, text_col)), len(levels), budget)
    whole = docs.withColumn("_doc", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    return take(rows_to_mix(whole, levels, id_col, text_col, ["_doc"]), found).select("_doc.*")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which documents of table ``documents`` the mix takes in which epoch."""
    docs = read_table(spark, base, "documents")
    levels = [domain(F.col("source")), F.col("lang"), F.col("source")]
    rows = checkpoint(rows_to_mix(docs, levels, "doc_id", "text", ["doc_id"]))
    names = [F.get("path", F.lit(i)).alias(name) for i, name in enumerate(LEVELS)]
    return take(rows, quotas(rows, len(levels))).select("doc_id", *names, "n_tokens", "epoch")
