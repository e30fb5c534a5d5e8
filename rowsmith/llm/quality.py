"""Quality rules: repetition within a text, and lines that many documents of one host share.

Every rule is made of DataFrame functions. A text fails on its own if it has fewer
than 50 words, or if over half of its words stand in three-word windows that occur
at least twice in it. Across documents, lines are compared by the hash of their
trimmed lower-case form. A line above the limit of its host (menus, notices,
footers) is removed, and a document that keeps too little of itself is rejected.

The count of a line is the number of different texts on the host that hold it, not
the number of rows: exact copies count once, so a text isn't taken for boilerplate
because it was copied.

Null texts count as empty, and a null host is a host like any other. Equal rows get
equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.common import SPACE
from rowsmith.session import checkpoint
from rowsmith.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line that stands in more different documents of one host is removed.
MAX_DOCUMENTS = 100
#: A document needs this share of its characters outside removed lines.
MIN_LEFT = 0.2
WORD = f"[^{SPACE}]+"


def line_hash(line: Column) -> Column:
    """The hash by which lines are compared."""
    return F.xxhash64(F.lower(F.trim(line)))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))


def measure(docs: DataFrame, text: Column, host: Column, keys: list[Column]) -> DataFrame:
    """``keys``, host, text_hash, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and of each text's different
    lines the hashes and lengths, in two arrays of one order."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), _lines(text)
    df = docs.select(*keys, host.alias("host"), F.xxhash64(text).alias("text_hash"), F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"), words.alias("words"), lines.alias("lines"))
    names = [c for c in df.columns if c not in ("words", "lines")]
    # A window's hash and, in the low bits, its position: sorting brings equal windows together.
    bits = F.ceil(F.log2(F.size("words") + 1)).cast("int")
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    at = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    packed = F.transform(at, lambda i: F.call_function("shiftleft", window(i), F.col("bits")).bitwiseOR(i.cast("bigint")))
    different = F.array_distinct("lines")
    df = df.withColumn("bits", bits).select(
        *names,
        "bits",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(different)).cast("bigint").alias("n_dup_lines"),
        F.array_sort(packed).alias("windows"),
        F.transform(different, line_hash).alias("line_hashes"),
        F.transform(different, F.length).alias("line_chars"),
    )
    high = lambda x: F.call_function("shiftright", x, F.col("bits"))
    same = lambda x, j: F.coalesce(high(x) == high(F.get("windows", j)), F.lit(False))
    repeated = F.filter("windows", lambda x, i: same(x, i - 1) | same(x, i + 1))
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bits")) - 1
    repeated = F.array_sort(F.transform(repeated, lambda x: x.bitwiseAND(low)))
    rest = [c for c in df.columns if c not in ("bits", "windows")]
    df = df.select(*rest, repeated.alias("repeated"))
    step = F.transform("repeated", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("repeated", i + 1) - x, F.lit(3))))
    covered = F.aggregate(step, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return df.select(*rest, covered.alias("n_repeat_words"))


def frequent_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(host, line) of every line hash that more than ``max_documents`` different texts of its host hold."""
    held = measured.select("host", "text_hash", F.explode("line_hashes").alias("line")).distinct()
    return held.groupBy("host", "line").count().where(F.col("count") > max_documents).select("host", "line")


def judge(measured: DataFrame, max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT) -> DataFrame:
    """``measured`` with base_failed, kept, and removed: the hashes of its lines that are above their host's limit."""
    measured = measured.withColumn("_row", F.monotonically_increasing_id())
    lines = measured.select("_row", "host", F.explode(F.arrays_zip("line_hashes", "line_chars")).alias("at"))
    lines = lines.select("_row", F.col("host").alias("on"), F.col("at.line_hashes").alias("hash"), F.col("at.line_chars").alias("chars"))
    frequent = frequent_lines(measured, max_documents)
    hits = lines.join(frequent, lines.on.eqNullSafe(frequent.host) & (lines.hash == frequent.line))
    hits = hits.groupBy("_row").agg(F.collect_set("hash").alias("removed"), F.sum("chars").alias("removed_chars"))
    total = F.aggregate("line_chars", F.lit(0).cast("bigint"), lambda a, b: a + b)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = total - F.coalesce("removed_chars", F.lit(0))
    judged = measured.join(hits, "_row", "left").withColumn("base_failed", failed)
    judged = judged.withColumn("kept", ~F.col("base_failed") & (left >= min_left * total))
    return judged.drop("_row", "removed_chars", "line_hashes", "line_chars")


def filter_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", chars_col: str = "n_chars") -> DataFrame:
    """The documents that pass, without the lines that are above their host's limit. A changed text gets a new length
    in ``chars_col`` where there is such a column."""
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    measured = measure(docs, F.col(text_col), F.col(host_col), [])
    judged = judge(checkpoint(measured.dropDuplicates(["host", "text_hash"])))
    judged = judged.where(~F.col("kept") | F.col("removed").isNotNull()).select("host", "text_hash", "kept", "removed")
    rows = docs.select(F.struct("*").alias("doc"), F.col(host_col).alias("doc_host"), text_hash.alias("doc_hash"))
    rows = rows.join(judged, rows.doc_host.eqNullSafe(judged.host) & (rows.doc_hash == judged.text_hash), "left")
    rows = rows.where(F.coalesce("kept", F.lit(True)))
    left = F.filter(F.split(f"doc.{text_col}", "\n", -1), lambda line: ~F.array_contains("removed", line_hash(line)))
    text = F.when(F.col("removed").isNull(), F.col(f"doc.{text_col}")).otherwise(F.array_join(left, "\n"))
    rows = rows.select("doc", "removed", text.alias("new_text"))
    new = {text_col: F.col("new_text"), chars_col: F.when(F.col("removed").isNull(), F.col(f"doc.`{chars_col}`")).otherwise(F.length("new_text").cast("bigint")) if chars_col in docs.columns else None}
    return rows.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document in table ``documents``; a document's source is its host."""
    docs = read_table(spark, base, "documents")
    judged = judge(checkpoint(measure(docs, F.col("text"), F.col("source"), [F.col("doc_id")])))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*[F.col(c).cast("bigint") if c == "n_symbols" else F.col(c) for c in columns], F.size(F.coalesce("removed", F.array().cast("array<bigint>"))).alias("n_removed_lines"))
