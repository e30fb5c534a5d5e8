"""Secret scan: credential-like strings, judged by how many owners and repositories carry the same value.

Three kinds of candidates always count: assignments to a password-like name, cloud
access keys, and long hexadecimal strings. A fourth kind, ``format``, takes in other
well-known key formats, private keys and logins inside addresses; these
stand in manuals and templates too, so one counts only if its value belongs to few
owners. The values are compared by hash over the whole corpus: (value, owner,
repository) is made distinct before it is counted, so a value that fills a third of
all rows is a few rows per owner.

Positions are code points, ends exclusive. Null texts count as empty, a null owner
or repository is one of its own, and equal rows get equal results. Only DataFrame
functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import checkpoint
from rowsmith.sources.tables import read_table

#: A private key through its END line, or else to the end of its base64 lines. Line ends may be written as \n, and
#: quotes or comment marks may stand around each line. Possessive groups keep Java's stack flat on long texts.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\n\\]*+|[^A-Za-z0-9]*+[A-Za-z0-9+/]{40,}+=*+"
    r"|(?:\r?\n|\\n)[^A-Za-z0-9+/\n\\]*+[A-Za-z0-9+/]++=*+(?=[^A-Za-z0-9\n\\]*+(?:\n|\\n|$)))*+)"
)
#: What a private key's text has besides the key: its END line, line ends, marks.
AROUND_KEY = r"-----END[\s\S]*|\\[nr]|[^A-Za-z0-9+/=]"
#: Kind, pattern, group that holds the value, fewest characters of the value.
KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    (
        "format",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|" + PRIVATE_KEY
        + r"|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{5,}|[a-z]{3,10}://[^\s:/@]{1,64}:[^\s:/@]{1,64}@",
        0,
        10,
    ),
]
BASE_KINDS = ("assign", "access", "hex")
#: A value that more owners or more repositories carry is a copied example.
MAX_OWNERS = 2
MAX_REPOSITORIES = 5
REDACTED = "[SECRET]"
#: Spans that are worked on at once.
BLOCK = 128


def candidates(docs: DataFrame, text: Column, owner: Column, repository: Column, keys: list[Column]) -> DataFrame:
    """``keys``, owner, repository and spans: all candidates as (start, kind, end, value), kind by its place in KINDS."""
    text = F.coalesce(text, F.lit(""))
    # Runs of hexadecimal digits are in every word; only long ones are looked for.
    patterns = [p if kind != "hex" else p.replace("+", f"{{{least},}}") for kind, p, _, least in KINDS]
    hits = [F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"hits_{kind[0]}") for kind, p in zip(KINDS, patterns, strict=True)]
    df = docs.select(*keys, owner.alias("owner"), repository.alias("repository"), text.alias("scanned"), *hits)
    spans = [_spans(at, pattern) for at, pattern in enumerate(patterns)]
    none = F.array().cast("array<struct<start: int, kind: int, end: int, value: bigint>>")
    df = df.select(*[c for c in df.columns if c != "scanned" and not c.startswith("hits_")], *[F.coalesce(s, none).alias(f"s{i}") for i, s in enumerate(spans)])
    names = [f"s{i}" for i in range(len(spans))]
    return df.select(*[c for c in df.columns if c not in names], F.array_sort(F.concat(*names)).alias("spans"))


def _spans(at: int, pattern: str) -> Column:
    """The spans of one kind, by its place in KINDS, whose value is long enough."""
    kind, _, group, least = KINDS[at]
    value = (lambda hit: F.regexp_extract(hit, pattern, group)) if group else (lambda hit: hit)

    def span(s: Column) -> Column:
        # A key is the same value however its lines are wrapped or quoted.
        key = F.regexp_replace(s["hit"], AROUND_KEY, "")
        hash_of = F.xxhash64(F.when(s["hit"].startswith("-----BEGIN "), key).otherwise(value(s["hit"])))
        end = s["start"] + F.length(s["hit"])
        return F.struct(s["start"].alias("start"), F.lit(at).alias("kind"), end.alias("end"), hash_of.alias("value"))

    found = F.when(F.size(f"hits_{kind}") > 0, _positions(F.col(f"hits_{kind}"), pattern))
    return F.transform(F.filter(found, lambda s: F.length(value(s["hit"])) >= least), span)


def _positions(hits: Column, pattern: str) -> Column:
    """(start, hit) of each hit: what lies before it are the pieces between hits and the hits so far."""
    gaps = F.transform(F.slice(F.split("scanned", pattern, -1), 1, F.size(hits)), F.length)
    steps = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), (gap + F.length(hit)).alias("size"), hit.alias("hit")))

    def placed(steps: Column) -> Column:
        before = running(F.transform(steps, lambda s: s["size"]), lambda at, size: at + size)
        return F.zip_with(before, steps, lambda at, s: F.struct((at + s["gap"]).alias("start"), s["hit"].alias("hit")))

    return once(steps, placed)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, although functions inside may refer to it for each element."""
    return F.transform(F.array(value), use)[0]


def in_blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` values."""
    starts = lambda v: F.when(F.size(v) > 0, F.sequence(F.lit(1), F.size(v), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    return once(values, lambda v: F.transform(starts(v), lambda at: F.slice(v, at, BLOCK)))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of integers, what ``combine`` makes of 0 and all values before it.

    An array that grows is copied at each step, so steps are taken in blocks."""
    none = F.array().cast("array<int>").alias("seen")
    step = lambda state, x: F.struct(combine(state["at"], x).alias("at"), F.array_append(state["seen"], state["at"]).alias("seen"))

    def add(state: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(state["at"].alias("at"), none), step)
        return once(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["seen"], o["seen"]).alias("seen")))

    return F.aggregate(in_blocks(values), F.struct(F.lit(0).alias("at"), none), add, lambda state: state["seen"])


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans``, in order of their starts, replaced by ``[SECRET]``.

    A piece of a text is found by counting its characters from the start. So the text is first cut into stretches of
    ``BLOCK`` spans, and each stretch into pieces."""
    done = running(F.transform(spans, lambda s: s["end"]), lambda at, end: F.greatest(at, end))
    parts = F.zip_with(spans, done, lambda s, at: F.struct(s["start"].alias("start"), s["end"].alias("end"), at.alias("done")))

    def stretch(block: Column) -> Column:
        first, last = block[0]["done"], F.element_at(block, -1)
        own = F.substring(text, first + 1, F.greatest(last["done"], last["start"]) - first)
        before = lambda o, p: F.concat(F.substring(o, p["done"] - first + 1, p["start"] - p["done"]), F.lit(REDACTED))
        return once(own, lambda o: F.array_join(F.transform(block, lambda p: F.when(p["start"] >= p["done"], before(o, p)).otherwise("")), ""))

    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.concat(F.array_join(F.transform(in_blocks(parts), stretch), ""), rest)


def owner_specific(found: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """The values (column ``live``) that few owners and few repositories carry."""
    rows = found.select("owner", "repository", F.explode("spans.value").alias("live")).distinct()
    owners = rows.groupBy("live", "owner").agg(F.count("*").alias("repositories"))
    owners = owners.groupBy("live").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    return owners.where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)).select("live")


def judged_spans(found: DataFrame) -> DataFrame:
    """``found`` with the spans that count, each with ``live``: whether its value is specific to few owners."""
    found = found.withColumn("_row", F.monotonically_increasing_id())
    each = found.select("_row", F.explode("spans").alias("span"))
    each = each.join(owner_specific(found), F.col("span.value") == F.col("live"), "left")
    each = each.where((F.col("span.kind") < len(BASE_KINDS)) | F.col("live").isNotNull())
    span = F.struct("span.start", "span.kind", "span.end", F.col("live").isNotNull().alias("live"))
    each = each.groupBy("_row").agg(F.array_sort(F.collect_list(span)).alias("judged"))
    none = F.array().cast("array<struct<start: int, kind: int, end: int, live: boolean>>")
    return found.drop("spans").join(each, "_row", "left").withColumn("spans", F.coalesce("judged", none)).drop("_row", "judged")


def redact_documents(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_cols: tuple[str, ...] = ("source", "lang"), chars_col: str = "n_chars") -> DataFrame:
    """The documents with every secret replaced by ``[SECRET]``. A changed text gets a new length in ``chars_col``
    where there is such a column."""
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    found = candidates(docs, F.col(text_col), F.col(owner_col), F.struct(*repository_cols), [text_hash.alias("text_hash")])
    found = checkpoint(found.where(F.size("spans") > 0).distinct())
    # A text has the same spans wherever it stands.
    spans = judged_spans(found).where(F.size("spans") > 0).select("text_hash", "spans").dropDuplicates(["text_hash"])
    rows = docs.select(F.struct("*").alias("doc"), text_hash.alias("doc_hash"))
    rows = rows.join(spans, F.col("doc_hash") == F.col("text_hash"), "left")
    text = F.col(f"doc.{text_col}")
    new_text = F.when(F.col("spans").isNull(), text).otherwise(redacted(text, F.col("spans")))
    rows = rows.select("doc", "spans", new_text.alias("new_text"))
    new = {text_col: F.col("new_text")}
    if chars_col in docs.columns:
        new[chars_col] = F.when(F.col("spans").isNull(), F.col(f"doc.`{chars_col}`")).otherwise(F.length("new_text").cast("bigint"))
    return rows.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document in table ``documents``; a source is an owner, its texts in one language a repository."""
    docs = read_table(spark, base, "documents")
    found = checkpoint(candidates(docs, F.col("text"), F.col("source"), F.struct("source", "lang"), [F.col("doc_id")]))
    judged = judged_spans(found)
    kinds = F.array(*[F.lit(k) for k, *_ in KINDS])
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    return judged.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
        F.sha2(told(F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        told(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_owner_specific"),
    )
