"""Jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import shorten
from rowsmith.operators.preview import PREVIEW_ROWS, first_by_key
from rowsmith.sources.tables import read_table

# SQL stating the expected result of each job (run in DuckDB).
DOCUMENT_PREVIEW_SQL = """
SELECT doc_id, CASE WHEN length(text) > 20 THEN substr(text, 1, 17) || '...' ELSE text END AS text
FROM documents ORDER BY doc_id LIMIT 20
"""

WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""


def document_preview(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents with the smallest id, text shortened past 20 characters
    (null stays null). The text column is read only for those documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    top = first_by_key(docs, "doc_id", PREVIEW_ROWS)
    return top.select("doc_id", shorten("text").alias("text"))


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each word occurs in all documents. Words are what white space separates, compared by code point."""
    words = read_table(spark, base, "documents").select(F.explode(F.split("text", r"[ \t\n\x0B\f\r]+")).alias("word"))
    return words.where("word != ''").groupBy("word").agg(F.count("*").alias("count"))
