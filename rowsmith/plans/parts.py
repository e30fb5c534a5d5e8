"""Which parts each region orders most, and who orders them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.sources.tables import read_table

# SQL stating the expected result (run in DuckDB).
REGION_TOP_PARTS_SQL = """
WITH lines AS (
  SELECT r_name, n_name, p_partkey, p_name, count(*) AS n
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey JOIN part ON l_partkey = p_partkey
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY r_name, p_partkey ORDER BY n DESC, n_name) AS place FROM lines
), parts AS (
  SELECT r_name, p_partkey, any_value(p_name) AS p_name, CAST(sum(n) AS BIGINT) AS order_lines,
         concat_ws(', ', max(n_name || ' ' || n) FILTER (place = 1), max(n_name || ' ' || n) FILTER (place = 2),
                   'other ' || CAST(sum(n) FILTER (place > 2) AS BIGINT)) AS nations
  FROM ranked GROUP BY r_name, p_partkey
)
SELECT r_name, CAST(row_number() OVER (PARTITION BY r_name ORDER BY order_lines DESC, p_partkey) AS INTEGER) AS rank,
       p_partkey, p_name, order_lines, nations
FROM parts QUALIFY rank <= 3
"""

TOP_PARTS, NAMED_NATIONS = 3, 2


def region_top_parts(spark: SparkSession, base: str) -> DataFrame:
    """The three parts with the most order lines in each region, with the nations that order them most.

    Lines are counted by part and nation first. A part's counts in a region are then as
    few as the region's nations, and the top three are found without a full sort.
    """
    table = lambda name: read_table(spark, base, name)
    orders = table("orders").join(table("customer"), F.col("o_custkey") == F.col("c_custkey")).select("o_orderkey", "c_nationkey")
    lines = table("lineitem").join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    counts = lines.groupBy("l_partkey", "c_nationkey").agg(F.count("*").alias("n"))
    places = table("nation").join(table("region"), F.col("n_regionkey") == F.col("r_regionkey"))
    counts = counts.join(places, F.col("c_nationkey") == F.col("n_nationkey"))
    by_nation = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("less"), "n_name", "n")))
    parts = counts.groupBy("r_name", "l_partkey").agg(F.sum("n").alias("order_lines"), by_nation.alias("by_nation"))
    parts = parts.join(table("part").select("p_partkey", "p_name"), F.col("l_partkey") == F.col("p_partkey"))
    rank = F.row_number().over(Window.partitionBy("r_name").orderBy(F.desc("order_lines"), "p_partkey"))
    top = parts.withColumn("rank", rank).where(F.col("rank") <= TOP_PARTS)
    named = F.transform(F.slice("by_nation", 1, NAMED_NATIONS), lambda x: F.concat_ws(" ", x["n_name"], x["n"].cast("string")))
    others = F.col("order_lines") - F.aggregate(F.slice("by_nation", 1, NAMED_NATIONS), F.lit(0).cast("bigint"), lambda total, x: total + x["n"])
    nations = F.concat_ws(", ", named, F.when(others > 0, F.concat(F.lit("other "), others.cast("string"))))
    return top.select("r_name", "rank", "p_partkey", "p_name", "order_lines", nations.alias("nations"))
