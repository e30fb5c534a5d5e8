"""Names that may be mistyped, each with the more common name one typing slip away.

A slip adds, drops or replaces a character or swaps two neighbours. Names that differ
by one share a form: a name without one of its characters is another name, or equals
another one without a character at the same place; a name with two neighbours
swapped is another name. For each form only the name with the most records counts, so
names never meet in pairs, however many share a form.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.session import checkpoint, ship_library
from rowsmith.sources.tables import user_rows


_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def name_forms(name: str) -> tuple[int, np.ndarray, np.ndarray]:
    """64-bit hashes of a name, of the name without each of its characters, and with each two neighbours swapped.

    The hash is a sum over characters times powers of a base, so each form follows
    from the name's running sums, however long it is.
    """
    codes = np.frombuffer(name.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    values = codes * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    powers = np.full(len(codes), _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    terms = values * powers
    sums = np.cumsum(terms, dtype=np.uint64)
    shorter = sums - terms + (sums[-1] - sums) * _INVERSE
    swapped = sums[-1] + (values[1:] - values[:-1]) * (powers[:-1] - powers[1:])
    return sums[-1:].view(np.int64)[0], shorter.view(np.int64), swapped.view(np.int64)


_FORMS = "struct<own: bigint, shorter: array<bigint>, swapped: array<bigint>>"


def _forms(names: pa.Array) -> pa.Array:
    own, shorter, swapped = zip(*map(name_forms, names.to_pylist()), strict=True) if len(names) else ((), (), ())
    lists = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array(own, pa.int64()), pa.array(shorter, lists), pa.array(swapped, lists)], ["own", "shorter", "swapped"])


def name_corrections(names: DataFrame) -> DataFrame:
    """name, records, suggestion, suggestion_records from one row per record with column ``name``.

    Names are compared by code point; null and empty ones take no part. Of equally
    common suggestions the first in code-point order is taken.
    """
    ship_library(names.sparkSession)
    counts = names.where("name != ''").groupBy("name").agg(F.count("*").alias("records"))
    # A name's place: the more common one first. It stands for the name from here on.
    places = checkpoint(counts.orderBy(F.desc("records"), "name").withColumn("place", F.monotonically_increasing_id()))
    forms = places.select("place", F.arrow_udf(_forms, _FORMS)("name").alias("forms")).select(
        "place", F.size("forms.shorter").alias("length"), F.posexplode(F.concat(F.array("forms.own"), "forms.shorter", "forms.swapped")).alias("at", "form")
    )
    # 0 for the name itself, the place of the character left out, or null where two are swapped.
    forms = forms.select("place", "form", F.when(F.col("at") <= F.col("length"), F.col("at")).alias("at"))
    own, shorter = F.col("at") == 0, F.col("at") > 0
    # The rows of a form meet in one sorted pass, which holds no table of all forms in memory.
    same_form = Window.partitionBy("form").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = forms.select(
        "*", F.min(F.when(own, F.col("place"))).over(same_form).alias("whole"), F.min(F.when(shorter, F.col("place"))).over(same_form).alias("longer")
    ).withColumn("replaced", F.min(F.when(shorter, F.col("place"))).over(Window.partitionBy("form", "at")))
    # A name may lack a character of another, have one too many or another one, or have two swapped.
    best = F.when(own, F.col("longer")).when(shorter, F.least("whole", "replaced")).otherwise(F.col("whole"))
    near = met.select("place", best.alias("best")).where("best < place").groupBy("place").agg(F.min("best").alias("best"))
    suggested = places.select(F.col("place").alias("best"), F.col("name").alias("suggestion"), F.col("records").alias("suggestion_records"))
    named = places.select("place", "name", "records").join(near, "place").join(suggested, "best")
    return named.where("suggestion_records > records").select("name", "records", "suggestion", "suggestion_records")


def user_name_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Suggested corrections for the names in table ``user_rows``."""
    return name_corrections(user_rows(spark, base))
