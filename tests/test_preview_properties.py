"""The cut-off preview and the ordered text folder agree with brute force."""

import os
from urllib.parse import urlparse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowsmith.operators.preview import first_by_key
from rowsmith.session import new_dir
from rowsmith.sinks.text import write_text_folder
from rowsmith.sources.collections import distribute, in_list_order


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.integers(0, 10**6), st.sampled_from(["", " ", "x", "{}", "ab"])), max_size=120, unique_by=lambda r: r[0]),
    n=st.integers(1, 25),
)
def test_first_by_key_matches_sorting_everything(spark, rows, n):
    df = spark.createDataFrame(rows, "k long, v string")
    got = [tuple(r) for r in first_by_key(df, "k", n, where=F.trim("v") != "").collect()]
    want = sorted((r for r in rows if r[1].strip() != ""), key=lambda r: r[0])[:n]
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.one_of(st.none(), st.text(alphabet="ab ,é\n", max_size=6)), min_size=1, max_size=60),
    parts=st.integers(1, 6),
)
def test_text_folder_holds_the_list_in_order(spark, values, parts):
    out = new_dir(spark, "t_prop_text")
    write_text_folder(in_list_order(distribute(spark, values, "string"), parts), out)
    folder = urlparse(out).path if "://" in out else out
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    written = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in files)
    assert written == "".join(("null" if v is None else v) + "\n" for v in values)
