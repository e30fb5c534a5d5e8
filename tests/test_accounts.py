"""Jobs over accounts, their activity, names, parts and words."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.errors import AnalysisException

from rowsmith.plans import accounts, activity, corrections, documents, parts
from rowsmith.session import new_dir
from rowsmith.sinks.line_files import write_line_files
from rowsmith.sinks.text import read_text_folder
from rowsmith.sources.json_lines import USER_RECORD, read_json_lines
from rowsmith.sources.tables import landed_lines

from .conftest import assert_matches_sql

JOBS = [
    (accounts.current_users, accounts.CURRENT_USERS_SQL),
    (accounts.user_versions, accounts.USER_VERSIONS_SQL),
    (activity.user_daily_growth, activity.DAILY_GROWTH_SQL),
    (activity.user_retention, activity.RETENTION_SQL),
    (activity.user_sessions, activity.SESSIONS_SQL),
    (parts.region_top_parts, parts.REGION_TOP_PARTS_SQL),
    (documents.word_counts, documents.WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, tables):
    base = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, base), sql, base)


@pytest.mark.parametrize("job,sql", JOBS[2:4], ids=["growth", "retention"])
def test_days_are_utc_in_any_session(spark, odd, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert_matches_sql(job(spark, odd), sql, odd)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_current_users_end_equal_in_any_order_of_runs(spark, odd):
    lines = landed_lines(spark, odd)
    want = {tuple(r) for r in accounts.current_users(spark, odd).collect()}
    root = new_dir(spark, "test")
    for part in (2, 0, 2, 1):
        table = accounts.update_current_users(spark, root, lines.where(f"line_id % 3 = {part}"))
    assert {tuple(r) for r in table.collect()} == want


START = datetime(2026, 1, 1)


def made_up_lines(spark, values):
    """Lines of user records made up for the tests."""
    rows = [(i, "f", i, v if isinstance(v, str) else json.dumps(v), START + timedelta(seconds=i // 3)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string, landed_at timestamp")


def test_versions_of_a_hot_account_go_on_across_ranges(spark):
    ages = [i // 700 % 3 for i in range(6000)]
    lines = made_up_lines(spark, [{"id": 1, "name": "shared", "age": a} for a in ages] + [{"id": 2}]).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(map(tuple, accounts.versions(lines).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    starts = [0, *(i for i in range(1, 6000) if ages[i] != ages[i - 1])]
    ends = [*starts[1:], None]
    at = lambda i: None if i is None else START + timedelta(seconds=i // 3)
    want = [(1, n, "shared", ages[a], at(a), at(b), (b or 6000) - a) for n, (a, b) in enumerate(zip(starts, ends), 1)]
    assert got == [*want, (2, 1, None, None, at(6000), None, 1)]


def plain_versions(lines):
    """The versions of (id, name, age) in line order, one by one."""
    found = defaultdict(list)
    for id_, name, age, at in lines:
        mine = found[id_]
        if mine and mine[-1][:2] == [name, age]:
            mine[-1][3] += 1
        else:
            mine.append([name, age, at, 1])
    return [
        (i, n, name, age, at, mine[n][2] if n < len(mine) else None, count)
        for i, mine in found.items() for n, (name, age, at, count) in enumerate(mine, 1)
    ]


@pytest.mark.parametrize("times", [1, 2], ids=["once", "repeated"])
def test_versions_equal_a_plain_walk_over_the_lines(spark, times):
    # Account 5 keeps one state over several whole ranges, before and after shorter ones.
    states = [(5, None if i < 40 else "same", None if i < 3500 else i // 9) for i in range(4000)]
    states += [(i % 11 if i % 3 else 5, "ab"[i % 2] if i % 5 else None, i // 50 % 2 or None) for i in range(900)]
    lines = made_up_lines(spark, [{"id": i, "name": n, "age": a} for i, n, a in states] + ["", "{", {"id": None, "name": "a"}])
    for _ in range(times - 1):
        lines = lines.unionByName(lines)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = accounts.versions(lines.repartition(4)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    walked = [(*s, START + timedelta(seconds=i // 3)) for i, s in enumerate(states) for _ in range(times)]
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(plain_versions(walked), key=lambda r: r[:2])


def test_no_lines_give_no_versions(spark):
    assert accounts.versions(made_up_lines(spark, ["{", ""])).collect() == []
    assert accounts.versions(made_up_lines(spark, ["{"]).where("false")).collect() == []


def test_linked_accounts_equal_union_find(spark):
    emails = [(i, f"step{i}@x.org") for i in range(40)] + [(i + 1, f" Step{i}@X.org  ") for i in range(40)]  # a chain
    emails += [(i, "office@x.org") for i in range(100, 400)] + [(500, "ÄB@x.org"), (501, "äb@x.org"), (502, " "), (503, None), (300, "last@x.org"), (7000, "last@x.org")]
    lines = made_up_lines(spark, [{"id": i, "email": e} for i, e in emails] + [{"id": "9", "email": "office@x.org"}, {"id": 2**40, "email": "office@x.org"}, "", "{"])
    group = {i: i for i, e in emails if e and e.strip(" ")}

    def find(i):
        return i if group[i] == i else find(group[i])

    same = defaultdict(list)
    for i, e in emails:
        if e and e.strip(" "):
            same[e.strip(" ").replace("S", "s").replace("X", "x").replace("B", "b")].append(i)
    for ids in same.values():
        for i in ids:
            a, b = sorted((find(ids[0]), find(i)))
            group[b] = a
    sizes = Counter(map(find, group))
    assert sorted(map(tuple, accounts.linked_accounts(lines).collect())) == sorted((i, find(i), sizes[find(i)]) for i in group)


def test_erasure_keeps_other_lines_and_sets_unreadable_ones_aside(spark):
    values = [{"id": 1}, {"id": 2, "name": "B"}, '{"id": "1"}', '{"id": "01"}', "{", "  ", {"name": "?"}, {"id": 3}, {"id": 1.0}]
    lines = made_up_lines(spark, values)
    requests = spark.createDataFrame([(1,), (1,), (None,)], "user bigint")
    root = new_dir(spark, "test")
    for _ in range(2):
        kept = accounts.erase_users(lines, requests, root)
        assert sorted(r.line_id for r in kept.collect()) == [1, 7]
        assert sorted(r.line_id for r in accounts.lines_for_review(spark, root).collect()) == [3, 4, 6, 8]
        assert [r.value for r in read_text_folder(spark, f"{root}/files").collect()] == ['{"id": 2, "name": "B"}', '{"id": 3}']


def one_slip(a, b):
    if abs(len(a) - len(b)) == 1:
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    if len(a) != len(b):
        return False
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]


def test_name_corrections_equal_a_comparison_of_all_names(spark):
    made_up = ["Anna"] * 5 + ["Ana"] * 3 + ["Anan", "Naan", "A", "B", "B", "ab", "ba", "ba", "", None, "Änna", "😀nna", "x" * 3000, "x" * 3000, "x" * 2999 + "y", "x" * 3001, "abcd", "badc"]
    counts = Counter(n for n in made_up if n)
    near = defaultdict(list)
    for a, b in combinations(counts, 2):
        if one_slip(a, b):
            near[a].append(b)
            near[b].append(a)
    want = []
    for name, others in near.items():
        best = min(others, key=lambda n: (-counts[n], n))
        if counts[best] > counts[name]:
            want.append((name, counts[name], best, counts[best]))
    names = spark.createDataFrame([(n,) for n in made_up], "name string")
    assert sorted(map(tuple, corrections.name_corrections(names).collect())) == sorted(want)


def test_folder_scan_reads_every_file_below_and_names_it(spark):
    folder = new_dir(spark, "test")
    names = ["top.jsonl", "a b/c+d%20/é.jsonl", "landing/dt=2026-01-02/x.jsonl", "landing/dt=2026-01-02/deep/er/y.jsonl"]
    rows = [(name, i, value) for name in names for i, value in enumerate(['{"id": 7, "name": "N"}', " ", "[1]", '{"id": "7", "age": 3}'])]
    assert write_line_files(spark.createDataFrame(rows, "file_name string, line_no int, value string"), folder) == 16
    want = [(n, *r) for n in names for r in [(None, 7, "N"), (None, None, None), (3, None, None)]]
    got = read_json_lines(spark, folder, USER_RECORD, file_name="file_name")
    assert got.columns == ["file_name", "age", "id", "name"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    inferred = read_json_lines(spark, folder, file_name="from")
    assert inferred.columns == ["from", "_corrupt_record", "age", "id", "name"] and inferred.count() == 12
    assert read_json_lines(spark, folder, USER_RECORD).count() == 12
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_json_lines(spark, os.path.join(folder, "missing"), USER_RECORD)


def test_line_files_stay_below_their_folder(spark):
    with pytest.raises(Exception, match="leads out of the folder"):
        write_line_files(spark.createDataFrame([("../x", 1, "")], "file_name string, line_no int, value string"), new_dir(spark, "test"))
