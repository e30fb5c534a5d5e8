"""Every job with expected-result SQL equals that SQL on the stored tables."""

import pytest

from rowsmith.plans import audits, documents, landed, lists, users
from tests.conftest import assert_matches_sql, duck

JOBS = [
    (lists.distribute_names, lists.NAME_LIST_SQL, False),
    (lists.names_to_text_folder, lists.NAME_LIST_LINES_SQL, False),
    (lists.ints_add_two, lists.INTS_PLUS_TWO_SQL, True),
    (lists.ints_to_null, lists.INTS_AS_NULL_SQL, False),
    (lists.map_ints, lists.INTS_PARITY_SQL, False),
    (users.select_user_columns, users.USER_COLUMNS_SQL, False),
    (users.view_replace, users.USER_ID_NAME_SQL, False),
    (users.typed_records, users.USER_TYPED_RECORDS_SQL, False),
    (users.user_mean_age, users.USER_MEAN_AGE_SQL, False),
    (users.age_state, users.USER_AGE_STATE_SQL, False),
    (users.user_preview, users.USER_PREVIEW_SQL, True),
    (users.record_lines, users.USER_RECORD_LINES_SQL, False),
    (users.prefixed_users, users.USER_PREFIXED_SQL, False),
    (users.registered_aggregate_function, users.USER_LONGEST_NAME_SQL, False),
    (landed.inferred_schema, landed.LANDED_INFERRED_SCHEMA_SQL, False),
    (landed.load_users_table, landed.LANDED_USERS_SQL, False),
    (landed.ages_sql, landed.LANDED_AGES_SQL, False),
    (landed.select_all_sql, landed.LANDED_RECORD_COLUMNS_SQL, False),
    (landed.columns_preview, landed.LANDED_COLUMNS_PREVIEW_SQL, False),
    (landed.prefixed_names_sql, landed.LANDED_PREFIXED_NAMES_SQL, False),
    (landed.mean_age_sql, landed.LANDED_MEAN_AGE_SQL, False),
    (landed.typed_lines, landed.LANDED_TYPED_LINES_SQL, False),
    (landed.row_texts, landed.LANDED_ROW_TEXTS_SQL, False),
    (landed.ages_by_position, landed.LANDED_AGES_AS_INT_SQL, False),
    (landed.prefixed_names_text_folder, landed.LANDED_PREFIXED_NAME_LINES_SQL, False),
    (landed.callback_delivery, landed.LANDED_LINE_VALUES_SQL, False),
    (landed.quarantine, landed.LANDED_REJECTED_LINES_SQL, False),
    (landed.ingest_users, landed.LANDED_ACCEPTED_USERS_SQL, False),
    (documents.document_preview, documents.DOCUMENT_PREVIEW_SQL, False),
    (audits.user_name_spellings, audits.USER_NAME_SPELLINGS_SQL, False),
    (audits.late_files, audits.LATE_FILES_SQL, False),
    (audits.resent_lines, audits.RESENT_LINES_SQL, False),
]


def test_late_files_at_larger_scale(spark, data_root):
    import os

    base = os.path.join(data_root, "sf0.1")
    assert_matches_sql(audits.late_files(spark, base), audits.LATE_FILES_SQL, base)


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, sf001, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sql, sf001, ordered)


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql, ordered):
    assert_matches_sql(job(spark, odd), sql, odd, ordered)


def test_ingest_and_quarantine_cover_every_non_blank_line(spark, sf001):
    root = landed.new_dir(spark, "t_ingest")
    landed.ingest_users(spark, sf001, out=root)
    n_users = landed.users_of(spark, root).count()
    n_rejected = landed.quarantine_of(spark, root).count()
    recs = landed.records(spark, sf001).count()
    assert n_users + n_rejected == recs


def test_ingest_rerun_after_failure_is_clean(spark, sf001):
    root = landed.new_dir(spark, "t_rerun")
    # A failed run that wrote files but never committed stays invisible.
    landed.records(spark, sf001).write.parquet(f"{root}/validated/v=00000000000000000001-deadbeef")
    users_once = landed.ingest_users(spark, sf001, out=root).count()
    users_twice = landed.ingest_users(spark, sf001, out=root).count()
    assert users_once == users_twice == landed.users_of(spark, root).count()


def test_inferred_schema_of_landed_lines(spark, sf001):
    rows = {r.field: (r.position, r.type) for r in landed.inferred_schema(spark, sf001).collect()}
    assert [f for f, _ in sorted(rows.items(), key=lambda kv: kv[1][0])] == sorted(rows)
    assert rows["_corrupt_record"][1] == "STRING"
    assert rows["tags"][1] == "ARRAY<STRING>"
    assert rows["age"][1] == "STRING"  # ages appear as integers, floats and strings


def test_scan_inferred_one_row_per_non_blank_line(spark, sf001):
    scanned = landed.scan_with_inferred_schema(spark, sf001)
    assert scanned.count() == landed.records(spark, sf001).count()


def test_longest_name_aggregate(spark, sf001):
    got = users.registered_aggregate_function(spark, sf001).first()["longest_name"]
    names = [r.name for r in users.user_rows(spark, sf001).collect() if r.name is not None]
    want = min((n for n in names if len(n) == max(len(x) for x in names)))
    assert got == want


def test_name_key_function(spark, sf001):
    out = users.registered_scalar_function(spark, sf001)
    assert out.columns == ["id", "name", "name_key"]
    for r in out.limit(200).collect():
        assert r.name_key == users.name_key(r.name)
    assert users.name_key("  Renée  Ann\t") == "renée ann"


def _assert_scan_equals_json_read(spark, base):
    """Brute-force check: the same lines written as a JSON Lines file and read
    by Spark's own JSON reader give the same schema and rows."""
    from rowsmith.session import new_dir

    path = new_dir(spark, "t_jsonl")
    landed.landed_lines(spark, base).select("value").coalesce(1).write.text(path)
    # Spark refuses queries on a raw JSON scan that touch only the corrupt
    # record column, so the read is materialised first.
    native = spark.read.json(path).cache()
    ours = landed.scan_with_inferred_schema(spark, base).drop("line_id")
    assert ours.schema == native.schema
    assert ours.count() == native.count()
    assert ours.exceptAll(native).count() == 0 and native.exceptAll(ours).count() == 0
    native.unpersist()


def test_scan_inferred_equals_a_schema_less_json_read(spark, sf001):
    _assert_scan_equals_json_read(spark, sf001)


def test_scan_inferred_equals_a_schema_less_json_read_odd(spark, odd):
    _assert_scan_equals_json_read(spark, odd)


def test_names_folder_keeps_list_order_across_files(spark, sf001):
    """The part files, read in name order and joined, are exactly the list in
    position order, each element followed by a line break ('null' for null)."""
    import glob
    import os
    from urllib.parse import urlparse

    from rowsmith.session import new_dir

    out = new_dir(spark, "t_names_order")
    lists.names_to_text_folder(spark, sf001, out=out, num_partitions=5)
    folder = urlparse(out).path if "://" in out else out
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert len(parts) == 5
    written = "".join(open(p, encoding="utf-8").read() for p in parts)
    names = duck(sf001).execute("SELECT value FROM name_list ORDER BY pos").fetchall()
    assert written == "".join(("null" if v is None else v) + "\n" for (v,) in names)


def test_fetch_in_order_streams_rows_by_position(spark, sf001):
    rows = list(lists.fetch_in_order(lists.ints_add_two(spark, sf001).repartition(5)))
    positions = [r.pos for r in rows]
    assert positions == sorted(positions)
    assert len(rows) == duck(sf001).execute("SELECT count(*) FROM int_list").fetchone()[0]


def test_late_files_do_not_depend_on_the_session_time_zone(spark, data_root):
    import os

    base = os.path.join(data_root, "sf0.1")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_matches_sql(audits.late_files(spark, base), audits.LATE_FILES_SQL, base)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
