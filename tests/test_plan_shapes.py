"""Physical plans: native jobs stay in the JVM, aggregates combine map-side,
and scans read only the columns a job needs."""

import re

from rowsmith.plans import audits, corrections, documents, landed, users


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_jobs_have_no_python_step(spark, sf001):
    for job in (users.prefixed_users, users.record_lines, landed.row_texts, landed.prefixed_names_sql):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_mean_aggregates_before_the_exchange(spark, sf001):
    plan = _plan(users.user_mean_age(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(landed.ages_sql(spark, sf001))
    read = plan[plan.index("ReadSchema:"):]
    # The line text, plus the line id when a small scan is spread by it.
    assert "value:string" in read
    assert "file_name" not in read and "line_no" not in read and "landed_at" not in read


def test_document_preview_pushes_the_id_cutoff(spark, sf001):
    plan = _plan(documents.document_preview(spark, sf001))
    assert "PushedFilters: [IsNotNull(doc_id), LessThanOrEqual(doc_id" in plan


def test_line_preview_reads_lines_below_a_cutoff(spark, sf001):
    plan = _plan(landed.columns_preview(spark, sf001))
    assert "LessThanOrEqual(line_id" in plan


def test_spellings_combine_map_side(spark, sf001):
    plan = _plan(audits.user_name_spellings(spark, sf001))
    # Both phases aggregate partially before their exchange; nothing collects a list.
    assert plan.count("partial_count") >= 2 and "collect_list" not in plan


def test_resent_lines_are_counted_before_any_exchange(spark, sf001):
    plan = _plan(audits.resent_lines(spark, sf001))
    assert "Join" not in plan and "partial_count" in plan


def test_lines_are_parsed_once(spark, sf001):
    for job in (landed.records, landed.ages_sql, landed.inferred_schema):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") + plan.count("JsonToStructs") <= 1


def test_forms_of_names_are_sorted_once_and_fill_no_hash_table(spark, sf001):
    plan = _plan(corrections.user_name_corrections(spark, sf001))
    assert plan.count("hashpartitioning(form#") == 1
    assert not re.search(r"HashAggregate\(keys=\[[^]]*\bform#", plan)
