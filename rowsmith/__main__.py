"""Run one job from the command line and show or save its result.

    python -m rowsmith list
    python -m rowsmith JOB BASE [--out FOLDER] [--master local[4]]

BASE is the folder holding the input tables as ``<name>.parquet``. With
``--out`` the result is written there as Parquet (the folder must be new);
otherwise its first rows are printed. The session is opened and closed here.
"""

from __future__ import annotations

import argparse
import sys

from rowsmith.plans import accounts, activity, audits, corrections, documents, landed, lists, parts, users
from rowsmith.session import build_session

JOBS = {
    "distribute-names": lists.distribute_names,
    "names-to-text": lists.names_to_text_folder,
    "ints-add-two": lists.ints_add_two,
    "ints-to-null": lists.ints_to_null,
    "map-ints": lists.map_ints,
    "user-columns": users.select_user_columns,
    "user-view-replace": users.view_replace,
    "typed-records": users.typed_records,
    "mean-age": users.user_mean_age,
    "age-state": users.age_state,
    "user-preview": users.user_preview,
    "record-lines": users.record_lines,
    "prefixed-users": users.prefixed_users,
    "name-keys": users.registered_scalar_function,
    "longest-name": users.registered_aggregate_function,
    "inferred-schema": landed.inferred_schema,
    "scan-inferred": landed.scan_with_inferred_schema,
    "load-users": landed.load_users_table,
    "ages-sql": landed.ages_sql,
    "select-all-sql": landed.select_all_sql,
    "line-preview": landed.columns_preview,
    "prefixed-names-sql": landed.prefixed_names_sql,
    "mean-age-sql": landed.mean_age_sql,
    "typed-lines": landed.typed_lines,
    "row-texts": landed.row_texts,
    "ages-by-position": landed.ages_by_position,
    "prefixed-names-text": landed.prefixed_names_text_folder,
    "deliver-lines": landed.callback_delivery,
    "quarantine": landed.quarantine,
    "ingest": landed.ingest_users,
    "document-preview": documents.document_preview,
    "word-counts": documents.word_counts,
    "current-users": accounts.current_users,
    "user-versions": accounts.user_versions,
    "linked-accounts": accounts.user_linked_accounts,
    "daily-growth": activity.user_daily_growth,
    "retention": activity.user_retention,
    "sessions": activity.user_sessions,
    "name-corrections": corrections.user_name_corrections,
    "region-top-parts": parts.region_top_parts,
    "name-spellings": audits.user_name_spellings,
    "late-files": audits.late_files,
    "resent-lines": audits.resent_lines,
}


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if args[:1] == ["list"]:
        for name, fn in JOBS.items():
            print(f"{name:22s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    parser = argparse.ArgumentParser(prog="python -m rowsmith", description="Run one rowsmith job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base", help="folder holding the input tables")
    parser.add_argument("--out", help="new folder to write the result to as Parquet")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    parsed = parser.parse_args(args)
    spark = build_session(f"rowsmith-{parsed.job}", parsed.master)
    try:
        result = JOBS[parsed.job](spark, parsed.base)
        if parsed.out:
            result.write.mode("errorifexists").parquet(parsed.out)
        else:
            result.show(truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
