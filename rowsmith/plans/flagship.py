"""Standalone entry job: prefixed user names through SQL.

Run it as ``python -m rowsmith.plans.flagship <base folder> [--out FOLDER]``.
It opens its own session, exposes the scanned users as view ``user``,
registers ``prefix_name`` and answers
``SELECT id, prefix_name(name) AS prefixed, age FROM user``; the result is
written as Parquet when ``--out`` is given, else its first rows are shown.
The session is closed at the end.
"""

from __future__ import annotations

import argparse
import sys

from rowsmith.plans.users import prefixed_users
from rowsmith.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("base", help="folder holding user_rows.parquet")
    parser.add_argument("--out", help="folder to write the result to (must be new)")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)
    spark = build_session("rowsmith-prefixed-users", args.master)
    try:
        result = prefixed_users(spark, args.base)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
