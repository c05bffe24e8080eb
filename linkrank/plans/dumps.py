"""The whole ranking from raw dump files, and its command-line entry point.

``rank_dump_files(spark, input_path, output_root)`` scans every dump file
under ``input_path`` into page records (a splittable scan), then runs the
ranking job: ``outlinks/``, ``n/``, ``iter1/`` and ``iter8/`` are written
under ``output_root``.

Command line::

    python -m linkrank.plans.dumps INPUT_PATH OUTPUT_ROOT

exits with status 0 on success and 1 when any stage fails.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.wiki import rank_wiki
from linkrank.sources.dumps import records_with_ids, scan_tagged_records


def rank_dump_files(spark: SparkSession, input_path: str, output_root: str) -> DataFrame:
    """Rank the pages of the dump files at ``input_path``; return both reports."""
    records = records_with_ids(scan_tagged_records(spark, input_path))
    return rank_wiki(records, output_root)


def main(argv: list[str] | None = None) -> int:
    """Run ``rank_dump_files`` for ``INPUT_PATH OUTPUT_ROOT``; return the exit status."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: python -m linkrank.plans.dumps INPUT_PATH OUTPUT_ROOT", file=sys.stderr)
        return 2
    from linkrank.session import build_session
    spark = build_session()
    try:
        rows = rank_dump_files(spark, args[0], args[1]).count()
    except Exception as exc:
        print(f"ranking failed: {exc}", file=sys.stderr)
        return 1
    print(f"report rows: {rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
