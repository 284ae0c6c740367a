"""Run a job from the command line (for example under spark-submit).

    python -m tillstar <job> <source_folder> [--out FOLDER] [--show N]

``job`` is any function of ``tillstar.jobs`` (a report, ``warehouse_rebuild``,
``stage_sources``, ...) or ``validate_sources``, the same as ``source_validation``. Report results are written as
Parquet under ``--out`` when given, else shown. It writes its
report and exits with status 1 when any source rule failed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillstar import jobs
from tillstar.plans import pipeline
from tillstar.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillstar")
    parser.add_argument("job")
    parser.add_argument("source_folder")
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=50)
    args = parser.parse_args(argv)
    spark = get_session()
    if args.job in ("validate_sources", "source_validation"):
        st = jobs.star(spark, args.source_folder)
        try:
            path, _ = pipeline.validate_sources(st.src, st.cfg, st.small, args.out)
        except pipeline.SourceValidationError as err:
            print(err, file=sys.stderr)
            return 1
        print(f"all source rules passed; report in {path}")
        return 0
    fn = getattr(jobs, args.job, None)
    if fn is None or not callable(fn):
        parser.error(f"unknown job {args.job}")
    params = inspect.signature(fn).parameters
    if "out" in params:
        result = fn(spark, args.source_folder, args.out)
        result.show(args.show, truncate=False)
    else:
        result = fn(spark, args.source_folder)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
