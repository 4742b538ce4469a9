"""Run one job from the command line: ``python -m playpulse JOB TABLES_DIR``.

The result is shown (``--show N`` rows) or written as parquet (``--out``).
Without ``--master`` the session comes from the environment, as under
``spark-submit``; ``--local N`` starts a local session with N cores.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from playpulse import jobs
from playpulse.config import RECOMMENDED_CONF, local_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playpulse", description="Run one warehouse job over a folder of raw tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--out", help="write the result as parquet to this new folder instead of printing it")
    parser.add_argument("--local", type=int, help="start a local session with this many cores")
    args = parser.parse_args(argv)

    if args.local:
        spark = local_session(cores=args.local, shuffle_partitions=args.local)
    else:
        builder = SparkSession.builder.appName(f"playpulse-{args.job}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
