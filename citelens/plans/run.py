"""Run one job from the command line and store its result as Parquet.

    spark-submit citelens/plans/run.py JOB INPUT_FOLDER OUTPUT_PATH

``JOB`` is the name of a ``*_job`` function in the jobs modules (without the
suffix), e.g. ``score_quarterly``, ``record_features`` or ``trend_report``;
``INPUT_FOLDER`` holds the input tables as ``<table>.parquet``.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from citelens.plans import jobs_features, jobs_pages, jobs_records, jobs_streams

MODULES = (jobs_features, jobs_records, jobs_pages, jobs_streams)


def job_names() -> list[str]:
    return sorted(n[:-4] for m in MODULES for n in dir(m) if n.endswith("_job"))


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}; known: {', '.join(job_names())}")


def main(argv: list[str]) -> None:
    if len(argv) != 4:
        raise SystemExit(__doc__)
    _, name, folder, output = argv
    spark = SparkSession.builder.appName(f"citelens-{name}").getOrCreate()
    find_job(name)(spark, folder).write.mode("overwrite").parquet(output)


if __name__ == "__main__":
    main(sys.argv)
