"""The service-level gate as a command: check the latest five minutes of scraped
samples, write the result, and exit non-zero when any cluster fails.

usage: python -m watchmetrics.plans.gate <tables folder> <result folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from watchmetrics.operators.slo import sli_gate
from watchmetrics.sources.tables import read_table


def run_gate(spark: SparkSession, tables: str, result_path: str) -> bool:
    """Write the per-cluster gate result as JSON to ``result_path``; True when all pass."""
    result = sli_gate(read_table(spark, tables, "metric_samples"))
    result.coalesce(1).write.mode("overwrite").json(result_path)
    written = spark.read.schema(result.schema).json(result_path)
    return written.where("NOT passed").limit(1).count() == 0


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("sli-gate").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    ok = run_gate(spark, argv[0], argv[1])
    print("SLI gate:", "passed" if ok else "failed")
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
