"""Run extract, normalize and load once: python -m relform LANDING STAGING MODEL DATABASE."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from relform.plans.jobs import refresh_from_workbooks
from relform.session import configure
from relform.sources.workbooks import read_landed_files


def main() -> None:
    parser = argparse.ArgumentParser(prog="relform", description="Refresh the crash model from landed workbooks.")
    parser.add_argument("landing", help="folder of .xlsx files")
    parser.add_argument("staging", help="path of the staging table")
    parser.add_argument("model", help="folder of the table set that the six model tables make up")
    parser.add_argument("database", help="target database in the session's catalog")
    args = parser.parse_args()
    spark = configure(SparkSession.builder.appName("relform")).getOrCreate()
    run = refresh_from_workbooks(spark, read_landed_files(spark, args.landing), args.staging, args.model, args.database)
    print(run.status)
    run.counts.show()


if __name__ == "__main__":
    main()
