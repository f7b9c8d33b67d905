"""Run a load from the command line.

    python -m intake <folder> [--dataset NAME] [--lake ROOT] [--no-archive]
    spark-submit --py-files intake.zip -m intake <folder> ...

``folder`` holds the landing and control tables (``feed_contracts``,
``landing_files``, ``feed_lines``, ``file_registry``) or, with
``--directory ROOT``, contracts come from ``folder`` and files from a real
landing folder tree under ROOT.  The per-file outcome is printed; the exit
code is 1 when any file failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from intake.contract import load_contracts
from intake.jobs.common import table
from intake.plans import ingest
from intake.plans.lake import AUDIT, REGISTRY, Lake
from intake.sources.folder import landing_from_directory
from intake.sources.landing import LandingZone


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="intake", description="Load pending feed files by contract.")
    parser.add_argument("folder", help="folder with feed_contracts (and landing tables unless --directory)")
    parser.add_argument("--dataset", help="run mode ONE for this dataset (exact name); default: all")
    parser.add_argument("--lake", help="lake root; default: a new folder under the checkpoint folder")
    parser.add_argument("--directory", help="read delivered files from this landing folder tree")
    parser.add_argument("--no-archive", action="store_true", help="do not archive loaded files")
    parser.add_argument("--seed-control", action="store_true",
                        help="start a new lake's registry and audit from the folder's tables")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("intake").getOrCreate()
    contracts = load_contracts(table(spark, args.folder, "feed_contracts"))
    lake = Lake(spark, args.lake) if args.lake else Lake.fresh(spark)
    if args.seed_control:
        lake.seed_control(REGISTRY, table(spark, args.folder, "file_registry"))
        lake.seed_control(AUDIT, table(spark, args.folder, "audit_log"))
    if args.directory:
        zone = landing_from_directory(spark, args.directory, contracts, lake.registry())
    else:
        zone = LandingZone.from_folder(spark, args.folder)
    landing = LandingZone(zone.files, zone.lines, lake.control("ingestion_archive"), zone.root)
    result = ingest.run(spark, landing, contracts, lake, run_mode="ONE" if args.dataset else "ALL",
                        dataset=args.dataset, archive=not args.no_archive)
    outcomes = result.result().groupBy("dataset", "status").count().orderBy("dataset", "status").collect()
    for dataset, status, files in outcomes:
        print(f"{dataset}: {files} files {status}")
    print("The audit table of the lake has a row for each file.")
    print(f"lake: {lake.root}")
    return 1 if result.failed else 0


if __name__ == "__main__":
    sys.exit(main())
