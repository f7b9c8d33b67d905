"""Small landing zones built inside tests."""
from __future__ import annotations

import json
from datetime import datetime, timezone

from intake.contract import Contract
from intake.plans.lake import CONTROL_SCHEMAS, REGISTRY
from intake.sources.landing import LandingZone

WHEN = datetime(2026, 3, 1, 12, 0, tzinfo=timezone.utc)


def landing(spark, files: dict[str, list[str]], start_id: int = 1) -> LandingZone:
    """A landing zone from {path: [lines]}; a path mapped to [] is an empty file."""
    frows, lrows = [], []
    for i, (path, lines) in enumerate(files.items(), start=start_id):
        name = path.rsplit("/", 1)[-1]
        frows.append((i, path, name, sum(len(x) + 1 for x in lines), WHEN))
        lrows += [(i, n, text) for n, text in enumerate(lines, start=1)]
    f = spark.createDataFrame(frows, "file_id bigint, file_path string, file_name string, file_size bigint, "
                                     "modified_at timestamp")
    lines = spark.createDataFrame(lrows, "file_id bigint, line_no bigint, line string")
    return LandingZone(f, lines)


def job_folder(spark, base: str, files: dict[str, list[str]], contracts: list[Contract], processed: list[tuple[str, str]] = ()) -> str:
    """The tables that jobs run over, written below ``base``; ``processed`` names (dataset, path) pairs in the registry."""
    zone = landing(spark, files)
    zone.files.write.parquet(f"{base}/landing_files.parquet")
    zone.lines.write.parquet(f"{base}/feed_lines.parquet")
    spark.createDataFrame([(i, c.dataset, 1, c.file_format, WHEN, json.dumps(c.raw)) for i, c in enumerate(contracts)],
                          "contract_id bigint, dataset string, version int, file_format string, valid_from timestamp, contract_json string"
                          ).write.parquet(f"{base}/feed_contracts.parquet")
    spark.createDataFrame([(d, p, p, 1, WHEN, WHEN, "earlier", "PROCESSED") for d, p in processed], CONTROL_SCHEMAS[REGISTRY]
                          ).write.parquet(f"{base}/file_registry.parquet")
    return base


def contract(**doc) -> Contract:
    base = {
        "dataset": "people",
        "file_format": "delimited",
        "landing_path": "landing/people/",
        "archive_path": "archive/people/",
        "target": {"catalog": "lake", "schema": "raw", "bronze_table": "people_bronze",
                   "silver_table": "people_silver", "quarantine_table": "people_quarantine"},
        "schema": [
            {"name": "id", "type": "string", "nullable": False},
            {"name": "age", "type": "int"},
            {"name": "tier", "type": "string"},
            {"name": "seen_at", "type": "timestamp"},
        ],
        "validations": [
            {"rule": "range", "col": "age", "min": 0, "max": 120},
            {"rule": "in", "col": "tier", "values": ["A", "B"]},
        ],
        "ingestion": {"write_mode": "append", "dedup_keys": ["id"], "dedup_order_col": "seen_at"},
    }
    base.update(doc)
    return Contract.from_json(json.dumps(base))
