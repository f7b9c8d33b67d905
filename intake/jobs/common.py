"""Shared set-up for jobs that run over a folder of landing and control tables.

A job folder holds ``feed_contracts``, ``landing_files``, ``feed_lines``,
``file_registry`` and ``audit_log`` as Parquet.  Loads write into a fresh
lake under the session's shared checkpoint folder, seeded with the folder's
registry (and audit log where a job asks for it), so every job starts from
the same recorded state.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from intake.contract import Contract, load_contracts
from intake.plans import ingest
from intake.plans.lake import AUDIT, REGISTRY, Lake
from intake.sources.landing import LandingZone


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contract_versions(spark: SparkSession, folder: str) -> list[Contract]:
    """Every contract version that can be used."""
    return [c for c in load_contracts(table(spark, folder, "feed_contracts"), current_only=False) if not c.problem]


def current_contracts(spark: SparkSession, folder: str) -> list[Contract]:
    """The current contract of each dataset, where it can be used."""
    return [c for c in load_contracts(table(spark, folder, "feed_contracts")) if not c.problem]


def contract_for(spark: SparkSession, folder: str, dataset: str) -> Contract:
    for c in current_contracts(spark, folder):
        if c.dataset == dataset:
            return c
    raise KeyError(dataset)


@dataclass
class Workspace:
    spark: SparkSession
    folder: str
    contracts: list[Contract]
    landing: LandingZone
    lake: Lake

    def landing_now(self) -> LandingZone:
        """The landing zone as it is after earlier archive moves of this lake."""
        archived = self.lake.control("ingestion_archive")
        return LandingZone(self.landing.files, self.landing.lines, archived)

    def run(self, **kw) -> ingest.BatchResult:
        return ingest.run(self.spark, self.landing_now(), self.contracts, self.lake, **kw)

    def contract(self, dataset: str) -> Contract:
        return next(c for c in self.contracts if c.dataset == dataset)


def workspace(spark: SparkSession, folder: str, *, seed_registry: bool = True, seed_audit: bool = False,
              write_budget: int | None = None, contracts: DataFrame | None = None) -> Workspace:
    """A new lake beside the folder's landing zone; ``contracts`` may stand in for the folder's contract table."""
    lake = Lake.fresh(spark, write_budget=write_budget)
    if seed_registry:
        lake.seed_control(REGISTRY, table(spark, folder, "file_registry"))
    if seed_audit:
        lake.seed_control(AUDIT, table(spark, folder, "audit_log"))
    lake.writes = 0
    return Workspace(spark, folder, load_contracts(table(spark, folder, "feed_contracts") if contracts is None else contracts),
                     LandingZone.from_folder(spark, folder), lake)


def per_dataset(contracts: list[Contract], fn, workers: int = 4) -> list:
    """``fn(contract)`` for each contract, run side by side: datasets are independent Spark jobs."""
    if not contracts:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(contracts)))) as pool:
        return list(pool.map(fn, contracts))
