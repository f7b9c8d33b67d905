"""The landing zone: delivered files held as a file table and a line table.

``files`` has one row per delivered file (``file_id``, ``file_path``,
``file_name``, ``file_size``, ``modified_at``); ``lines`` has one row per
physical line (``file_id``, ``line_no``, ``line``), so a file's bytes are its
lines in ``line_no`` order, each followed by a line break.  Text is held
decoded, which is how a contract's ``encoding`` is honoured.

A load *lists* a file when it lies directly in a contract's landing folder,
its name does not start with ``_`` or ``.``, and it has content.  A *pending*
file is listed and has no PROCESSED registry row for its dataset and exact
path.  Files moved to an archive leave the listing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intake.contract import Contract

# Reasons a landing file is never listed, in the order they are tested.
NO_CONTRACT = "NO_CONTRACT"
SUBFOLDER = "SUBFOLDER"
HIDDEN_NAME = "HIDDEN_NAME"
EMPTY = "EMPTY"


@dataclass
class LandingZone:
    files: DataFrame
    lines: DataFrame
    archived: DataFrame | None = None  # file_id of files moved to an archive
    root: str | None = None  # of the folder tree that holds the files, if they are real ones

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, archived: DataFrame | None = None) -> "LandingZone":
        """Landing zone stored as ``landing_files`` and ``feed_lines`` Parquet tables in ``folder``."""
        return cls(
            files=spark.read.parquet(f"{folder}/landing_files.parquet"),
            lines=spark.read.parquet(f"{folder}/feed_lines.parquet"),
            archived=archived,
        )

    def current_files(self) -> DataFrame:
        files = self.files
        if self.archived is not None:
            files = files.join(self.archived.select("file_id").distinct(), "file_id", "left_anti")
        return files

    def line_stats(self, files: DataFrame | None = None) -> DataFrame:
        """Per file with content: first line number and number of lines (partial aggregation).

        With ``files`` only those files are returned.
        """
        stats = self.lines.groupBy("file_id").agg(
            F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("line_count")
        )
        # Joined after the aggregation, so that no task gets all lines of a large file; Spark filters the lines first if ``files`` is small.
        return stats if files is None else stats.join(files.select("file_id"), "file_id", "left_semi")

    def _by_location(self, contracts: list[Contract]) -> DataFrame:
        """Current files with their dataset and the first name or folder reason that excludes them."""
        folder = F.regexp_extract("file_path", r"^(.*/)", 1)
        direct = _match(folder, contracts, exact=True)
        below = _match(folder, contracts, exact=False)
        reason = (
            F.when(below.isNull(), F.lit(NO_CONTRACT))
            .when(direct.isNull(), F.lit(SUBFOLDER))
            .when(F.col("file_name").startswith("_") | F.col("file_name").startswith("."), F.lit(HIDDEN_NAME))
        )
        return self.current_files().withColumn("dataset", below).withColumn("reason", reason)

    def classified(self, contracts: list[Contract]) -> DataFrame:
        """Every current landing file with its dataset (if any) and why it is not listed (NULL if listed)."""
        files = self._by_location(contracts).join(self.line_stats(), "file_id", "left")
        reason = F.coalesce(F.col("reason"), F.when(F.col("first_line_no").isNull(), F.lit(EMPTY)))
        return files.withColumn("reason", reason)

    def candidates(self, contracts: list[Contract], registry: DataFrame | None = None) -> DataFrame:
        """Files that a load picks up if they have content, by their names and folders alone."""
        found = self._by_location(contracts).where(F.col("reason").isNull()).drop("reason")
        return found if registry is None else found.join(processed_paths(registry), ["dataset", "file_path"], "left_anti")

    def listed(self, contracts: list[Contract], registry: DataFrame | None = None) -> DataFrame:
        """Files a load would pick up: file_id, dataset, file_path, file_name, file_size, modified_at,
        first_line_no, line_count.

        With ``registry``, files it records as processed are left out before
        any line is read, so only candidate files' lines are aggregated.
        """
        candidates = self.candidates(contracts, registry)
        return candidates.join(self.line_stats(candidates), "file_id").select(
            "file_id", "dataset", "file_path", "file_name", "file_size", "modified_at",
            "first_line_no", "line_count")


def _match(folder: Column, contracts: list[Contract], *, exact: bool) -> Column:
    """Dataset whose landing folder is ``folder`` (exact) or an ancestor of it.

    Contracts are few, so matching is a CASE expression evaluated in the scan:
    no join, no shuffle.  Deeper landing folders are tried first.
    """
    expr = None
    for c in sorted(contracts, key=lambda c: -len(c.landing_path)):
        cond = (folder == F.lit(c.landing_path)) if exact else folder.startswith(c.landing_path)
        expr = F.when(cond, F.lit(c.dataset)) if expr is None else expr.when(cond, F.lit(c.dataset))
    return expr if expr is not None else F.lit(None).cast("string")


def processed_paths(registry: DataFrame) -> DataFrame:
    """(dataset, file_path) pairs with at least one PROCESSED registry event."""
    return registry.where(F.col("status") == "PROCESSED").select("dataset", "file_path").distinct()


def redelivered_files(listed: DataFrame, registry: DataFrame) -> DataFrame:
    """Listed files that were modified after the registry last recorded them as processed."""
    last = registry.where(F.col("status") == "PROCESSED").groupBy("dataset", "file_path").agg(F.max("processed_at").alias("_last"))
    return listed.join(last, ["dataset", "file_path"]).where(F.col("modified_at") > F.col("_last")).drop("_last")


def pending(listed: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Listed files without a PROCESSED registry row for the same dataset and exact path.

    ``LandingZone.listed(contracts, registry)`` gives the same files and reads fewer lines.
    """
    if registry is None:
        return listed
    return listed.join(processed_paths(registry), ["dataset", "file_path"], "left_anti")
