"""Where loaded data lives: layer tables and control tables as Parquet folders.

Layer tables sit at ``<root>/<catalog>/<schema>/<table>``; control tables at
``<root>/<control_schema>/<name>``.  All control tables are append-only.
Each write has a folder of its own in its table, so writers do not disturb each other.
Plain Parquet has no multi-table transaction, so the file registry's
PROCESSED event is the commit point of a file: :meth:`Lake.read_layer`
shows only rows of the attempt that was processed last for their file.  This hides rows left
by an attempt that stopped half way, and a newer load of a file replaces the older one in all
layers at once.  :meth:`Lake.revise` replaces what a layer holds of some attempts in the same way.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intake.contract import ERRORS_COLUMN, Contract

AUDIT = "ingestion_audit"
ERRORS = "ingestion_errors"
REGISTRY = "ingestion_file_registry"
ARCHIVE = "ingestion_archive"
OUTCOMES = "ingestion_outcomes"
MANIFESTS = "ingestion_manifests"
REASONS = "ingestion_reason_counts"
REASON_TOTALS = "ingestion_reason_totals"
REVISIONS = "ingestion_revisions"
WRITE_COLUMN = "_write_id"  # of rows that a revision wrote; NULL for rows as they were loaded

# The attempts whose rows a layer shows: the last one processed for each file, with its last revision in that layer.
VISIBLE_RUNS_SQL = """
SELECT run_id AS _run_id, write_id AS _write_id
FROM (SELECT max(struct(processed_at, run_id)).run_id AS run_id FROM {registry} WHERE status = 'PROCESSED' GROUP BY dataset, file_path)
LEFT JOIN (SELECT run_id, max(struct(created_at, write_id)).write_id AS write_id FROM {revisions} WHERE layer = '{layer}' GROUP BY run_id)
USING (run_id)
"""

CONTROL_SCHEMAS = {
    AUDIT: T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("valid_count", T.LongType()),
        T.StructField("invalid_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]),
    ERRORS: T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("error_ts", T.TimestampType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]),
    REGISTRY: T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("discovered_at", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
    ]),
    ARCHIVE: T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("archive_dir", T.StringType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("archived_at", T.TimestampType()),
    ]),
    MANIFESTS: T.StructType([
        T.StructField("batch_id", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("first_line_no", T.LongType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]),
    REVISIONS: T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("write_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    REASONS: T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]),
    REASON_TOTALS: T.StructType([
        T.StructField("stream", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("delivered_until", T.TimestampType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    OUTCOMES: T.StructType([
        T.StructField("batch_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("valid_count", T.LongType()),
        T.StructField("invalid_count", T.LongType()),
        T.StructField("silver_count", T.LongType()),
        T.StructField("malformed_lines", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
}


_WRITE_LOCK = threading.Lock()
_MERGE_LOCK = threading.Lock()
_COMMIT_LOCK = threading.Lock()


class LoadInterrupted(RuntimeError):
    """Raised when a write budget set for fault injection is used up."""


class SchemaConflict(ValueError):
    """A column would change type in an existing table."""


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


@dataclass
class Lake:
    spark: SparkSession
    root: str
    control_schema: str = "control"
    table_format: str = "parquet"  # of the layer tables; control tables are Parquet
    write_budget: int | None = None  # fault injection: stop after this many writes
    writes: int = field(default=0)
    _schemas: dict = field(default_factory=dict, repr=False)  # tables this lake wrote, by path

    @classmethod
    def fresh(cls, spark: SparkSession, base: str | None = None, **kw) -> "Lake":
        """A new, empty lake in its own folder under ``base``.

        The default is the session's shared checkpoint folder, else its warehouse folder.
        """
        base = base or checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, f"{base.rstrip('/')}/lake-{uuid.uuid4().hex}", **kw)

    # ----------------------------------------------------------------- paths
    def table_path(self, catalog: str, schema: str, table: str) -> str:
        return f"{self.root}/{catalog}/{schema}/{table}"

    def layer_path(self, contract: Contract, layer: str) -> str:
        t = contract.target
        name = {"bronze": t.bronze_table, "silver": t.silver_table, "quarantine": t.quarantine_table}[layer]
        return self.table_path(t.catalog, t.schema, name)

    def control_path(self, name: str) -> str:
        return f"{self.root}/{self.control_schema}/{name}"

    # ------------------------------------------------------------------ read
    def read_path(self, path: str) -> DataFrame | None:
        self.finish_merges()
        try:
            return self.spark.read.options(mergeSchema="true", recursiveFileLookup="true").format(self.table_format).load(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def control(self, name: str) -> DataFrame:
        """A control table read with its fixed schema (no schema inference)."""
        schema = CONTROL_SCHEMAS[name]
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.control_path(name))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def registry(self) -> DataFrame:
        return self.control(REGISTRY)

    def committed_runs(self, layer: str = "bronze") -> DataFrame:
        """(_run_id, _write_id) of the attempts whose rows ``layer`` shows, one for each processed file."""
        return self.spark.sql(VISIBLE_RUNS_SQL.replace("{layer}", layer), registry=self.registry(), revisions=self.control(REVISIONS))

    def layer_exists(self, contract: Contract, layer: str) -> bool:
        return self.read_path(self.layer_path(contract, layer)) is not None

    def read_layer(self, contract: Contract, layer: str, *, committed_only: bool = True) -> DataFrame | None:
        """A layer table in contract column order; by default only rows of committed attempts."""
        df = self.read_path(self.layer_path(contract, layer))
        if df is None:
            return None
        cols = contract.layer_columns + ([ERRORS_COLUMN] if layer == "quarantine" else [])
        types = {c.name: c.data_type for c in contract.columns}
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types.get(c, T.StringType())).alias(c) for c in [*cols, WRITE_COLUMN]])
        if committed_only:
            shown = self.committed_runs(layer)
            df = df.join(shown, (df._run_id == shown._run_id) & df[WRITE_COLUMN].eqNullSafe(shown[WRITE_COLUMN]), "left_semi")
        return df.select(*cols)

    def revise(self, contract: Contract, runs: DataFrame, layers: dict[str, DataFrame]) -> None:
        """Replace what ``layers`` hold of the attempts ``runs`` (_run_id) by the given rows, in all of them at once.

        The new rows are written first.  One append to the revisions table then shows them instead of the
        old ones, so a stop leaves either all layers as they were or all replaced.
        """
        change = uuid.uuid4().hex
        for layer, rows in layers.items():
            self.write(rows.withColumn(WRITE_COLUMN, F.lit(change)), self.layer_path(contract, layer))
        names = F.explode(F.array(*[F.lit(layer) for layer in layers])).alias("layer")
        self.append_control(REVISIONS, runs.select(F.col("_run_id").alias("run_id"), names, F.lit(change).alias("write_id"),
                                                   F.lit(datetime.now(timezone.utc)).alias("created_at")).coalesce(1))

    def reason_counts(self) -> DataFrame:
        """Quarantined rows per dataset and reason code as they were loaded, summed over committed attempts."""
        committed = self.committed_runs().withColumnRenamed("_run_id", "run_id")
        return self.control(REASONS).join(committed, "run_id", "left_semi").groupBy("dataset", "code").agg(
            F.sum("rows").alias("rows"))

    # ----------------------------------------------------------------- write
    def _count_write(self) -> None:
        with _WRITE_LOCK:
            self.writes += 1
            count = self.writes
        if self.write_budget is not None and count >= self.write_budget:
            raise LoadInterrupted(f"stopped after write {count}")

    def check_types(self, df: DataFrame, path: str) -> None:
        """Refuse to append a column whose type differs from the same column in the table."""
        known = self._schemas.get(path)
        if known is None:
            existing = self.read_path(path)
            if existing is None:
                return
            known = existing.schema
        old = {f.name: f.dataType for f in known.fields}
        for f in df.schema.fields:
            if f.name in old and old[f.name] != f.dataType:
                raise SchemaConflict(
                    f"{path}: column {f.name} is {old[f.name].simpleString()}, not {f.dataType.simpleString()}"
                )

    def write(self, df: DataFrame, path: str, mode: str = "append") -> None:
        if mode == "append":
            self.check_types(df, path)
        df.write.mode(mode).format(self.table_format).save(path if mode == "overwrite" else f"{path}/{uuid.uuid4().hex}")
        merged = {f.name: f for f in (self._schemas.get(path).fields if mode == "append" and path in self._schemas
                                      else [])}
        merged.update({f.name: f for f in df.schema.fields})
        self._schemas[path] = T.StructType(list(merged.values()))
        self._count_write()

    # ------------------------------------------------------- merged data files
    def finish_merges(self) -> None:
        """Carry out the merges of data files that were decided on but stopped half way.

        Each is a folder below ``_merges``: ``rows`` to move into a table, and a ``plan`` that names this table and the data
        files that they replace.  Every step can be repeated.
        """
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        store = hadoop.Path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        with _MERGE_LOCK:
            for found in store.globStatus(hadoop.Path(f"{self.root}/_merges/*/plan")) or []:
                try:
                    self._finish_merge(store, found.getPath())
                except (Py4JJavaError, AnalysisException):
                    if store.exists(found.getPath()):  # else another reader has finished it
                        raise

    def _finish_merge(self, store, decided) -> None:
        hadoop, java = self.spark._jvm.org.apache.hadoop.fs, self.spark._jvm.java.net
        plan = self.spark.read.schema("target string, replaced array<string>").parquet(decided.toString()).first()
        merge = decided.getParent()
        rows = hadoop.Path(merge, "rows")
        if store.exists(rows) and not store.rename(rows, hadoop.Path(plan.target, merge.getName())) and store.exists(rows):
            raise OSError(f"{rows} cannot be moved to {plan.target}")
        self._count_write()
        for name in plan.replaced:
            store.delete(hadoop.Path(java.URI(name)), False)
        self._count_write()
        store.delete(merge, True)

    def rename(self, old: str, new: str) -> None:
        """Rename a folder in one step; raises FileExistsError if ``new`` is there already."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        files = hadoop.FileContext.getFileContext(hadoop.Path(self.root).toUri(), self.spark._jsc.hadoopConfiguration())
        try:
            files.rename(hadoop.Path(old), hadoop.Path(new), self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
        except Py4JJavaError as exc:
            if "exist" in str(exc.java_exception) or "not empty" in str(exc.java_exception).lower():
                raise FileExistsError(new) from exc
            raise

    def drop_folder(self, path: str) -> None:
        """Delete a folder that the caller wrote earlier in the same run."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def append_control(self, name: str, df: DataFrame) -> None:
        schema = CONTROL_SCHEMAS[name]
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(f"{self.control_path(name)}/{uuid.uuid4().hex}")
        self._count_write()

    def commits(self) -> int:
        """How many batches have committed files; commits are numbered from 0."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        store = hadoop.Path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        return len(store.globStatus(hadoop.Path(f"{self.control_path(REGISTRY)}/commit-*")) or [])

    def processed_since(self, commit: int) -> DataFrame | None:
        """(dataset, file_path) of the files that batches have processed from this commit on."""
        paths = [f"{self.control_path(REGISTRY)}/commit-{n}" for n in range(commit, self.commits())]
        if not paths:
            return None
        return self.spark.read.schema(CONTROL_SCHEMAS[REGISTRY]).parquet(*paths).where("status = 'PROCESSED'").select("dataset", "file_path").distinct()

    def commit_files(self, events: DataFrame, since: int) -> None:
        """Append the last registry events of a batch, except for files that others have processed from commit ``since`` on.

        The rows appear by one rename to the next free number.  If another batch takes this number first, its files are left
        out too and the next number is tried, so that of two loads of a file only one is ever committed.
        """
        while True:
            number, others = self.commits(), self.processed_since(since)
            own = events if others is None else events.join(others, ["dataset", "file_path"], "left_anti")
            staged = f"{self.root}/_commits/{uuid.uuid4().hex}"
            own.select(*[F.col(f.name).cast(f.dataType) for f in CONTROL_SCHEMAS[REGISTRY].fields]).write.parquet(staged)
            try:
                with _COMMIT_LOCK:  # a local file system checks and renames in two steps
                    self.rename(staged, f"{self.control_path(REGISTRY)}/commit-{number}")
                break
            except FileExistsError:
                self.drop_folder(staged)
        self._count_write()

    def setup_control_tables(self) -> None:
        """Create the control tables if they are absent; safe to repeat."""
        for name, schema in CONTROL_SCHEMAS.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.control_path(name))

    def seed_control(self, name: str, df: DataFrame) -> None:
        """Start a control table from existing rows (for example an earlier registry)."""
        self.append_control(name, df)
