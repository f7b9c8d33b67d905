"""Layers as catalog tables, so that they can be queried by the names in their contracts.

Each layer's folder becomes an external table, ``<table>_stored``, which widens by ALTER TABLE when a contract gains
columns.  The name in the contract is a view of it that shows only the rows of processed loads.
"""

from __future__ import annotations

from pyspark.sql import types as T

from intake.contract import ERRORS_COLUMN, Contract
from intake.plans.lake import CONTROL_SCHEMAS, REGISTRY, REVISIONS, VISIBLE_RUNS_SQL, WRITE_COLUMN, Lake


def _quoted(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def external_table(lake: Lake, name: str, schema: T.StructType, path: str, table_format: str) -> None:
    """Create the table over ``path`` if it is missing, else add the columns that it lacks."""
    spark = lake.spark
    kinds = {f.name: f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields}
    if spark.catalog.tableExists(name):
        known = set(spark.table(name).columns)
        new = [kind for column, kind in kinds.items() if column not in known]
        if new:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
        spark.catalog.refreshTable(name)
    else:
        where = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({', '.join(kinds.values())}) USING {table_format} OPTIONS (recursiveFileLookup 'true') LOCATION '{where}'")


def publish_tables(lake: Lake, contracts: list[Contract], prefix: str = "") -> dict[tuple[str, str], str]:
    """Create or widen the catalog tables of all layers that exist; their names by dataset and layer.

    Call it after each load.  ``prefix`` goes before the names of databases, for lakes that share a catalog.
    """
    spark = lake.spark
    control = prefix + lake.control_schema
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(control)}")
    lake.setup_control_tables()
    for name in (REGISTRY, REVISIONS):
        external_table(lake, _quoted(control, name), CONTROL_SCHEMAS[name], lake.control_path(name), "parquet")
    names = {}
    for c in contracts:
        for layer, table in (("bronze", c.target.bronze_table), ("silver", c.target.silver_table), ("quarantine", c.target.quarantine_table)):
            stored = lake.read_path(lake.layer_path(c, layer))
            if stored is None:
                continue
            database = prefix + c.target.schema
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
            types = {x.name: x.data_type for x in c.columns} | {f.name: f.dataType for f in stored.schema.fields}
            columns = c.layer_columns + ([ERRORS_COLUMN] if layer == "quarantine" else [])
            schema = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in [*columns, WRITE_COLUMN]])
            rows = _quoted(database, f"{table}_stored")
            external_table(lake, rows, schema, lake.layer_path(c, layer), lake.table_format)
            runs = VISIBLE_RUNS_SQL.format(registry=_quoted(control, REGISTRY), revisions=_quoted(control, REVISIONS), layer=layer)
            names[c.dataset, layer] = _quoted(database, table)
            spark.sql(f"CREATE OR REPLACE VIEW {names[c.dataset, layer]} AS SELECT {', '.join('r.' + _quoted(n) for n in columns)} FROM {rows} r "
                      f"LEFT SEMI JOIN ({runs}) v ON r._run_id = v._run_id AND r.{WRITE_COLUMN} <=> v.{WRITE_COLUMN}")
    return names
