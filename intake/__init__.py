"""Contract-driven loading of delivered text feeds into layered tables on Spark.

A JSON contract per dataset declares the feed's format (delimited, JSON or
fixed-width), its columns and types, and the row rules.  From that contract
the engine parses every pending file of a landing zone in one Spark plan,
keeps the parsed rows with their lineage (bronze), sends rows that pass every
rule to silver (optionally only the latest row per key and file) and the rest,
with the reasons they failed, to quarantine.  Every file attempt is recorded
in audit, error and file-registry tables so that a rerun skips what is
already loaded.
"""

from intake.contract import Contract, load_contracts

__all__ = ["Contract", "load_contracts"]
