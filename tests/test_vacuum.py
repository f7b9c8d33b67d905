"""Cleaning of layer tables after stopped, replaced and small loads, on feeds made up for the tests."""

from collections import Counter
from datetime import timedelta

import pytest

from intake.plans import ingest, vacuum
from intake.plans.lake import Lake, LoadInterrupted
from intake.plans.vacuum import clean_layer, clean_layers
from helpers import WHEN, contract, landing

HEAD = "id,age,tier,seen_at"
ONE = {"landing/people/a.csv": [HEAD, "p1,30,A,2026-01-01", "p2,200,C,2026-01-02", "p3,1,A,", "p3,1,A,"]}
TWO = {"landing/people/b.csv": [HEAD, "p1,3,B,", "p4,4,D,"]}


def stopped_then_loaded(spark, base, **more):
    c, lake = contract(ingestion={}), Lake.fresh(spark, base, **more)
    ingest.run(spark, landing(spark, ONE), [c], lake)
    lake.writes, lake.write_budget = 0, 5
    with pytest.raises(LoadInterrupted):
        ingest.run(spark, landing(spark, TWO, start_id=5), [c], lake)
    lake.write_budget = None
    ingest.run(spark, landing(spark, TWO, start_id=5), [c], lake)
    return c, lake


def stored(lake, c, layer):
    return Counter(map(str, lake.read_path(lake.layer_path(c, layer)).select(*c.layer_columns).collect()))


def shown(lake, c, layer):
    return Counter(map(str, lake.read_layer(c, layer).select(*c.layer_columns).collect()))


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_only_rows_of_processed_files_stay_in_few_files(spark, lake_base, table_format):
    c, lake = stopped_then_loaded(spark, lake_base, table_format=table_format)
    before = {layer: shown(lake, c, layer) for layer in vacuum.LAYERS}
    assert stored(lake, c, "bronze").total() == 8  # two rows of the stopped load
    for _ in range(2):
        assert [tuple(r) for r in clean_layers(lake, [c]).collect()] == [
            ("people", "bronze", 6, 1), ("people", "silver", 4, 1), ("people", "quarantine", 2, 1)]
        assert {layer: stored(lake, c, layer) for layer in vacuum.LAYERS} == before
        assert {layer: shown(lake, c, layer) for layer in vacuum.LAYERS} == before


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_stopped_cleaning_loses_and_doubles_nothing(spark, lake_base, writes):
    c, lake = stopped_then_loaded(spark, lake_base)
    before = shown(lake, c, "bronze")
    lake.writes, lake.write_budget = 0, writes
    with pytest.raises(LoadInterrupted):
        clean_layer(lake, c, "bronze")
    again = Lake(spark, lake.root)
    assert shown(again, c, "bronze") == before
    clean_layer(again, c, "bronze")
    assert stored(again, c, "bronze") == before


def test_replaced_rows_go_and_large_files_stay(spark, lake_base, monkeypatch):
    c, lake = contract(archive_path="", ingestion={}), Lake.fresh(spark, lake_base)
    ingest.run(spark, landing(spark, ONE), [c], lake, batch_time=WHEN - timedelta(days=3))
    ingest.run(spark, landing(spark, TWO, start_id=5), [c], lake)
    ingest.run(spark, landing(spark, {"landing/people/a.csv": [HEAD, "n1,1,A,"]}), [c], lake, redelivered=True)
    monkeypatch.setattr(vacuum, "SMALL_FILE", 1)  # all files count as large
    path = lake.layer_path(c, "bronze")
    files = {r.file for r in vacuum.data_files(lake, path).collect()}
    whole = {r[0] for r in lake.read_path(path).where("id in ('n1', 'p4')").select("_metadata.file_path").collect()}
    clean_layer(lake, c, "bronze")
    left = {r.file for r in vacuum.data_files(lake, path).collect()}
    assert sorted(r.id for r in lake.read_path(path).collect()) == ["n1", "p1", "p4"]
    assert whole and whole <= left and files - left


def test_running_loads_are_left_alone(spark, lake_base):
    c, lake = contract(), Lake.fresh(spark, lake_base)
    lake.write_budget = 4
    with pytest.raises(LoadInterrupted):
        ingest.run(spark, landing(spark, ONE), [c], lake, batch_time=WHEN)
    lake.write_budget = None
    clean_layer(lake, c, "bronze", running_since=WHEN)
    assert stored(lake, c, "bronze").total() == 4
    clean_layer(lake, c, "bronze")
    assert stored(lake, c, "bronze").total() == 0
