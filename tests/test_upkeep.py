"""Corrections to loaded layers, catalog tables and broken contracts, on feeds made up for the tests."""

import json
import os
import tempfile
from collections import Counter
from datetime import timedelta

import pytest

from intake.contract import ContractError, load_contracts
from intake.plans import ingest
from intake.plans.catalog import publish_tables
from intake.plans.corrections import erase_key, rebuild_from_bronze, release_quarantined
from intake.plans.lake import ERRORS, Lake, LoadInterrupted
from helpers import WHEN, contract, landing

HEAD = "id,age,tier,seen_at"
FILES = {
    "landing/people/a.csv": [HEAD, "p1,30,A,2026-01-01", "p1,31,C,2026-01-05", "p2,200,C,2026-01-02", "p3,1,A,2026-01-02", "p3,1,A,2026-01-02"],
    "landing/people/b.csv": [HEAD, "p1,3,B,2026-01-01", "p4,4,D,2026-01-01"],
    "landing/people/c.csv": [HEAD, "p5,5,B,"],
}
WIDER = [{"rule": "range", "col": "age", "min": 0, "max": 120}, {"rule": "in", "col": "tier", "values": ["A", "B", "C"]}]


def loaded(spark, base, c, files=FILES, **more):
    lake = Lake.fresh(spark, base, **more)
    ingest.run(spark, landing(spark, files), [c], lake)
    return lake


def rows(lake, c, layer, *drop):
    found = lake.read_layer(c, layer)
    return Counter() if found is None else Counter(map(str, found.drop("_ingest_ts", "_run_id", *drop).collect()))


def test_released_rows_equal_a_first_load(spark, lake_base):
    lake, corrected = loaded(spark, lake_base, contract()), contract(validations=WIDER)
    bronze = rows(lake, corrected, "bronze")
    assert {r._source_file: r.released_rows for r in release_quarantined(lake, corrected).collect()} == {"landing/people/a.csv": 1}
    fresh = loaded(spark, lake_base, corrected)
    for layer in ("silver", "quarantine"):
        assert rows(lake, corrected, layer) == rows(fresh, corrected, layer)
    assert rows(lake, corrected, "bronze") == bronze and release_quarantined(lake, corrected).count() == 0


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_stopped_release_changes_nothing_or_all(spark, lake_base, writes):
    lake, corrected = loaded(spark, lake_base, contract()), contract(validations=WIDER)
    before = [rows(lake, corrected, layer) for layer in ("silver", "quarantine")]
    lake.writes, lake.write_budget = 0, writes
    with pytest.raises(LoadInterrupted):
        release_quarantined(lake, corrected)
    lake.write_budget = None
    now = [rows(lake, corrected, layer) for layer in ("silver", "quarantine")]
    fresh = loaded(spark, lake_base, corrected)
    wanted = [rows(fresh, corrected, layer) for layer in ("silver", "quarantine")]
    assert now == (before if writes < 3 else wanted)
    release_quarantined(lake, corrected)
    assert [rows(lake, corrected, layer) for layer in ("silver", "quarantine")] == wanted


def test_rebuilt_layers_equal_a_first_load(spark, lake_base):
    tighter = contract(validations=[{"rule": "range", "col": "age", "min": 5}])
    lake, fresh = loaded(spark, lake_base, contract()), loaded(spark, lake_base, tighter)
    runs = {r._run_id for r in lake.read_layer(tighter, "bronze").collect()}
    for _ in range(2):
        rebuild_from_bronze(lake, tighter)
        for layer in ("bronze", "silver", "quarantine"):
            assert rows(lake, tighter, layer) == rows(fresh, tighter, layer)
    assert {r._run_id for layer in ("silver", "quarantine") for r in lake.read_layer(tighter, layer).collect()} <= runs


def stored_files(lake, c, layer):
    top = lake.layer_path(c, layer)
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(top) for f in names if f.startswith("part-")}


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_erased_rows_are_gone_from_storage(spark, lake_base, table_format):
    c = contract(ingestion={})
    lake = loaded(spark, lake_base, c, {"landing/people/a.csv": FILES["landing/people/a.csv"]}, table_format=table_format)
    ingest.run(spark, landing(spark, {"landing/people/c.csv": FILES["landing/people/c.csv"]}, start_id=9), [c], lake)
    kept = {layer: lake.read_layer(c, layer).where("id is null or id != 'p1'") for layer in ("bronze", "silver", "quarantine")}
    wanted = {layer: Counter(map(str, df.collect())) for layer, df in kept.items()}
    before = stored_files(lake, c, "bronze")
    done = {r.layer: (r.erased_rows, r.remaining_rows) for r in erase_key(lake, [c], "id", "p1").collect()}
    assert done == {"bronze": (2, 4), "silver": (1, 3), "quarantine": (1, 1)}
    after = stored_files(lake, c, "bronze")
    assert before.keys() == after.keys()
    assert {layer: Counter(map(str, lake.read_layer(c, layer).collect())) for layer in wanted} == wanted
    untouched = [r[0] for r in lake.read_path(lake.layer_path(c, "bronze")).where("id = 'p5'").select("_metadata.file_path").collect()]
    paths = ["/" + f.removeprefix("file:").lstrip("/") for f in untouched]
    assert paths and all(before[path] == after[path] for path in paths)
    assert {r.erased_rows for r in erase_key(lake, [c], "id", "p1").collect()} == {0}


def test_redelivered_file_replaces_its_rows(spark, lake_base):
    c = contract(mode="FAILFAST", archive_path="")
    lake = Lake.fresh(spark, lake_base)
    early = WHEN - timedelta(days=3)
    ingest.run(spark, landing(spark, FILES), [c], lake, batch_time=early)
    again = {"landing/people/a.csv": [HEAD, "n1,1,A,"], "landing/people/b.csv": [HEAD, "n2,1,A,,,,"]}  # the second breaks the load
    result = ingest.run(spark, landing(spark, again), [c], lake, redelivered=True)
    assert {r.file_path: r.status for r in result.outcomes.collect()} == {"landing/people/a.csv": "SUCCESS", "landing/people/b.csv": "FAILED"}
    seen = lambda layer: sorted(r.id for r in lake.read_layer(c, layer).collect())
    assert seen("bronze") == ["n1", "p1", "p4", "p5"] and seen("silver") == ["n1", "p1", "p5"] and seen("quarantine") == ["p4"]
    repeated = ingest.run(spark, landing(spark, again), [c], lake, redelivered=True).outcomes
    assert [r.file_path for r in repeated.collect()] == ["landing/people/b.csv"]


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_catalog_tables_widen_and_hide_unfinished_loads(spark, lake_base, table_format):
    old, new = contract(), contract(schema=contract().raw["schema"] + [{"name": "phone", "type": "bigint"}])
    lake = Lake.fresh(spark, lake_base, table_format=table_format)
    prefix = os.path.basename(lake.root).replace("-", "_") + "_"
    ingest.run(spark, landing(spark, {"landing/people/b.csv": FILES["landing/people/b.csv"]}), [old], lake)
    names = publish_tables(lake, [old], prefix)
    assert spark.table(names["people", "silver"]).columns == old.layer_columns
    more = landing(spark, {"landing/people/d.csv": [HEAD + ",phone", "p9,1,A,,77"]}, start_id=5)
    lake.writes, lake.write_budget = 0, 5
    with pytest.raises(LoadInterrupted):
        ingest.run(spark, more, [new], lake)
    lake.write_budget = None
    ingest.run(spark, more, [new], lake)
    assert publish_tables(lake, [new], prefix) == names
    silver = spark.table(names["people", "silver"])
    assert sorted((r.id, r.phone) for r in silver.collect()) == [("p1", None), ("p9", 77)] and silver.columns == new.layer_columns
    assert dict(silver.dtypes)["phone"] == "bigint" and spark.table(names["people", "quarantine"]).count() == 1


def test_column_that_a_table_lacks_has_its_declared_type(spark, lake_base):
    lake = loaded(spark, lake_base, contract())
    wider = contract(schema=contract().raw["schema"] + [{"name": "paid", "type": "decimal(9,2)"}])
    assert dict(lake.read_layer(wider, "silver").dtypes)["paid"] == "decimal(9,2)"


def write(root, path, data):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "wb") as out:
        out.write(data)


def versions(spark, *documents):
    rows = [(k, name, version, WHEN, text if isinstance(text, str) else json.dumps(text)) for k, (name, version, text) in enumerate(documents)]
    return spark.createDataFrame(rows, "contract_id bigint, dataset string, version int, valid_from timestamp, contract_json string")


def test_one_broken_contract_fails_only_its_own_files(spark, lake_base):
    good = contract().raw
    other = good | {"dataset": "pets", "landing_path": "landing/pets/", "validations": [{"rule": "unheard", "col": "id"}]}
    cars = good | {"dataset": "cars", "landing_path": "landing/cars/", "encoding": "no-such-charset"}
    found = load_contracts(versions(spark, ("people", 1, "{"), ("people", 2, good), ("pets", 1, other), ("gone", 1, good), ("gone", 2, "{"), ("cars", 1, cars)))
    assert {c.dataset: bool(c.problem) for c in found} == {"people": False, "pets": True, "gone": True, "cars": False}
    files = {"landing/people/a.csv": [HEAD, "p1,1,A,"], "landing/pets/a.csv": [HEAD, "p1,1,A,"], "landing/cars/a.csv": [HEAD, "p1,1,A,"]}
    lake = Lake.fresh(spark, lake_base)
    result = ingest.run(spark, landing(spark, files), found, lake)
    assert {r.dataset: (r.status, r.record_count) for r in result.outcomes.collect()} == {"people": ("SUCCESS", 1), "pets": ("FAILED", 0), "cars": ("FAILED", 0)}
    assert result.failed and result.unread_contracts == 1
    assert {r.dataset: r.error_type for r in lake.control(ERRORS).collect()} == {"gone": "CONTRACT_FAILURE", "pets": "INGESTION_FAILURE", "cars": "INGESTION_FAILURE"}


def test_encodings():
    assert [contract(encoding=e).charset for e in ("latin1", "utf8", "UTF-16LE", "us-ascii")] == ["ISO-8859-1", "UTF-8", "UTF-16LE", "US-ASCII"]
    with pytest.raises(ContractError):
        contract(encoding="windows-1252").charset


def test_text_values_on_typed_columns(spark, lake_base):
    c = contract(validations=[{"rule": "in", "col": "age", "values": ["1", "n/a"]}], ingestion={})
    lake = loaded(spark, lake_base, c, {"landing/people/a.csv": [HEAD, "p1,1,A,", "p7,7,A,", "p0,,A,"]})
    assert {r.id: r._errors for r in lake.read_layer(c, "quarantine").collect()} == {"p7": ["age:IN_SET"]}


def test_json_line_that_is_an_array(spark, lake_base):
    c = contract(file_format="json", capture_corrupt=True, ingestion={}, validations=[])
    lines = ['[{"id":"a"}]', '{"id":"b"}', '[{"id":"c"}, {"id":"d","age":3}]', "[]", '[{"id":"e"}', "[7]"]
    lake = loaded(spark, lake_base, c, {"landing/people/a.json": lines})
    assert sorted(r.id for r in lake.read_layer(c, "silver").collect()) == ["a", "b", "c", "d"]
    assert lake.read_layer(c, "quarantine").count() == 2


def test_loads_side_by_side_do_not_disturb_each_other(spark, lake_base):
    from concurrent.futures import ThreadPoolExecutor

    lake = Lake.fresh(spark, lake_base)
    one = spark.createDataFrame([("r", "d", "c", 1)], "run_id string, dataset string, code string, rows bigint")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda _: lake.append_control("ingestion_reason_counts", one), range(24)))
    assert lake.control("ingestion_reason_counts").count() == 24
