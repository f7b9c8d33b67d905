from intake.sources.landing import pending
from helpers import contract, landing


def test_listing_reasons_in_order(spark):
    lz = landing(spark, {
        "landing/people/a.csv": ["h", "x"],
        "landing/people/_hidden.csv": ["h"],
        "landing/people/.tmp.csv": ["h"],
        "landing/people/old/b.csv": ["h"],
        "landing/people/empty.csv": [],
        "landing/people/blank line.csv": [""],
        "landing/other/c.csv": ["h"],
        "landing/people/old/_x.csv": [],
    })
    got = {r.file_path: (r.dataset, r.reason) for r in lz.classified([contract()]).collect()}
    assert got["landing/people/a.csv"] == ("people", None)
    assert got["landing/people/blank line.csv"] == ("people", None)
    assert got["landing/people/_hidden.csv"][1] == "HIDDEN_NAME"
    assert got["landing/people/.tmp.csv"][1] == "HIDDEN_NAME"
    assert got["landing/people/old/b.csv"][1] == "SUBFOLDER"
    assert got["landing/people/old/_x.csv"][1] == "SUBFOLDER"
    assert got["landing/people/empty.csv"][1] == "EMPTY"
    assert got["landing/other/c.csv"] == (None, "NO_CONTRACT")


def test_pending_is_exact_and_only_processed_blocks(spark):
    lz = landing(spark, {"landing/people/a.csv": ["h"], "landing/people/B.csv": ["h"], "landing/people/c.csv": ["h"]})
    reg = spark.createDataFrame([
        ("people", "landing/people/a.csv", "PROCESSED"),
        ("people", "landing/people/b.csv", "PROCESSED"),   # differs only in case
        ("people", "landing/people/c.csv", "FAILED"),
        ("people", "landing/people/c.csv", "DISCOVERED"),
        ("other", "landing/people/c.csv", "PROCESSED"),    # another dataset
    ], "dataset string, file_path string, status string")
    got = sorted(r.file_path for r in pending(lz.listed([contract()]), reg).collect())
    assert got == ["landing/people/B.csv", "landing/people/c.csv"]
