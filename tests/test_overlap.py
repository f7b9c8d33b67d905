"""Loads that overlap, on feeds made up for the tests."""

from collections import Counter

from intake.jobs.after_load import overlapping_loads
from intake.plans import ingest
from intake.plans.lake import ARCHIVE, AUDIT, Lake
from helpers import contract, job_folder, landing

HEAD = "id,age,tier,seen_at"
FILES = {"landing/people/a.csv": [HEAD, "p1,30,A,", "p2,200,A,"], "landing/people/b.csv": [HEAD, "p3,3,B,"]}


def test_two_loads_at_once_commit_each_file_once(spark, lake_base):
    folder = job_folder(spark, lake_base, FILES, [contract()], processed=[("people", "landing/people/older.csv")])
    assert [tuple(r) for r in overlapping_loads(spark, folder).collect()] == [("people", 2, 3, 2, 1)]


def test_slower_load_gives_up_what_another_committed(spark, lake_base, monkeypatch):
    """The other load commits just before this one does, after its outcomes were written."""
    c, lake = contract(), Lake.fresh(spark, lake_base)
    other, commit = Lake(spark, lake.root), Lake.commit_files
    first = {"landing/people/a.csv": FILES["landing/people/a.csv"]}

    def late(self, events, since):
        if self is lake:
            ingest.run(spark, landing(spark, first), [c], other)
        commit(self, events, since)

    monkeypatch.setattr(Lake, "commit_files", late)
    ingest.run(spark, landing(spark, FILES), [c], lake)
    done = lake.registry().where("status = 'PROCESSED'")
    assert Counter(r.file_path for r in done.collect()) == Counter(list(FILES)) and lake.commits() == 2
    assert sorted(r.id for r in lake.read_layer(c, "bronze").collect()) == ["p1", "p2", "p3"]
    assert lake.control(AUDIT).count() == 3 and lake.control(ARCHIVE).count() == 2


def test_taken_commit_number_is_not_written_twice(spark, lake_base):
    lake = Lake.fresh(spark, lake_base)
    lake.setup_control_tables()
    events = lake.registry()
    taken = iter([0, 0, 1])
    lake.commit_files(events, 0)
    lake.commits = lambda: next(taken, 1)
    lake.commit_files(events, 0)
    del lake.commits
    assert lake.commits() == 2
