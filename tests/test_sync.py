"""Sync operators: unit cases, a brute-force replay of every pull, snapshots and one-step syncs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sondage.sources.fs import list_dirs
from sondage.operators import sync
from sondage.plans import submissions
from sondage.sources.snapshots import SnapshotTable
from sondage.sources.tables import run_dir

# Unit cases below run on small tables made up for the test.
T = "id long, seq long, v string, keep string"
B = "id long, seq long, v string, extra string"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_cases(spark):
    target = spark.createDataFrame([(1, 5, "old", "k1"), (2, 6, "two", "k2"), (3, 9, "newer", "k3")], T)
    batch = spark.createDataFrame([(1, 7, None, "e1"), (3, 8, "stale", "e3"), (4, 8, "new", "e4")], B)
    out = sync.upsert(target, batch)
    assert rows(out, "id", "seq", "v", "keep", "extra") == [
        (1, 7, None, "k1", "e1"),  # a NULL overwrites a value; target-only column kept
        (2, 6, "two", "k2", None),  # untouched row; batch-only column is NULL
        (3, 8, "stale", "k3", "e3"),  # no recency check
        (4, 8, "new", None, "e4"),  # new id inserted
    ]


def test_upsert_with_empty_sides(spark):
    empty_t = spark.createDataFrame([], T)
    batch = spark.createDataFrame([(1, 1, "a", "e")], B)
    assert rows(sync.upsert(empty_t, batch), "id", "v") == [(1, "a")]
    target = spark.createDataFrame([(1, 1, "a", "k")], T)
    assert rows(sync.upsert(target, spark.createDataFrame([], B)), "id", "v") == [(1, "a")]


def test_delete_ignores_unknown_ids_and_empty_lists(spark):
    table = spark.createDataFrame([(1, 1, "a", "k"), (2, 2, "b", "k")], T)
    ids = spark.createDataFrame([(2,), (99,), (None,)], "id long")
    assert rows(sync.delete_by_key(table, ids), "id") == [(1,)]
    assert rows(sync.delete_by_key(table, spark.createDataFrame([], "id long")), "id") == [(1,), (2,)]


def test_last_write_wins_and_split(spark):
    df = spark.createDataFrame([(1, 1, False), (1, 3, True), (1, 2, False), (2, 4, None)], "id long, seq long, is_deleted boolean")
    assert rows(sync.last_write_wins(df), "id", "seq") == [(1, 3), (2, 4)]
    live, deleted = sync.split_deleted(df)
    assert live.count() + deleted.count() == 4 and rows(deleted, "seq") == [(3,)]


def test_cursor_is_the_day_of_the_latest_update(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 4, 18, 23, 59)), (2, dt.datetime(2024, 4, 19, 0, 0)), (3, None)], "id long, updated_at timestamp_ntz"
    )
    assert rows(sync.filter_modified_since(df, "2024-04-19 17:05:00"), "id") == [(2,)]
    assert sync.filter_modified_since(df, None).count() == 3
    assert sync.high_watermark(df.where("false")).first()["cursor"] is None


def replay_by_hand(lines):
    """Apply every pull in order to a dict, exactly as the sync job describes it."""
    by_pull = {}
    for r in lines:
        by_pull.setdefault(r["exported_at"], []).append(r)
    table = None
    for pulled in sorted(by_pull):
        pull = by_pull[pulled]
        live = {}
        for r in sorted((r for r in pull if not r["is_deleted"]), key=lambda r: r["seq"]):
            live[r["id"]] = r
        if pull[0]["export_mode"] == "full":
            table = dict(live)
            continue
        table = {} if table is None else table
        table.update(live)
        for r in pull:
            if r["is_deleted"]:
                table.pop(r["id"], None)
    return table or {}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_sync_equals_replaying_each_pull(spark, sf):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    lines = [r.asDict() for r in submissions.cleaned_lines(spark, data_dir).collect()]
    expected = replay_by_hand(lines)
    got = {r["id"]: r.asDict() for r in submissions.sync_submissions(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for i, r in expected.items():
        assert got[i]["updated_at"] == r["updated_at"] and got[i]["spend"] == r["spend"]
    counts = submissions.change_counts(spark, data_dir).orderBy("exported_at").collect()
    assert counts[-1]["n_rows_after"] == len(expected)
    by_pull = {}
    for r in lines:
        by_pull.setdefault(r["exported_at"], []).append(r)
    for c in counts:
        partial = [r for r in lines if r["exported_at"] <= c["exported_at"]]
        assert c["n_rows_after"] == len(replay_by_hand(partial))
        seqs = {(r["seq"], r["is_deleted"]) for r in by_pull[c["exported_at"]]}
        assert c["n_delete_listed"] == sum(1 for _, d in seqs if d)


def test_replaying_a_pull_twice_changes_nothing(spark, sf001):
    lines = submissions.cleaned_lines(spark, sf001)
    once = rows(sync.replay_pulls(lines), "id", "updated_at")
    twice = rows(sync.replay_pulls(lines.unionByName(lines)), "id", "updated_at")
    assert once == twice


def test_snapshots_are_atomic_and_named(spark):
    root = run_dir(spark, "snap-test")
    table = SnapshotTable(spark, root, "t")
    with pytest.raises(FileNotFoundError, match="not found"):
        table.read()
    table.publish(spark.createDataFrame([(1,)], "id long"))
    # An interrupted write: a snapshot folder without its _SUCCESS marker is never read.
    spark.createDataFrame([(2,)], "id long").write.parquet(f"{root}/t/snapshot=2")
    os.remove(f"{root.replace('file:', '')}/t/snapshot=2/_SUCCESS")
    assert rows(table.read(), "id") == [(1,)]
    table.publish(spark.createDataFrame([(3,)], "id long"))
    assert rows(table.read(), "id") == [(3,)]
    with pytest.raises(ValueError):
        SnapshotTable(spark, root, "Bad-Name")
    assert not SnapshotTable(spark, root, "t2").exists()


def test_sync_once_full_then_incremental_then_nothing(spark, sf001):
    lines = submissions.cleaned_lines(spark, sf001)
    root = run_dir(spark, "sync-once")
    table = SnapshotTable(spark, root, "submissions")
    first = lines.where(F.col("exported_at") < F.lit(dt.datetime(2024, 4, 20)).cast("timestamp_ntz"))
    r1 = sync.sync_once(first, table, f"{root}/export.csv")
    assert r1.mode == "full" and r1.n_exported == table.read().count()
    rest = lines.where(F.col("exported_at") >= F.lit(dt.datetime(2024, 4, 20)).cast("timestamp_ntz"))
    r2 = sync.sync_once(rest, table, f"{root}/export.csv")
    assert r2.mode == "incremental" and r2.snapshot != r1.snapshot
    ids = {r["id"] for r in table.read().collect()}
    deleted = {r["id"] for r in rest.where("is_deleted").collect()}
    assert not ids & deleted
    before = table.latest_path()
    r3 = sync.sync_once(rest.where("false"), table, f"{root}/other.csv")
    assert r3.mode == "unchanged" and table.latest_path() == before
    assert not os.path.exists(f"{root.replace('file:', '')}/other.csv")


def test_versioned_runs_are_kept_and_never_overwritten(spark):
    from sondage.sources.versioned import read_versioned, write_versioned

    root = run_dir(spark, "runs-test")
    df = spark.createDataFrame([(1,)], "n long")
    write_versioned(spark, df, root, "tt-1", dt.datetime(2024, 4, 20, 10))
    write_versioned(spark, df, root, "tt-1", dt.datetime(2024, 4, 21, 10))
    with pytest.raises(FileExistsError):
        write_versioned(spark, df, root, "tt-1", dt.datetime(2024, 4, 20, 10))
    # An interrupted run: its folder has no _SUCCESS marker, so readers skip it and it may be retried.
    spark.createDataFrame([(9,)], "n long").write.parquet(f"{root}/version=tt-1/run=2024-04-22_10-00-00")
    os.remove(f"{root.replace('file:', '')}/version=tt-1/run=2024-04-22_10-00-00/_SUCCESS")
    runs = sorted(r["run"] for r in read_versioned(spark, root, df.schema).collect())
    assert runs == ["2024-04-20_10-00-00", "2024-04-21_10-00-00"]
    write_versioned(spark, df, root, "tt-1", dt.datetime(2024, 4, 22, 10))
    assert read_versioned(spark, root, df.schema).count() == 3


@pytest.mark.parametrize("bucket", [1, 7, 50])
def test_versions_do_not_depend_on_seq_buckets(spark, sf001, bucket):
    from sondage.plans import history

    whole = rows(history.submission_versions(spark, sf001), "id", "version_no", "first_seq", "valid_to")
    split = rows(history.submission_versions(spark, sf001, bucket_seqs=bucket), "id", "version_no", "first_seq", "valid_to")
    assert split == whole


def test_submission_table_is_stored_once_for_each_change(spark, sf001):
    root = run_dir(spark, "sync-table")
    found = submissions.sync_submissions(spark, sf001, root=root)
    expected = submissions.synced_submissions(spark, sf001)
    assert found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    names = [name for name, _ in list_dirs(spark, root)]
    assert sorted(names) == ["submissions", "submissions-1.csv", "submissions-2.csv"]
    submissions.sync_submissions(spark, sf001, root=root)
    assert [name for name, _ in list_dirs(spark, root)] == names


def test_a_later_full_pull_replaces_the_stored_table(spark, sf001):
    root, data = run_dir(spark, "sync-full"), run_dir(spark, "sync-data")
    lines = submissions.export_lines(spark, sf001)
    spark.read.parquet(f"{sf001}/form_fields.parquet").write.parquet(f"{data}/form_fields.parquet")
    lines.write.parquet(f"{data}/submission_export.parquet")
    stored = submissions.sync_submissions(spark, data, root=root).count()
    # a full pull made up for the test, of three submissions
    full = lines.where("form_id = 4821 and not is_deleted").dropDuplicates(["id_du_formulaire"]).orderBy("seq").limit(3)
    later = {"seq": F.col("seq") + 10**9, "export_mode": F.lit("full"), "exported_at": F.expr("timestamp_ntz'2025-01-01 06:00:00'")}
    full.withColumns(later).write.mode("append").parquet(f"{data}/submission_export.parquet")
    assert stored > 3 == submissions.sync_submissions(spark, data, root=root).count()
    assert submissions.sync_submissions(spark, data).exceptAll(submissions.sync_submissions(spark, data, root=root)).isEmpty()
