"""Tests that table writes are atomic and never modify data the table does not own."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from pathcredit import workspace
from pathcredit.schemas import CONVERSIONS, COSTS, CREDIT, REPORT
from pathcredit.sources import store as store_module
from pathcredit.sources.files import VersionedFolder
from pathcredit.sources.store import ConstraintError, Store
from tests.comparison import assert_rows_equal
from tests.helpers import create_df, stopping_before_commit

INITIAL_ROWS = [("c1", "s1", 0.4), ("c1", "s2", 0.6), ("c2", "s1", 1.0)]


@pytest.fixture
def table(spark, store):
    table = store.table(CREDIT)
    assert table.replace(create_df(spark, CREDIT, INITIAL_ROWS), marks={"read": 1}) == 3
    return table


def test_upsert_inserts_updates_and_deletes_together(spark, table):
    snapshot_df = table.read()
    table.upsert(
        create_df(spark, CREDIT, [("c1", "s2", 0.7), ("c1", "s3", 0.3)]),
        deletes=create_df(
            spark, "conv_id string, session_id string", [("c1", "s1"), ("c9", "s9")]
        ),
    )
    assert_rows_equal(
        table.read(), [("c1", "s2", 0.7), ("c1", "s3", 0.3), ("c2", "s1", 1.0)]
    )
    assert_rows_equal(snapshot_df, INITIAL_ROWS)
    assert table.marks() == {"read": 1}


def test_replace_within_deletes_stale_rows_for_conversion(spark, table):
    table.replace_within(
        create_df(spark, "conv_id string", [("c1",)]),
        create_df(spark, CREDIT, [("c1", "s2", 1.0)]),
    )
    assert_rows_equal(table.read(), [("c1", "s2", 1.0), ("c2", "s1", 1.0)])


def test_empty_upsert_is_noop_and_empty_replace_truncates(spark, table):
    assert table.upsert(create_df(spark, CREDIT, [])) == 0
    assert table.version() == 1
    assert table.replace(create_df(spark, CREDIT, [])) == 0
    assert_rows_equal(table.read(), [])


@pytest.mark.parametrize(
    "rows",
    [[("c3", "s1", None)], [(None, "s1", 1.0)], [("c3", "s1", 0.5), ("c3", "s1", 0.5)]],
)
def test_rejects_nulls_and_duplicate_keys(spark, table, rows):
    for write in (table.upsert, table.replace):
        with pytest.raises(ConstraintError):
            write(create_df(spark, CREDIT, [("c4", "s4", 1.0), *rows]))
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).selectExpr(
        "string(id) AS conv_id",
        "'s' AS session_id",
        "if(id = 3, raise_error('disk full'), 1D) AS ihc",
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    with stopping_before_commit(CREDIT.name):
        table.replace(create_df(spark, CREDIT, []))
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_merging_change_batches_preserves_nulls_and_deletes(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_BATCHES", 2)
    costs = store.table(COSTS)
    costs.replace(create_df(spark, COSTS, [("a", 1.0), ("b", 1.0), ("c", 1.0)]))
    costs.upsert(
        create_df(spark, COSTS, [("a", 2.0)]),
        deletes=create_df(spark, COSTS, [("b", None), ("c", None)]),
    )
    costs.upsert(create_df(spark, COSTS, [("a", None)]))
    costs.upsert(create_df(spark, COSTS, [("c", 3.0)]))
    assert sum("/changes-" in folder for folder in costs.folders()) == 2
    assert_rows_equal(costs.read(), [("a", None), ("c", 3.0)])
    costs.compact()
    assert_rows_equal(spark.read.parquet(*costs.folders()), [("a", None), ("c", 3.0)])


def test_compaction_rewrites_only_changed_partitions(spark, table):
    files_before = set(table.read().inputFiles())
    table.upsert(create_df(spark, CREDIT, [("c2", "s1", 0.5)]), marks={"read": 2})
    table.compact()
    files_after = set(table.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        3,
        3,
        2,
    )
    assert_rows_equal(
        spark.read.parquet(*table.folders()), [*INITIAL_ROWS[:2], ("c2", "s1", 0.5)]
    )
    assert table.marks() == {"read": 2}


def test_linked_table_reads_new_source_files_after_compaction(spark, store, tmp_path):
    def append_source_row(row):
        create_df(spark, COSTS, [row]).write.mode("append").parquet(
            str(tmp_path / "input")
        )

    append_source_row(("a", 1.0))
    costs = store.table(COSTS)
    costs.link(tmp_path / "input")
    for row in ("a", 2.0), ("b", 3.0):
        costs.upsert(create_df(spark, COSTS, [row]))
    costs.compact()
    append_source_row(("c", 4.0))
    assert len(costs.folders()) == 2
    assert_rows_equal(costs.read(), [("a", 2.0), ("b", 3.0), ("c", 4.0)])


def test_ensure_tables_creates_only_missing_tables(shop_store):
    assert shop_store.ensure_tables() == [CREDIT.name, REPORT.name]
    assert shop_store.ensure_tables() == []
    assert shop_store.conversions().count() == 4
    report_df = shop_store.spark.read.parquet(*shop_store.table(REPORT).folders())
    assert report_df.schema == REPORT.schema and report_df.isEmpty()


def test_writing_to_linked_table_does_not_modify_source(spark, shop, shop_store):
    original_bytes = Path(shop.path(CONVERSIONS)).read_bytes()
    table = shop_store.table(CONVERSIONS)
    table.upsert(
        create_df(spark, CONVERSIONS, [("c5", "u5", "2023-09-03", "10:00:00", 5.0)])
    )
    table.compact()
    assert table.read().count() == 5
    assert Path(shop.path(CONVERSIONS)).read_bytes() == original_bytes


def test_copied_store_is_self_contained(spark, store, table, tmp_path):
    copied_store = Store(spark, shutil.copytree(store.root, tmp_path / "copy"))
    assert all("/copy/" in folder for folder in copied_store.table(CREDIT).folders())
    assert_rows_equal(copied_store.credit(), INITIAL_ROWS)


def test_versioned_folder_returns_latest_version_and_rejects_overwrite(spark, tmp_path):
    versions = VersionedFolder(spark, tmp_path)
    assert versions.latest() == (0, None)
    for version in range(1, 19):
        versions.publish(version, {"n": version})
        assert VersionedFolder(spark, tmp_path).latest() == (version, {"n": version})
    with pytest.raises(FileExistsError):
        versions.publish(18, {})


def test_staged_files_are_deleted_on_exit(spark):
    with workspace.staged(spark.range(3), spark) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_cluster_requires_configured_checkpoint_dir():
    def create_fake_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = create_fake_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(create_fake_cluster_session())
