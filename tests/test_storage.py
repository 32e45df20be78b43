"""Tests for lake tables, scratch directories and the audit log."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.catalog import TableSpec
from tallyhouse.session import run_in_parallel, session_settings
from tallyhouse.storage import filesystem
from tallyhouse.storage.incremental import MAX_PROBED_KEYS, IncrementalTable
from tallyhouse.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    shared_folder,
)
from tallyhouse.storage.tables import Lake
from tests.support.compare import collect_as_map
from tests.support.tables import create_df

COLUMNS = {"key": "string", "value": "int"}
KEYED_SPEC = TableSpec("zone", "values", COLUMNS, key=("key",))
PARTITIONED_SPEC = TableSpec("zone", "by_key", COLUMNS, partition_by=("key",))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "a lake")


def pairs(spark, values: dict):
    return create_df(spark, values.items(), **COLUMNS)


def collect_key_values(df) -> dict:
    return collect_as_map(df, "key", "value")


@pytest.mark.parametrize(
    "spec", [KEYED_SPEC, PARTITIONED_SPEC], ids=["plain", "partitioned"]
)
def test_replace_overwrites_entire_table(spark, lake, spec):
    assert collect_key_values(lake.read(spec)) == {}
    for values in ({"a": 1, "b": 2}, {"c": 3}, {}):
        assert lake.replace(spec, pairs(spark, values)) == len(values)
        assert collect_key_values(lake.read(spec)) == values


def test_batches_upsert_and_delete_by_key_across_compactions(spark, lake):
    table = IncrementalTable(lake, KEYED_SPEC, compact_every=2)
    table.start_with(lambda: pairs(spark, {"a": 1, "b": 2, None: 3}))
    table.commit(0, pairs(spark, {"a": 10, "c": 4}), replaces=pairs(spark, {"a": 0}))
    table.commit(1, pairs(spark, {None: 30}), replaces=pairs(spark, {"b": 0, None: 0}))
    assert collect_key_values(table.read()) == {"a": 10, "c": 4, None: 30}
    assert collect_key_values(table.read(before=1)) == {
        "a": 10,
        "b": 2,
        "c": 4,
        None: 3,
    }
    assert collect_key_values(table.read(before=0)) == {"a": 1, "b": 2, None: 3}
    assert collect_key_values(
        table.read(keys=pairs(spark, {"b": 0, "c": 0, None: 0}))
    ) == {"c": 4, None: 30}


def test_key_lookup_scans_small_fraction_of_large_table(spark, lake, as_if_large):
    table = IncrementalTable(lake, KEYED_SPEC)
    table.commit(
        0,
        spark.range(400_000, numPartitions=2).selectExpr(
            "string(id) AS key", "id AS value"
        ),
    )
    expected = {str(i): i for i in range(7, 400_000, 35_000)}
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = table.read(keys=pairs(spark, expected))
        assert dict(result.collect()) == expected
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        len(expected) <= scan.metrics().apply("numOutputRows").value() <= 0.07 * 400_000
    )
    for count in (0, MAX_PROBED_KEYS, MAX_PROBED_KEYS + 1):
        assert (
            table.read(keys=spark.range(count).selectExpr("string(id) AS key")).count()
            == count
        )


def test_compaction_runs_only_after_deletes_and_removes_obsolete_files(spark, lake):
    def list_batch_dirs(subdir):
        return sorted(path.name for path in Path(table.path).glob(f"{subdir}/*"))

    table = IncrementalTable(lake, KEYED_SPEC, compact_every=1)
    for batch_no in range(2):
        table.commit(batch_no, pairs(spark, {str(batch_no): 0}))
    assert list_batch_dirs("snapshots") == []
    for batch_no in range(2, 5):
        table.commit(
            batch_no, pairs(spark, {"0": batch_no}), replaces=pairs(spark, {"0": 0})
        )
    assert (list_batch_dirs("snapshots"), list_batch_dirs("rows")) == (
        ["batch=3", "batch=4"],
        ["batch=4"],
    )
    assert [collect_key_values(table.read(before)) for before in (4, None)] == [
        {"0": 3, "1": 0},
        {"0": 4, "1": 0},
    ]


def test_writer_caches_directory_listing_and_reader_sees_new_batches(
    spark, lake, monkeypatch
):
    reader = IncrementalTable(lake, KEYED_SPEC)
    writer = IncrementalTable(lake, KEYED_SPEC, compact_every=1)
    IncrementalTable(lake, KEYED_SPEC).commit(0, pairs(spark, {"a": 0, "b": 0}))
    writer.commit(1, pairs(spark, {"c": 1}))
    assert reader.batches() == [0, 1]
    with monkeypatch.context() as patcher:
        patcher.setattr(
            filesystem,
            "matching",
            lambda *_: pytest.fail("the folders were listed again"),
        )
        writer.commit(2, pairs(spark, {"a": 2}), replaces=pairs(spark, {"a": 0}))
        assert collect_key_values(writer.read()) == {"a": 2, "b": 0, "c": 1}
    assert collect_key_values(reader.read()) == {"a": 2, "b": 0, "c": 1}


def test_overlapping_contexts_restore_settings_only_after_last_exit(spark):
    key = "spark.tallyhouse.example"
    first, second = (session_settings(spark, {key: "on"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "on"
    assert spark.conf.get(key, None) is None


def test_commit_is_idempotent_and_rejects_out_of_order_batches(spark, lake):
    table = IncrementalTable(lake, KEYED_SPEC)
    assert table.commit(5, pairs(spark, {"a": 1}))
    assert not table.commit(5, pairs(spark, {"a": 2}))
    with pytest.raises(ValueError, match="older"):
        table.commit(4, pairs(spark, {"a": 3}))
    assert collect_key_values(table.read()) == {"a": 1}


def test_failed_commit_leaves_table_unchanged_and_can_be_retried(spark, lake):
    table = IncrementalTable(lake, KEYED_SPEC)
    updates_df = pairs(spark, {"a": 2})
    table.commit(0, pairs(spark, {"a": 1}))
    failing_df = spark.range(1).selectExpr(
        "'a' AS key", "raise_error('lost executor') AS value"
    )
    with pytest.raises(Exception, match="lost executor"):
        table.commit(1, failing_df, replaces=updates_df)
    assert collect_key_values(table.read()) == {"a": 1}
    table.commit(1, updates_df, replaces=updates_df)
    assert collect_key_values(table.read()) == {"a": 2}


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    def create_scratch_dir():
        return Path(
            urlparse(materialize(spark.range(1), "test").inputFiles()[0]).path
        ).parent

    with scratch_scope(spark):
        outer_dir = create_scratch_dir()
        with scratch_scope(spark):
            inner_dirs = [
                create_scratch_dir(),
                *run_in_parallel(spark, create_scratch_dir),
            ]
        assert outer_dir.exists() and not any(path.exists() for path in inner_dirs)
    assert not outer_dir.exists()
    assert outer_dir.is_relative_to(urlparse(shared_folder(spark)).path)


def test_shared_folder_must_be_configured_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=cluster_context, conf={SHARED_FOLDER_SETTING: "hdfs:/s/"}
            )
        )
        == "hdfs:/s"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
