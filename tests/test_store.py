"""Tests for the table store, the output directory lock and the shared scratch directory."""

import os
import subprocess
import sys
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    isnull,
    lit,
    raise_error,
    sequence,
    sha2,
    xxhash64,
)
from pyspark.sql.types import StructType

from optionledger.sources import scratch
from optionledger.sources.changelog import ChangeLog
from optionledger.sources.claim import FolderBusyError, claimed
from optionledger.sources.filesystem import HadoopPath
from optionledger.sources.store import TableStore
from tests.support import assert_same_rows, collect_rows

KEYED_SCHEMA = StructType().add("key", "string").add("value", "integer")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_table_can_be_replaced_by_query_on_itself(spark, store, tmp_path):
    store.replace("t", spark.range(3))
    store.replace("t", store.read("t").filter("id > 0"))
    assert_same_rows(collect_rows(store.read("t")), [(1,), (2,)])
    [previous_version] = (tmp_path / "_replaced" / "t").iterdir()
    assert spark.read.parquet(str(previous_version)).count() == 3


def test_failed_write_leaves_table_unchanged(spark, store, tmp_path):
    store.replace("t", spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(
            "t", spark.range(9).filter(isnull(raise_error("A made-up failure")))
        )
    assert store.read("t").count() == 3 and os.listdir(tmp_path) == ["t"]


def test_failure_between_renames_loses_no_data(spark, store, monkeypatch):
    store.replace("t", spark.range(3), stamp="first")
    original_move_to = HadoopPath.move_to

    def fail_on_staging_move(source, target):
        if "_staging" in str(source):
            raise OSError("A made-up stop")
        original_move_to(source, target)

    monkeypatch.setattr(HadoopPath, "move_to", fail_on_staging_move)
    with pytest.raises(OSError):
        store.replace("t", spark.range(9), stamp="second")
    assert (
        store.read("t").count() == 3
        and store.stamp("t") == "first"
        and not store.leftovers()
    )


def test_batch_append_is_idempotent(spark, store):
    df = spark.range(1)
    assert store.read_batches("t", df.schema).count() == 0
    for batch_id in (0, 1, 1):
        store.append("t", df, batch_id)
    assert_same_rows(collect_rows(store.read_batches("t", df.schema)), [(0, 0), (0, 1)])


def get_input_folders(df) -> set[str]:
    return {"/".join(Path(file).parts[-3:-1]) for file in df.inputFiles()}


def test_change_log_replaces_all_rows_for_changed_keys(spark, store):
    log, expected = ChangeLog(store, "t", KEYED_SCHEMA, ["key"], longest_chain=2), {}
    assert log.current().count() == 0 and log.note() is None
    batches = [
        {},
        {"a": [0, 0], None: [0], "c": [0]},
        {"a": [1]},
        {"a": [2, 2]},
        {None: [3]},
        {},
    ]
    for batch_id, changes in enumerate(batches):
        df = spark.createDataFrame(
            [(k, v) for k in changes for v in changes[k]], KEYED_SCHEMA
        )
        log.record(df, note=batch_id)
        expected |= changes
        assert_same_rows(
            collect_rows(log.current()), [(k, v) for k in expected for v in expected[k]]
        )
        assert log.note() == batch_id


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, store, tmp_path):
    log = ChangeLog(store, "t", KEYED_SCHEMA, ["key"], longest_chain=3)
    log.record(
        spark.createDataFrame([(str(key), 0) for key in range(500)], KEYED_SCHEMA)
    )
    initial_dirs = get_input_folders(log.current())
    for value in (1, 2, 3):
        update_df = spark.createDataFrame([("7", value)], KEYED_SCHEMA)
        log.record(update_df)
        [bucket_dir] = (tmp_path / f"t/batch={value}").glob("bucket=*")
        batch_ids = range(value + 1) if value < 3 else [3]
        assert get_input_folders(log.current(update_df)) == {
            f"batch={n}/{bucket_dir.name}" for n in batch_ids
        }
        assert collect_rows(log.current(update_df)) == [("7", value)]
    rewritten_dirs = {f"batch={batch_id}/{bucket_dir.name}" for batch_id in (0, 3)}
    assert (
        get_input_folders(log.current()) ^ initial_dirs == rewritten_dirs
        and log.current().count() == 500
    )


def test_changes_apply_on_top_of_snapshot_until_next_snapshot(spark, store):
    log = ChangeLog(store, "t", KEYED_SCHEMA, ["key"], longest_chain=2)
    expected = {key: 0 for key in [None, *map(str, range(50))]}
    log.snapshot(spark.createDataFrame(list(expected.items()), KEYED_SCHEMA))
    for changes in ({"7": 1, None: 1}, {"7": 2, "new": 2}):
        log.record(spark.createDataFrame(list(changes.items()), KEYED_SCHEMA))
        expected |= changes
        assert_same_rows(collect_rows(log.current()), expected.items())
    subset_df = spark.createDataFrame([("7", 5), ("8", 5)], KEYED_SCHEMA)
    assert_same_rows(collect_rows(log.current(subset_df)), [("7", 2), ("8", 0)])
    log.snapshot(subset_df, note="whole")
    assert (
        sorted(collect_rows(log.current())) == [("7", 5), ("8", 5)]
        and log.note() == "whole"
    )


def test_high_cardinality_strings_are_dictionary_encoded(spark, store):
    def measure_table_bytes(session, repeats: int) -> int:
        hashes = session.range(40_000, numPartitions=1).select(
            sha2(F.hex("id"), 256).alias("x")
        )
        df = hashes.withColumn("copy", explode(sequence(lit(1), lit(repeats))))
        store.replace("t", df.sortWithinPartitions(xxhash64("x", "copy")).select("x"))
        return sum(
            file.stat().st_size for file in Path(str(store.root), "t").glob("*.parquet")
        )

    baseline_bytes = measure_table_bytes(spark, 1)
    assert measure_table_bytes(spark, 10) < 2 * baseline_bytes
    other_session = spark.newSession()
    other_session.conf.set("parquet.page.row.count.limit", "1000")
    assert measure_table_bytes(other_session, 10) > 5 * baseline_bytes


def test_tables_use_zstd_unless_session_sets_codec(spark, store):
    assert store.replace("t", spark.range(1)).inputFiles()[0].endswith(".zstd.parquet")
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert (
        store.replace("t", other_session.range(1))
        .inputFiles()[0]
        .endswith(".snappy.parquet")
    )


def test_leftover_directories_are_listed_but_not_deleted(spark, store, tmp_path):
    store.replace("t", spark.range(3))
    (tmp_path / "_staging-killed").mkdir()
    store.replace("t", spark.range(4))
    expected = [*tmp_path.glob("_replaced/t/*"), tmp_path / "_staging-killed"]
    assert store.leftovers() == list(map(str, expected)) and all(
        map(Path.exists, expected)
    )


def test_lock_lease_is_renewed_while_run_is_active(store, tmp_path):
    with claimed(store.root, lease_seconds=1):
        time.sleep(1.5)
        with pytest.raises(FolderBusyError), claimed(store.root, lease_seconds=1):
            pass
    assert os.listdir(tmp_path) == []


def test_stale_lock_from_killed_run_expires(store, tmp_path):
    stale_lock = tmp_path / "_claim-killed"
    stale_lock.touch()
    os.utime(stale_lock, (0, time.time() - 600))
    with claimed(store.root):
        assert stale_lock.exists()


def test_temporary_scratch_removes_only_its_own_files(spark):
    def materialize_to_file(df) -> Path:
        return Path(scratch.materialize(df).inputFiles()[0].removeprefix("file://"))

    retained_file = materialize_to_file(spark.range(1))
    with scratch.temporary_scratch(spark):
        temp_file = materialize_to_file(spark.range(1))
        assert temp_file.exists() and temp_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert retained_file.exists() and not temp_file.exists()


def test_application_exit_removes_only_its_own_scratch_directory(tmp_path):
    program = (
        "import sys; from optionledger.session import build_session;"
        "from optionledger.sources.scratch import materialize;"
        "materialize(build_session({'spark.checkpoint.dir': sys.argv[1]}).range(1))"
    )
    other_app_dir = tmp_path / "optionledger" / "application-other"
    other_app_dir.mkdir(parents=True)
    command = [sys.executable, "-c", program, tmp_path]
    root = Path(scratch.__file__).parents[2]
    # The output pipes stay open until the application's JVM exits, so this waits for it too.
    subprocess.run(command, cwd=root, capture_output=True, check=True, timeout=120)
    assert list(other_app_dir.parent.iterdir()) == [other_app_dir]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "tables"
        )
