"""Tests for listing and running jobs from the command line."""

from optionledger.__main__ import main
from optionledger.jobs import JOBS
from optionledger.sources.store import TableStore
from optionledger.streaming.monitoring import ERROR_RATES_TABLE
from tests.support import assert_matches_sql, collect_rows


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed) == list(JOBS) and all(
        description.endswith(".") for description in listed.values()
    )


def test_run_writes_report_to_table_named_after_job(spark, tmp_path, odd_dir):
    main(["run", "option_take_rate", odd_dir, str(tmp_path)])
    report_df = TableStore(spark, str(tmp_path)).read("option_take_rate")
    assert_matches_sql(report_df, JOBS["option_take_rate"], odd_dir)


def test_streaming_job_writes_its_own_tables(spark, tmp_path, odd_dir):
    main(["run", "stream_error_rate", odd_dir, str(tmp_path), "--files-per-batch", "1"])
    assert TableStore(spark, str(tmp_path)).next_batch(ERROR_RATES_TABLE) == 1


def test_sql_file_runs_against_stored_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    query_path = tmp_path / "large_ids.sql"
    store.replace("numbers", spark.range(4))
    query_path.write_text("SELECT id FROM Numbers WHERE id > :limit;")
    main(["sql", str(query_path), str(store.root), "limit=2"])
    assert collect_rows(store.read("large_ids")) == [(3,)]


def test_leftovers_prints_orphaned_staging_dirs(spark, tmp_path, capsys):
    (tmp_path / "_staging-killed").mkdir()
    main(["leftovers", str(tmp_path)])
    assert capsys.readouterr().out == f"{tmp_path}/_staging-killed\n"
