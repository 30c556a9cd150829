"""Test corpus jobs via the CLI against reference SQL, and test recovery from task failures."""

import duckdb
import pytest
from pyspark import TaskContext

from tests.helpers import assert_tables_equal
from wakeline import cli
from wakeline.llm import jobs, jobs_sql, token_files, warc
from wakeline.llm.task_files import publish

SQL_BY_JOB = {
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
    jobs.duplicate_groups: jobs_sql.DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_cli_job_matches_reference_sql(spark, tiny_dir, tmp_path, capsys, job):
    cli.main([job.__name__, tiny_dir, str(tmp_path)], modules=[jobs])
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{tiny_dir}/{name}.parquet").to_view(name)
        expected = connection.sql(SQL_BY_JOB[job]).to_arrow_table()
    assert_tables_equal(spark.read.parquet(capsys.readouterr().out.strip()), expected)


@pytest.mark.parametrize(
    ("job", "writer"), [(jobs.tokenize_corpus, token_files), (jobs.archive_pages, warc)]
)
def test_failed_write_task_does_not_corrupt_output(
    spark, tiny_dir, tmp_path, monkeypatch, job, writer
):
    def fail_first_attempt(folder, name):
        if TaskContext.get().attemptNumber() == 0:
            with publish(folder, name) as stream:
                stream.write(b"half a file, corrupted on purpose")
                raise RuntimeError("task lost on purpose")
        return publish(folder, name)

    expected_df = job(spark, tiny_dir)
    monkeypatch.setattr(writer, "publish", fail_first_attempt)
    assert_tables_equal(job(spark, tiny_dir, str(tmp_path)), expected_df)
    assert list(tmp_path.rglob("_pending-*"))
