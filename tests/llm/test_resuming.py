"""Test that a resumed pipeline reruns only incomplete or stale stages."""

import pytest
from pyspark.sql import functions as F

from depotflow.llm.resuming import run_stages, stage_report
from depotflow.sources.schemas import Table
from tests.llm.support import DOCUMENTS_SCHEMA
from tests.support import write_tables

DOCUMENTS_TABLE = Table("documents", DOCUMENTS_SCHEMA)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner for named filters that returns the executed stages and remaining IDs."""
    write_tables(
        tmp_path,
        {DOCUMENTS_TABLE: [(1, "é"), (2, "two"), (3, None), (4, "four")]},
        part="first",
    )

    def run_filters(**conditions):
        executed_stages = []

        def make_stage(name):
            def apply_filter(spark, docs, data_dir):
                executed_stages.append(name)
                return docs.filter(conditions[name])

            return name, apply_filter

        result_df = run_stages(
            spark, [*map(make_stage, conditions)], str(tmp_path), f"{tmp_path}/work"
        )
        return executed_stages, sorted(row.doc_id for row in result_df.collect())

    return run_filters


def test_reruns_failed_stage_and_skips_completed_stages(spark, tmp_path, run):
    with pytest.raises(Exception, match="stopped"):
        run(
            low="doc_id < 4", odd=F.assert_true(F.col("doc_id") < 3, "stopped").isNull()
        )
    assert run(low="doc_id < 4", odd="doc_id % 2 = 1") == (["odd"], [1, 3])
    assert run(low="doc_id < 4", odd="doc_id % 2 = 1") == ([], [1, 3])
    report = stage_report(spark, f"{tmp_path}/work").drop("folder")
    assert report.collect() == [(1, "low", 3, 5), (2, "odd", 2, 2)]


def test_new_input_file_or_replaced_stage_invalidates_downstream_stages(tmp_path, run):
    run(low="doc_id < 4", odd="doc_id % 2 != 0")
    write_tables(tmp_path, {DOCUMENTS_TABLE: [(-1, "late")]}, part="second")
    assert run(low="doc_id < 4", odd="doc_id % 2 != 0") == (["low", "odd"], [-1, 1, 3])
    assert run(high="doc_id > 1", odd="doc_id % 2 != 0") == (["high", "odd"], [3])


def test_handles_empty_stage_output(spark, tmp_path, run):
    assert stage_report(spark, f"{tmp_path}/work").isEmpty()
    assert run(none="false", odd="doc_id % 2 = 1") == (["none", "odd"], [])
    assert [
        row["rows"] for row in stage_report(spark, f"{tmp_path}/work").collect()
    ] == [0, 0]
