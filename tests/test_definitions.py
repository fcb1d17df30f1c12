"""Test that every job with a SQL definition matches it exactly on typical, edge-case and empty tables."""

import pytest

from tests.comparing import assert_tables_equal, row_counts, run_sql
from tripflow.cli import discover_jobs
from tripflow.plans.definitions import load_sql_definition, has_sql_definition

# These jobs train a model and are checked against their SQL definitions in test_end_to_end.
END_TO_END_JOBS = ("run_all_stages", "propagate_reissued_months")
JOBS_WITH_SQL_DEFINITION = [
    name
    for name in discover_jobs()
    if has_sql_definition(name) and name not in END_TO_END_JOBS
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(spark, dataset, name):
    assert_tables_equal(
        discover_jobs()[name](spark, dataset.folder),
        run_sql(dataset.folder, load_sql_definition(name)),
    )


@pytest.mark.parametrize(
    "preview, stage",
    [
        ("preview_ingested", "ingest_monthly_files"),
        ("preview_cleaned", "clean_trips"),
        ("preview_enriched", "enrich_with_weather"),
    ],
)
def test_preview_returns_up_to_five_rows_of_stage_output(
    spark, dataset, preview, stage
):
    preview_table = discover_jobs()[preview](spark, dataset.folder).toArrow()
    stage_table = run_sql(dataset.folder, load_sql_definition(stage)).select(
        preview_table.column_names
    )
    assert len(preview_table) == min(5, len(stage_table))
    assert row_counts(preview_table) <= row_counts(stage_table)
