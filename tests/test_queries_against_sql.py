"""Tests that each query with a reference SQL statement returns the same columns and rows."""

from __future__ import annotations

import pytest

from gapwatch.plans import sql
from gapwatch.plans.catalog import all_queries
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = sorted(sql.find_sql_files())

NON_SQL_QUERY_SCHEMAS = {
    "alert_mail_parts": "schema_name string, check_day date, first_table string, tables bigint, "
    "subject string, body string",
    "coming_day_failure_risk": "tbl_name string, check_day date, probability double",
    "incident_root_causes": "schema_name string, check_day date, position bigint, tbl_name string, "
    "status string, first_failed_at timestamp_ntz, note_outline string, alerted_tables bigint, "
    "timing_score double, note_score double, history_score double, score double",
    "next_day_failure_model": "tbl_name string, check_day date, failed boolean, probability double",
    "note_status_model": "note string, null_status_checks bigint, test_checks bigint, "
    "predicted_status string",
    "stream_first_alerts": "tbl_name string, check_day date, trigger_time timestamp_ntz, "
    "trigger_status string",
}


@pytest.mark.parametrize("name", NON_SQL_QUERY_SCHEMAS)
def test_non_sql_query_returns_rows_with_expected_schema(spark, awkward_dir, name):
    result_df = all_queries()[name](spark, awkward_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == NON_SQL_QUERY_SCHEMAS[name]
    assert result_df.collect()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    result_df = all_queries()[name](spark, awkward_dir)
    assert assert_matches_sql(result_df, sql.load_statement(name), awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, sample_dir), sql.load_statement(name), sample_dir
    )
