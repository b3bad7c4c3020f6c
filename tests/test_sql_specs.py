"""Tests that query results exactly match their SQL specifications, where one exists."""

import pytest

from faultline.registry import discover_queries
from faultline.sources.queries import validate_lookup_files
from faultline.specs import find_spec_files, load_sql_spec
from tests.comparison import assert_matches_sql, collect_rows

QUERIES_WITH_SPECS = sorted(discover_queries().keys() & find_spec_files().keys())


def test_validation_reports_problem_if_and_only_if_export_is_invalid(spark, fleet):
    validation_df = validate_lookup_files(spark, fleet)
    assert_matches_sql(
        validation_df.drop("problem"), fleet, load_sql_spec("export_verdicts")
    )
    assert all(
        valid == (problem is None)
        for valid, problem in collect_rows(validation_df.select("valid", "problem"))
    )
