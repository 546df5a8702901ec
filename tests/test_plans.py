"""Every analysis plans as JVM-side operators a cluster can spread out.

No Python UDF, no Cartesian product or nested-loop join, and a gather into one
partition only above an aggregate (rankings over platforms, types or
countries), never over item-level rows.
"""

from __future__ import annotations

import inspect
import re

import pytest

from usagelens import jobs

# Jobs that write result tables when called; their plans are read-backs.
WRITERS = {
    "first_year_downloads",
    "platform_tier_scorecard",
    "ingest_item_reports",
    "ingest_country_reports",
    "incremental_usage_merge",
    "usage_stream_ingest",
    "csv_report_roundtrip",
    "scorecard_from_csv",
    "country_comparison_from_csv",
    "full_comparison_run",
    "yearly_reports_joined",
    "surviving_item_catalog",
    "scorecard_uncertainty",
}
NAMES = sorted(
    n
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITERS
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm_and_partitioned(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [t for t in FORBIDDEN if t in plan]
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            scan = next((j for j in range(i + 1, len(lines)) if "Scan " in lines[j]), len(lines))
            assert any("HashAggregate" in x for x in lines[i + 1 : scan]), "\n".join(lines[i:scan])


# Results without titles; some also write tables.
WITHOUT_TITLES = [
    "item_lifetime_downloads",
    "platform_year_totals",
    "rolling_year_downloads",
    "surviving_item_catalog",
    "projected_first_year_downloads",
    "platform_yoy_growth",
    "scoring_attrition",
    "repeated_report_lines",
    "late_delivery_impact",
    "item_type_monthly_downloads",
    "first_download_cohorts",
]


@pytest.mark.parametrize("name", WITHOUT_TITLES)
def test_titles_are_not_shuffled_to_compare_lines(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"Aggregate\(keys=\[[^\]]*title#", plan)


def test_files_are_compared_by_hashes_of_their_lines_first(spark, data_dir):
    assert re.search(r"Aggregate\(keys=\[file_id#[0-9]+L, _h1#", _plan(jobs.resent_file_pairs(spark, f"{data_dir}/sf0.001")))


def test_empty_months_are_found_before_they_become_rows(spark, data_dir):
    assert "Expand" not in _plan(jobs.item_month_gaps(spark, f"{data_dir}/sf0.001"))


def test_links_are_not_shuffled_to_score_by_rows(spark, data_dir):
    assert not re.search(r"Aggregate\(keys=\[[^\]]*uri#", _plan(jobs.score_unit_differences(spark, f"{data_dir}/sf0.001")))


def test_monthly_totals_read_only_needed_columns(spark, data_dir):
    df = jobs.item_type_composition(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().toString() + text)
    assert schemas and all("title" not in s and "authors" not in s for s in schemas)
