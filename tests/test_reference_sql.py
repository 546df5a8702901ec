"""Every query with reference SQL returns exactly what the SQL states.

Checked on the small clean tables and on the copy with nulls, repeated rows
and repeated keys. The cohort cut-offs are scaled down so that the small
tables have peer and reported platforms.
"""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from usagelens import DEFAULTS, jobs
from usagelens.plans import render_sql, sql_names

SCALED = DEFAULTS.replace(listed_over=100, scored_over=50)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    params = SCALED if folder == "odd" else DEFAULTS.replace(listed_over=10, scored_over=5)
    assert_same(getattr(jobs, name)(spark, tables, params), duck(tables), render_sql(name, params))


def test_default_cut_offs_on_largest_tables(spark, data_dir):
    """With the default cut-offs the largest tables have a peer cohort; its scorecard matches SQL."""
    tables = f"{data_dir}/sf0.1"
    df = jobs.platform_tier_scorecard(spark, tables)
    assert df.count() > 0
    assert_same(df, duck(tables), render_sql("platform_tier_scorecard"))
