"""Every report with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from blotter.plans.reference_sql import reference_sql
from blotter.registry import REPORTS
from tests.compare import assert_same_rows, duck

CASES = sorted(set(reference_sql()) & set(REPORTS))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    df = REPORTS[name](spark, path)
    expected = duck(path).execute(reference_sql()[name])
    exp_cols = [d[0] for d in expected.description]
    assert df.columns == exp_cols
    assert_same_rows(df.collect(), expected.fetchall(), digits=6, rel=1e-7)
