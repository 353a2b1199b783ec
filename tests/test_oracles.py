"""Each job against the DuckDB SQL that states what it returns."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens import sql as reference_sql

from .conftest import assert_same_rows, duck_rows

CHECKED = reference_sql.available()


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, name, folder):
    import os
    root = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    cols, rows = duck_rows(root, reference_sql.load(name))
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, cols, rows)
