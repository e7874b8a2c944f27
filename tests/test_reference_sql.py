"""Jobs whose result plain SQL can state, compared with DuckDB over the same landed tables."""

from __future__ import annotations

import os

import pytest

from conftest import duck, rows
from telelake.plans import bronze, queries

CASES = [
    ("bronze_status", bronze.bronze_status, bronze.BRONZE_STATUS_SQL),
    ("scrub_non_json_lines", bronze.scrub_non_json_lines, bronze.SCRUB_NON_JSON_LINES_SQL),
    ("rule_lists", queries.rule_lists, queries.RULE_LISTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    want = sorted(tuple(r) for r in duck(root).execute(sql).fetchall())
    got = rows(job(spark, root))
    assert got == want
