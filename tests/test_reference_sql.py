"""Every job that has reference SQL gives the same rows as DuckDB running that SQL, on the
regular tables and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import importlib

import pytest

from quarry.plans import reference_sql, sql_jobs
from tests.compare import assert_same, duck

DOMAINS = ["incidents", "panel", "sales", "search", "reviews", "documents", "boxes", "rain"]
CASES = [(d, j) for d in DOMAINS for j in sql_jobs(d)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("domain,job", CASES)
def test_matches_reference_sql(spark, data_dir, domain, job, folder):
    root = f"{data_dir}/{folder}"
    module = importlib.import_module(f"quarry.plans.{domain}")
    result = getattr(module, job)(spark, root)
    assert_same(result, duck(root, reference_sql(domain, job)))
