"""End-to-end jobs. Each public job takes ``(spark, root)``, where ``root`` is the folder holding
the input tables as ``<name>.parquet``, and returns a DataFrame. A job's reference SQL, where its
result can be stated in SQL, sits beside its code as ``<job>.sql`` (DuckDB dialect, tables as
views under their own names); :func:`reference_sql` loads it."""

from __future__ import annotations

from importlib import resources


def reference_sql(domain: str, job: str) -> str:
    """The reference SQL text of ``job`` in plan package ``domain``."""
    return resources.files(f"quarry.plans.{domain}").joinpath(f"{job}.sql").read_text()


def package_sql(package: str, job: str) -> str:
    """The reference SQL text of ``job`` stored beside the code of ``package``."""
    return resources.files(package).joinpath(f"{job}.sql").read_text()


def sql_jobs(domain: str) -> list[str]:
    """Names of the jobs in ``domain`` that have reference SQL."""
    folder = resources.files(f"quarry.plans.{domain}")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
