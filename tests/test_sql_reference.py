"""Every job that states its result in SQL matches that SQL on DuckDB."""

import importlib
import os
import pkgutil

import pytest

import ludotheque.plans
from tests.oracle import diff, duck


def _jobs_with_sql():
    found = []
    for info in pkgutil.iter_modules(ludotheque.plans.__path__):
        mod = importlib.import_module(f"ludotheque.plans.{info.name}")
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                job = getattr(mod, attr[:-4].lower(), None)
                if job is not None:
                    found.append((attr[:-4].lower(), job, value))
    return sorted(found, key=lambda t: t[0])


JOBS = _jobs_with_sql()


def test_sql_found():
    assert len(JOBS) >= 40


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    base = os.path.join(data_root, folder)
    problem = diff(job(spark, base), duck(base), sql)
    assert not problem, f"{name} on {folder}: {problem}"
