"""Reference SQL definitions of job outputs, in the DuckDB dialect.

Each definition is a file in the ``sql`` directory next to its job and refers to input tables by
name. A leading ``-- uses: a, b`` line declares dependencies on shared CTEs in ``operators/sql``.
The definitions specify the exact expected results, and the tests validate the jobs against them.
"""

import re
from importlib.resources import files

_JOB_PACKAGES = ("logvigil.plans", "logvigil.streaming")
_SHARED_PACKAGE = "logvigil.operators"


def _find_job_files() -> dict:
    sql_dirs = (files(package) / "sql" for package in _JOB_PACKAGES)
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def list_sql_jobs() -> list[str]:
    """Return the sorted names of jobs that have a SQL definition."""
    return sorted(_find_job_files())


def load_sql_definition(job_name: str) -> str:
    """Return a job's reference SQL as a single statement, including the CTEs it depends on."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        uses_match = re.match(r"-- uses: (.*)", statement)
        for name in uses_match.group(1).split(", ") if uses_match else ():
            cte_sql = (files(_SHARED_PACKAGE) / "sql" / f"{name}.sql").read_text(
                "utf-8"
            )
            collect_dependencies(cte_sql)
            ctes[name] = cte_sql

    statement = _find_job_files()[job_name].read_text("utf-8")
    collect_dependencies(statement)
    if not ctes:
        return statement
    return (
        "WITH RECURSIVE\n"
        + ",\n".join(ctes.values())
        + f"SELECT * FROM (\n{statement})"
    )
