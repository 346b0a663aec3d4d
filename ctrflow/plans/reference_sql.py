"""Reference SQL of some jobs, for checking them with another engine.

Each file in the `sql` folder beside this module states, in plain SQL over
the input tables (one view per table name), what the job of the same name
returns. They are used by the tests, not by the jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("ctrflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("ctrflow.plans").joinpath("sql", f"{name}.sql").read_text()
