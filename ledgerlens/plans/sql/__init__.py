"""Reference SQL (DuckDB dialect) stating what a job returns, one file per job, over the
input tables registered as views under their table names.  Tests compare each job with
its file.  ``{name}`` in a file stands for the query of job ``name``."""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda m: reference_sql(m[1]), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
