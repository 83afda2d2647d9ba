"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes the named job's result directly over the
stored tables registered as views under their table names. The test suite
runs these statements in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """The statement for ``name``; ``{{other}}`` inside it stands for the
    statement of job ``other`` as a subquery."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for other in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{%s}}" % other, "(\n" + load(other) + "\n)")
    return text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
