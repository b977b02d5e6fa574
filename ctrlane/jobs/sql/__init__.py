"""DuckDB SQL that states what some jobs return, used to test them.

Each file is named after the job it checks and reads the input tables as
views named after the tables.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql")) as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))
