"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

Each ``<name>.sql`` file computes the result of the job of the same name
over views named after the raw tables (``members``, ``listings``, ...).
``{{staging}}`` in a file stands for the staged-table definitions of
``staging.sql``, and ``{{query:NAME}}`` for the whole query of ``NAME.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "staging")


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    text = re.sub(r"\{\{query:(\w+)\}\}", lambda m: load(m.group(1)), text)
    if "{{staging}}" in text:
        staging = (_HERE / "staging.sql").read_text()
        staging = "\n".join(line for line in staging.splitlines() if not line.startswith("--"))
        text = text.replace("{{staging}}", staging.strip())
    return text
