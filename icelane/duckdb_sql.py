"""What the jobs return, stated plainly in DuckDB SQL.

Each `.sql` file lies beside the job that it describes and takes the most direct way to the same
rows, however badly that would scale. The tests compare the two. The jobs never use these files.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_duckdb_sql(name: str) -> str:
    """The text of `<name>.sql`, with each `${other}` replaced by that file as a subquery."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    text = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda found: f"(\n{load_duckdb_sql(found[1])})", text
    )
