"""Reference SQL for the jobs, run in DuckDB against views of the source tables.

The ``.sql`` file next to a job defines its expected output, without any of the job's scaling
optimizations. The tests compare the two. A ``{name}`` placeholder in a file is replaced with the
query in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def render_sql(name: str, *extra_folders: Path) -> str:
    """Render ``name.sql``, from this package or ``extra_folders``, as a complete statement."""
    files = {
        path.stem: path
        for root in (_PACKAGE, *extra_folders)
        for path in root.rglob("*.sql")
    }

    def expand_includes(stem: str) -> str:
        sql = files[stem].read_text(encoding="utf-8")
        return _INCLUDE.sub(lambda match: f"(\n{expand_includes(match.group(1))})", sql)

    return with_conformed_ctes(expand_includes(name))


def with_conformed_ctes(query: str) -> str:
    """Prepend the CTEs for the conformed tables and shared rules to ``query``."""
    ctes = (_PACKAGE / "sources" / "conformed_tables.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"
