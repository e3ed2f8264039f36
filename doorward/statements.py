"""Reference implementations of each query in DuckDB SQL, stored in ``.sql`` files next to the Spark code.

The statements favor clarity over scalability. They read the input tables through views of
the same names, and the tests compare the Spark jobs' output against their results.
"""

from __future__ import annotations

import re
from pathlib import Path


def statement(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``$other`` placeholder into ``other.sql`` as a subquery."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{statement(match[1])})", path.read_text()
    )
