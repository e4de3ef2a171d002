"""Plain SQL statements of what the queries return, in DuckDB's dialect.

Each `.sql` file lies beside the code it describes and is named for what it computes. The tests
compare the two. A statement uses another as a subquery by writing `${name}`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def statement_names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    """The self-contained statement of that name, over views named like the input tables."""
    text = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda used: f"(\n{statement(used[1])})", text)
