"""Reference implementations of the jobs in DuckDB SQL.

Each ``sql/<name>.sql`` next to the jobs defines the expected output of the job with that name, favoring clarity
over scalability. The tests compare the two. A statement reads the dataset's tables as views, and declares its
dependencies on other statements in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_SQL_FILES)


def statement(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = (
        " ".join(re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE))
        .replace(",", " ")
        .split()
    )
    return [
        *(
            transitive_dep
            for dep in direct_deps
            for transitive_dep in _resolve_dependencies(dep)
        ),
        name,
    ]


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
