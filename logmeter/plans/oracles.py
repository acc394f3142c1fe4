"""Plain SQL statements of what some named queries return.

Each ``sql/<name>.sql`` file restates one query in DuckDB SQL over the input
tables (registered as views under their table names). They are independent
checks of the Spark jobs, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    """The statement of ``name``; ``{{other}}`` inserts another statement as a subquery."""
    text = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    for other in names():
        token = "{{" + other + "}}"
        if token in text:
            text = text.replace(token, sql(other))
    return text
