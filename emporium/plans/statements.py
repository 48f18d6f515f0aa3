"""Independent SQL statements of what the batch queries return, for testing them.

Each `sql/NAME.sql` file holds one statement over the raw tables (registered as views
under their table names) and over other statements it names in a `-- uses:` line.
`statement(name)` inlines those dependencies as common table expressions, giving one
self-contained query that any SQL engine with JSON functions (DuckDB here) can run.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _body(name: str) -> tuple[list[str], str]:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    m = re.search(r"^--\s*uses:\s*(.*)$", text, flags=re.MULTILINE)
    deps = [d.strip() for d in m.group(1).split(",") if d.strip()] if m else []
    return deps, text.strip().rstrip(";")


def _ordered(name: str, seen: dict[str, str], order: list[str]) -> None:
    if name in seen:
        return
    deps, body = _body(name)
    for d in deps:
        _ordered(d, seen, order)
    seen[name] = body
    order.append(name)


def statement(name: str) -> str:
    seen: dict[str, str] = {}
    order: list[str] = []
    _ordered(name, seen, order)
    ctes = [f"{n} AS (\n{seen[n]}\n)" for n in order[:-1]]
    main = seen[name]
    if ctes and re.match(r"(?is)^(--[^\n]*\n\s*)*with\b", main):
        main = f"SELECT * FROM (\n{main}\n)"
    return ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main


def statements(query_names: list[str] | None = None) -> dict[str, str]:
    return {n: statement(n) for n in (query_names or names())}
