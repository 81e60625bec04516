"""Reference SQL for the warehouse jobs, written for DuckDB.

Each job with a statement of what it returns has a ``sql/<job>.sql`` file
that computes the same result with plain SQL over the incoming tables,
registered as views under their own names.  The tests run both and compare.
A file may start with ``-- uses: a, b`` to name shared building blocks from
``sql/_<block>.sql``; they are prefixed as common table expressions, with
the blocks they themselves use, in dependency order.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


@cache
def _block(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text()


def _ordered_blocks(names: list[str]) -> list[str]:
    out: list[str] = []

    def visit(n: str) -> None:
        if n in out:
            return
        for dep in _uses(_block(n)):
            visit(dep)
        out.append(n)

    for n in names:
        visit(n)
    return out


def _strip_header(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(job: str) -> str:
    """The complete DuckDB statement for ``job``."""
    text = (SQL_DIR / f"{job}.sql").read_text()
    return with_blocks(_strip_header(text), _uses(text))


def with_blocks(body: str, uses: list[str]) -> str:
    """``body`` prefixed with the shared blocks it uses, as common table expressions."""
    blocks = _ordered_blocks(uses)
    body = body.strip().rstrip(";")
    if not blocks:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_strip_header(_block(b))}\n)" for b in blocks)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
