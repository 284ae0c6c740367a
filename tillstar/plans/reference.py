"""Reference SQL: each query stated a second time as plain SQL.

The ``sql/`` folder next to this module holds one statement per table or
report (``sql/shared/`` holds building blocks several of them read), written against the source tables and the star's own table names. A
first-line comment ``-- needs: a, b`` names the tables it reads besides the
sources; ``reference_sql`` inlines those (and theirs) as common table
expressions, giving one self-contained statement. The statements are written
for DuckDB and serve as an independent check of the Spark builders.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@lru_cache(maxsize=None)
def sql_text(name: str) -> str:
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        path = SQL_DIR / "shared" / f"{name}.sql"
    raw = path.read_text(encoding="utf-8").strip().rstrip(";")
    return expand_round_half(raw)


def _split_args(text: str) -> list[str]:
    depth, start, args = 0, 0, []
    for i, ch in enumerate(text):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            args.append(text[start:i].strip())
            start = i + 1
    args.append(text[start:].strip())
    return args


def expand_round_half(sql: str) -> str:
    """Expand ``ROUND_HALF(num, den, n)``: integral ``num / den`` rounded half away from zero.

    The division is done on 128-bit integers (no floating point), so halves
    round exactly; the result is a DOUBLE, NULL when ``den`` is 0 or NULL.
    """
    marker = "ROUND_HALF("
    while marker in sql:
        i = sql.index(marker)
        j, depth = i + len(marker), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[j], 0)
            j += 1
        num, den, digits = _split_args(sql[i + len(marker) : j - 1])
        scale = 10 ** int(digits)
        n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
        expr = (
            f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(sign({n}) * ((abs({n}) * {2 * scale} + {d}) // (2 * {d})) AS DOUBLE) / {scale} END)"
        )
        sql = sql[:i] + expr + sql[j:]
    return sql


def needs(name: str) -> list[str]:
    first = sql_text(name).splitlines()[0]
    if not first.startswith("-- needs:"):
        return []
    return [n.strip() for n in first[len("-- needs:") :].split(",") if n.strip()]


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def has_sql(name: str) -> bool:
    return any((folder / f"{name}.sql").exists() for folder in (SQL_DIR, SQL_DIR / "shared"))


def stored_needs(name: str) -> list[str]:
    """Tables without a statement of their own that ``name`` reads; they must exist where it runs."""
    return sorted({d for n in [name, *_ordered_deps(name)] for d in needs(n) if not has_sql(d)})


def _ordered_deps(name: str) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for d in needs(n):
            if d not in order and has_sql(d):
                visit(d)
                order.append(d)

    visit(name)
    return order


def reference_sql(name: str) -> str:
    """One statement computing ``name`` from the source tables and its ``stored_needs``."""
    deps = _ordered_deps(name)
    body = sql_text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{sql_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
