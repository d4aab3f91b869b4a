"""Independent DuckDB statements of what the jobs compute, for testing.

Each ``operators/sql/<job>.sql`` file is the final query of one job; its first
line names the shared common-table blocks (``operators/sql/blocks``) it builds
on. The statements run over views named after the raw tables
(``url_messages``, ``url_list``, ``repo_files``, ``result_log``).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
BLOCK_DIR = SQL_DIR / "blocks"

_DECODE = re.compile(r"\{decode:(\w+)\}")
_CTE_START = re.compile(r"^\s*\w+ AS \(", re.S)


def _utf8_repair(column: str) -> str:
    template = (BLOCK_DIR / "utf8_repair.sql").read_text()
    body = "\n".join(line for line in template.splitlines() if not line.startswith("--"))
    return body.replace("{col}", column)


def _block(name: str) -> str:
    text = (BLOCK_DIR / f"{name}.sql").read_text()
    return _DECODE.sub(lambda m: _utf8_repair(m.group(1)), text).strip()


def statement(name: str) -> str:
    """The complete DuckDB statement of job ``name``."""
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    header, body = lines[0], "\n".join(lines[1:]).strip()
    blocks = [b.strip() for b in header.split(":", 1)[1].split(",") if b.strip()]
    ctes = [_block(b) for b in blocks]
    if _CTE_START.match(body):
        ctes.append(body[: _final_select(body)].strip().rstrip(","))
        body = body[_final_select(body):]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _final_select(body: str) -> int:
    """Offset of the statement's final SELECT (the first one at nesting depth 0)."""
    depth = 0
    for i, ch in enumerate(body):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif depth == 0 and body.startswith("SELECT", i) and (i == 0 or not body[i - 1].isalnum()):
            return i
    raise ValueError("no final SELECT")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


ORACLE_SQL = {n: statement(n) for n in names()}
