"""DuckDB statements that state what the deterministic queries return.

They are an independent, single-machine description used to test the Spark
jobs on small tables: each ``sql/<query>.sql`` file holds the final SELECT,
and the shared common table expressions (parsed segments, resolved sort
requests) are prepended here. Tables are expected as views named after them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Queries over sort requests also need the resolved-requests expressions.
_REQUEST_QUERIES = {"sort_request_status", "sort_file_requests", "resolve_output_targets", "verify_sort_output",
                    "sorted_runs", "multi_pass_merge", "request_run_plan", "merge_late_segments"}
# Queries over generate requests only read gen_requests.
_STANDALONE = {"gen_request_status", "plan_generation"}
_SHARED = {"segments", "requests"}


def duckdb_queries() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _SHARED)


def duckdb_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if name in _STANDALONE:
        return body
    ctes = [(SQL_DIR / "segments.sql").read_text().strip()]
    if name in _REQUEST_QUERIES:
        ctes.append((SQL_DIR / "requests.sql").read_text().strip())
    return "WITH " + ",\n".join(_strip_comments(c) for c in ctes) + "\n" + body


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
