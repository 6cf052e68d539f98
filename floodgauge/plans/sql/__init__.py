"""What the named queries return, stated in plain SQL for DuckDB.

These statements are written for clarity rather than scale, and share no code with the queries, so
the tests can hold one against the other. Each lies beside its query; this folder holds the views
that they have in common.
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """The self-contained SQL of each query that has any, over the inputs by their table names."""
    views, queries = {}, {}
    for path in sorted(_FOLDER.parent.glob("*/*.sql")):
        (views if path.parent == _FOLDER else queries)[path.stem] = path.read_text(
            encoding="utf-8"
        )
    return {name: _prepend_ctes(text, views) for name, text in queries.items()}


def _prepend_ctes(text: str, views: dict[str, str]) -> str:
    used = ",\n".join(
        f"{name} AS (\n{views[name]})"
        for name in _resolve_view_dependencies(text, views)
    )
    return f"WITH {used}\nSELECT * FROM (\n{text})" if used else text


def _resolve_view_dependencies(text: str, views: dict[str, str]) -> dict[str, None]:
    """The views that ``text`` reads, directly or not, each after those it reads itself."""
    found: dict[str, None] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
        if name in views:
            found |= _resolve_view_dependencies(views[name], views) | {name: None}
    return found
