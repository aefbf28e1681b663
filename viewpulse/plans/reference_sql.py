"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``.sql`` file in ``plans/sql`` is named for what it computes and reads
the source tables as views under their own names (``app_events``,
``content_catalog``, ``talent_pages``).  Tests compare the Spark jobs with
these statements.
"""

from __future__ import annotations

from importlib import resources


def queries() -> dict[str, str]:
    """Statement text by query name."""
    folder = resources.files("viewpulse.plans") / "sql"
    out: dict[str, str] = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql") and not item.name.startswith("_"):
            out[item.name[:-4]] = _expand(item.read_text(encoding="utf-8"), folder)
    return out


def _expand(text: str, folder) -> str:
    """Replace ``-- include: name`` lines with the shared statement ``_name.sql``."""
    lines = []
    for line in text.splitlines():
        if line.strip().startswith("-- include:"):
            name = line.split(":", 1)[1].strip()
            lines.append(_expand((folder / f"_{name}.sql").read_text(encoding="utf-8").rstrip(), folder))
        else:
            lines.append(line)
    return "\n".join(lines)
