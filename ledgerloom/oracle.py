"""Reference SQL kept beside the operators, as plain-SQL statements of what a job returns.

Each ``<name>.sql`` file is written for DuckDB over the shop tables registered as views
under their own names. The statements use the literal formulation (``OR`` joins,
grids, windows) so that comparing them with the Spark jobs checks the rewrites.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    """Replace each line ``@other`` with the text of statement ``other``."""
    if name in seen:
        raise ValueError(f"statement {name!r} includes itself")
    lines = []
    for line in raw[name].splitlines():
        stripped = line.strip()
        if stripped.startswith("@"):
            lines.append(_expand(stripped[1:], raw, seen + (name,)))
        elif not stripped.startswith("--"):
            lines.append(line)
    return "\n".join(lines)


def statements() -> dict[str, str]:
    """Every reference SQL statement in the package, by job name, with includes expanded."""
    raw = {path.stem: path.read_text(encoding="utf-8") for path in sorted(_HERE.rglob("*.sql"))}
    return {name: _expand(name, raw) for name in raw}
