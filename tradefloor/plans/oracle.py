"""DuckDB statements of what the deterministic queries return, used as test oracles.

Each ``sql/<query>.sql`` file is the SQL for one query over the tables
registered as views under their names.  ``{name}`` expands to
the statement in ``sql/<name>.sql``; ``conformed_bars``, ``strategy_frame``,
``scored_standin`` and ``macd_lines`` are building blocks only.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BUILDING_BLOCKS = ("conformed_bars", "strategy_frame", "scored_standin", "macd_lines")


def _expand(text: str, blocks: dict[str, str]) -> str:
    for _ in range(3):
        for name, body in blocks.items():
            text = text.replace("{" + name + "}", body)
    return text


def oracle_queries() -> dict[str, str]:
    blocks = {path.stem: path.read_text().strip() for path in SQL_DIR.glob("*.sql")}
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in BUILDING_BLOCKS:
            continue
        out[path.stem] = _expand(path.read_text().strip(), blocks)
    return out
