"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file computes one query directly from the raw tables, registered as views
under their table names, independently of the Spark code. Tests run both and
compare. A file may start its ``WITH`` clause with ``/*events*/``, which
expands to the shared definitions in ``_events.sql``: ``act`` and ``aud``
(first copy per non-empty id), ``std`` (standard fields over both) and
``chatmsg`` (first copy per chat message id among listed chats).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_MARK = "/*events*/"


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    if _MARK in text:
        common = (_HERE / "_events.sql").read_text().strip()
        text = text.replace(_MARK, common + ",")
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
