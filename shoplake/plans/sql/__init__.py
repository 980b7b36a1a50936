"""DuckDB SQL stating what some jobs return, used to test them over the same tables.

Each ``<query>.sql`` file holds one statement over the landed tables, registered as views
under their table names. Markers such as ``@MESSAGES@`` and ``@CHANGES@`` expand to shared common table
expressions: the parse of the app log and of the change stream, page views, visits and the
order-wide lines (``messages.sql``, ``changes.sql``, ``page_views.sql``, ``visits.sql``, ``wide.sql``), and the last state of every order (``order_states.sql``).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SHARED = {"@MESSAGES@": "messages.sql", "@CHANGES@": "changes.sql",
          "@VISITS@": "visits.sql", "@WIDE@": "wide.sql", "@ORDER_STATES@": "order_states.sql"}


def _expand(text: str) -> str:
    for marker, name in SHARED.items():
        if marker in text:
            text = text.replace(marker, _expand((HERE / name).read_text().strip()))
    return text


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that has one."""
    shared = set(SHARED.values())
    return {p.stem: _expand(p.read_text()) for p in sorted(HERE.glob("*.sql")) if p.name not in shared}
