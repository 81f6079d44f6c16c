"""Plain-Python statement of the statistics rules, used to check the Spark jobs.

Row by row and deliberately simple: it decodes each statistics text with
``json``/``ast`` and applies the first-non-null rule with dictionaries.
"""

from __future__ import annotations

import ast
import json
import re

LABELS = {
    "aces": "ace",
    "double_faults": "df",
    "service_points_won": "svpt",
    "1st_serve_percentage": "1st_serve_percentage",
    "1st_serve_points_won": "1st_serve_points_won",
    "2nd_serve_points_won": "2nd_serve_points_won",
    "break_points_saved": "break_points_saved",
    "1st_return_points_won": "1st_return_points_won",
    "2nd_return_points_won": "2nd_return_points_won",
    "break_points_converted": "break_points_converted",
    "return_points_won": "return_points_won",
    "total_points_won": "total_points_won",
    "last_10_balls": "last_10_balls",
    "match_points_saved": "match_points_saved",
    "service_games_won": "service_games_won",
    "return_games_won": "return_games_won",
    "total_games_won": "total_games_won",
}


def decode(text):
    if text is None or text.strip() in ("", "[]"):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    return value if isinstance(value, list) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def explode(rows):
    """rows: iterable of (src_ord, event_key, statistics) -> list of entry tuples."""
    out = []
    for src_ord, key, text in rows:
        items = decode(text)
        if not items:
            continue
        for pos, item in enumerate(items):
            if isinstance(item, dict):
                out.append(
                    (
                        src_ord,
                        key,
                        pos,
                        as_text(item.get("player_key")),
                        as_text(item.get("stat_period")),
                        as_text(item.get("stat_name")),
                        as_text(item.get("stat_value")),
                    )
                )
    return out


def number(value):
    if value is None:
        return None
    s = value.replace("%", "")
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None


def wide(entries):
    """First non-null raw value per (match, player, statistic) -> {(m, p): {stat: number}}."""
    best = {}
    for src_ord, key, pos, player, period, name, value in entries:
        if period != "match" or key is None or player is None or value is None or name is None:
            continue
        stat = LABELS.get(name.lower().replace(" ", "_"))
        if stat is None:
            continue
        k = (key, player, stat)
        if k not in best or (src_ord, pos) < best[k][0]:
            best[k] = ((src_ord, pos), value)
    table = {}
    for (m, p, stat), (_, value) in best.items():
        table.setdefault((m, p), {})[stat] = number(value)
    return table
