"""Plain-Python statements of the parsing and checking rules, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import re
from pathlib import Path

import pandas as pd

REQUIRED = ("game_date", "home_team", "away_team", "home_score", "away_score", "points_total", "location")
GATE_KEYS = ("game_date", "home_team", "away_team", "home_score", "away_score", "location")


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def leading_array(text: str):
    """The JSON array at the start of ``text`` (leading spaces allowed, trailing text ignored), or None."""
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def response_body(text: str):
    for fence in ("```json", "```"):
        i = text.find(fence)
        if i >= 0:
            rest = text[i + len(fence):]
            j = rest.find("```")
            text = rest if j < 0 else rest[:j]
            break
    k = text.find("[")
    return None if k < 0 else text[k:]


def parsed_responses(data_dir: str):
    """(response_id, sport, feed_date, position, record object or None, error)."""
    out = []
    for r in table(data_dir, "feed_responses").itertuples():
        body = response_body(r.text)
        items = None if body is None else leading_array(body)
        if items is None:
            out.append((r.response_id, r.sport, r.feed_date, None, None, "no_json"))
        for i, item in enumerate(items or []):
            out.append((r.response_id, r.sport, r.feed_date, i, item, None))
    return out


def batch_records(data_dir: str):
    """(batch_id, sport, position, record object or None, error)."""
    out = []
    for b in table(data_dir, "game_batches").itertuples():
        items = leading_array(b.content) if b.content is not None else None
        if items is None:
            out.append((b.batch_id, b.sport, None, None, "unreadable"))
        for i, item in enumerate(items or []):
            out.append((b.batch_id, b.sport, i, item, None))
    return out


def is_json_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def parse_date(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", v):
        return None
    y, m, d = (int(x) for x in v.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def rejection(rec):
    if not isinstance(rec, dict) or any(rec.get(k) is None for k in REQUIRED):
        return "missing_field"
    if parse_date(rec["game_date"]) is None:
        return "bad_date"
    if not (is_json_int(rec["home_score"]) and is_json_int(rec["away_score"])):
        return "bad_score"
    if not is_json_int(rec["points_total"]):
        return "bad_total"
    return None


def gate_fails(sport: str, rec) -> bool:
    if not isinstance(rec, dict) or any(k not in rec for k in GATE_KEYS):
        return True
    if not (is_json_int(rec["home_score"]) and is_json_int(rec["away_score"])):
        return True
    if sport in ("nhl", "nfl") and not ("points_total" in rec and is_json_int(rec["points_total"])):
        return True
    return False


def alias_map(data_dir: str) -> dict:
    out = {}
    for a in table(data_dir, "team_aliases").itertuples():
        if a.alias not in out or a.canonical < out[a.alias]:
            out[a.alias] = a.canonical
    return out
