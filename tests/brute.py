"""Plain-Python statements of the core rules, for checking the Spark jobs.

Slow and simple on purpose: one record at a time with the ``json`` module.
"""

from __future__ import annotations

import datetime as dt
import json
import re

UTC = dt.timezone.utc
_WS = "[ \t\n\x0b\f\r]"
COUNT_RE = re.compile(rf"^{_WS}*([+-]?[0-9]+)(?:\.[0-9]+)?{_WS}*$")
TS_RE = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
COUNTERS = ("view_count", "like_count", "comment_count")


def text_of(v):
    """A JSON value as Spark reads it into a string field."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_count(s):
    if s is None:
        return None
    m = COUNT_RE.match(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def parse_ts(s):
    if s is None:
        return None
    m = TS_RE.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7)
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = dt.datetime(y, mo, d, h, mi, se, micros, tzinfo=UTC)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def snapshot_ts(file_name):
    m = re.search(r"[0-9]+", file_name)
    if not m:
        return None
    return dt.datetime.fromtimestamp(int(m.group(0)), UTC)


def _obj(v):
    return v if isinstance(v, dict) else None


def record_fields(rec):
    """Typed fields of one parsed record (a dict or anything else)."""
    rec = _obj(rec) or {}
    sn = _obj(rec.get("snippet")) or {}
    st = _obj(rec.get("statistics")) or {}
    return {
        "video_id": text_of(rec.get("id")),
        "title": text_of(sn.get("title")),
        "channel_title": text_of(sn.get("channelTitle")),
        "category": text_of(sn.get("categoryId")),
        "channel_id": text_of(sn.get("channelId")),
        "view_count": parse_count(text_of(st.get("viewCount"))),
        "like_count": parse_count(text_of(st.get("likeCount"))),
        "comment_count": parse_count(text_of(st.get("commentCount"))),
        "published_at": parse_ts(text_of(sn.get("publishedAt"))),
    }


def load_array(content):
    if content is None:
        return None
    try:
        v = json.loads(content)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def bronze(files):
    """files: iterable of dicts with file_name, landed_at, content."""
    out = []
    for f in files:
        arr = load_array(f["content"])
        if arr is None:
            continue
        for i, el in enumerate(arr):
            row = {"file_name": f["file_name"], "position": i, "snapshot_ts": snapshot_ts(f["file_name"]), "landed_at": f["landed_at"]}
            row.update(record_fields(el))
            out.append(row)
    return out


def _desc_key(v):
    # Sort key where a larger value ranks first and null ranks last.
    return (0, v) if v is not None else (1, 0)


class _Neg:
    """Wraps a value so that sorting ascending puts larger values first."""

    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def rank_tuple(r):
    """Ascending sort of this tuple puts the best reading first."""
    key = []
    for c in ("snapshot_ts", "view_count", "like_count", "comment_count", "title", "channel_title", "category", "published_at"):
        v = r[c]
        if isinstance(v, str):
            v = v.encode("utf-8")
        key.append((1, _Neg(0)) if v is None else (0, _Neg(v)))
    key.append(len(r["imputed"]))
    return key


def fill(r):
    r = dict(r)
    r["imputed"] = [c for c in COUNTERS if r[c] is None]
    for c in COUNTERS:
        if r[c] is None:
            r[c] = 0
    return r


def utc_date(t):
    return None if t is None else t.astimezone(UTC).date()


def silver(bronze_rows):
    groups = {}
    for r in bronze_rows:
        if r["video_id"] is None:
            continue
        r = fill(r)
        r["snapshot_date"] = utc_date(r["snapshot_ts"])
        groups.setdefault((r["video_id"], r["snapshot_date"]), []).append(r)
    return [sorted(g, key=rank_tuple)[0] for g in groups.values()]


def gold(silver_rows):
    groups = {}
    for r in silver_rows:
        groups.setdefault(r["video_id"], []).append(r)
    return [sorted(g, key=rank_tuple)[0] for g in groups.values()]


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def parse_message(value):
    """Fields of one message value; all null unless one JSON object."""
    text = decode(value)
    rec = None
    if text:
        try:
            rec = json.loads(text)
        except ValueError:
            rec = None
    if not isinstance(rec, dict):
        rec = None
    return record_fields(rec)


def message_status(value):
    if value is None or len(value) == 0:
        return "missing_id"
    try:
        text = bytes(value).decode("utf-8")
        rec = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "malformed_json"
    if not isinstance(rec, dict):
        return "malformed_json"
    if rec.get("id") is None:
        return "missing_id"
    for k in ("snippet", "statistics"):
        if k in rec and rec[k] is not None and not isinstance(rec[k], dict):
            return "malformed_json"
    return "good"
