"""Plain-Python versions of the decoders, used to check the Spark jobs row by row."""

from __future__ import annotations

import base64
import binascii
import json
import re

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def b64_strict(data):
    if data is None:
        return None
    compact = re.sub(r"\s+", "", data)
    if len(compact) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", compact):
        return None
    try:
        return base64.b64decode(compact, validate=True)
    except binascii.Error:
        return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def decode_view(data):
    """(reason, fields) for one ingest record's data."""
    raw = b64_strict(data)
    if raw is None:
        return "base64", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "json", None
    if not isinstance(obj, dict):
        return "json", None
    if obj.get("user_ip") is None:
        return "no_user_ip", None
    fields = {k: as_text(obj.get(k)) for k in ("device_id", "device_type", "item_id", "user_ip")}
    ts = obj.get("ts")
    fields["ts_text"] = ts if isinstance(ts, str) and ISO.match(ts) else None
    fields["payload"] = re.sub(r"\r\n|\r|\n", " ", text)
    return None, fields


def decode_count(data):
    """(error, item_id, items_count) for one count record's data."""
    raw = b64_strict(data)
    if raw is None:
        return "base64", None, None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "json", None, None
    if not isinstance(obj, dict):
        return "json", None, None
    item = obj.get("item_id")
    item_id = None
    if isinstance(item, int) and not isinstance(item, bool):
        item_id = item
    elif isinstance(item, str) and re.fullmatch(r"[+-]?[0-9]+", item):
        item_id = int(item)
    if item_id is not None and not -2**31 <= item_id < 2**31:
        item_id = None
    cnt = obj.get("items_count")
    items_count = cnt if isinstance(cnt, int) and not isinstance(cnt, bool) and -2**31 <= cnt < 2**31 else None
    if item_id is None:
        return "no_item_id", None, items_count
    if items_count is None:
        return "no_items_count", item_id, None
    return None, item_id, items_count
