"""Plain-Python statements of the message rules, used as brute-force references in tests.

They work message by message on small inputs and say what the Spark jobs must
compute; they are deliberately written without Spark.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
ISO_FORM = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2}|[+-]\d{4})?", re.ASCII
)
INTEGER_TEXT = re.compile(r"\s*[+-]?\d+\s*", re.ASCII)
DOUBLE_TEXT = re.compile(r"\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*", re.ASCII | re.IGNORECASE)


def decode(value: bytes | None):
    """The JSON object in a message value, or None when it is not one."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def is_iso(t) -> bool:
    if not isinstance(t, str):
        return False
    m = ISO_FORM.fullmatch(t)
    if not m:
        return False
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    if m.group(8) and m.group(8) != "Z":
        oh, om = int(m.group(8)[1:3]), int(m.group(8)[-2:])
        if oh > 23 or om > 59:
            return False
    try:
        datetime(y, mo, d, h, mi, s)
    except ValueError:
        return False
    return True


def to_long(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if LONG_MIN <= v <= LONG_MAX else None
    if isinstance(v, float):
        if not math.isfinite(v):
            return None
        out = int(v)
        return out if LONG_MIN <= out <= LONG_MAX else None
    if isinstance(v, str) and INTEGER_TEXT.fullmatch(v):
        out = int(v)
        return out if LONG_MIN <= out <= LONG_MAX else None
    return None


def to_double(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        try:
            return float(v)
        except OverflowError:
            return None
    if isinstance(v, str) and DOUBLE_TEXT.fullmatch(v):
        return float(v)
    return None


def reject_reason(value: bytes | None):
    obj = decode(value)
    if obj is None:
        return "malformed_json"
    if "time" not in obj or "DeviceId" not in obj:
        return "missing_field"
    if not is_iso(obj["time"]):
        return "bad_time"
    if to_long(obj["DeviceId"]) is None:
        return "bad_DeviceId"
    for name in ("sensor1", "sensor2", "sensor3"):
        if to_double(obj.get(name)) is None:
            return f"bad_{name}"
    for name in ("motor1", "motor2", "motor3"):
        if to_long(obj.get(name)) is None:
            return f"bad_{name}"
    if "isFail" in obj and obj["isFail"] is not None and not isinstance(obj["isFail"], bool):
        return "bad_isFail"
    return None


def py_repr_item(obj: dict, name: str) -> str:
    return repr(obj.get(name, "N/A"))


def alert_parts(value: bytes | None):
    """device, sensors, motors, is_fail, at as the notifier prints them; None for a non-object."""
    obj = decode(value)
    if obj is None:
        return None
    return (
        str(obj.get("DeviceId", "Unknown")),
        str([obj.get(f"sensor{i}", "N/A") for i in range(1, 4)]),
        str([obj.get(f"motor{i}", "N/A") for i in range(1, 4)]),
        str(obj.get("isFail", False)),
        str(obj.get("time", "unknown")),
    )
