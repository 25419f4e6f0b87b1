"""A plain-Python model of the record rules, used as an independent check.

It re-states each rule directly (per record, no Spark) so the Spark plans can
be compared with it on small tables.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal

INT_RE = re.compile(r"[+-]?[0-9]+", re.ASCII)
JAVA_DOUBLE_BODY = re.compile(
    r"[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)",
    re.ASCII,
)


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def int32(text):
    if text is None or not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def java_double(text):
    if text is None:
        return None
    t = java_trim(text)
    if not JAVA_DOUBLE_BODY.fullmatch(t):
        return None
    if t.endswith(("f", "F", "d", "D")) and "Infinity" not in t:
        t = t[:-1]
    if "x" in t or "X" in t:
        return float.fromhex(t)
    if t.lstrip("+-") == "NaN":
        return float("nan")
    if t.lstrip("+-") == "Infinity":
        return float("-inf") if t.startswith("-") else float("inf")
    return float(t)


def split_line(line: str, sep: str = " "):
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def outcome(key_text, value_text, n_fields):
    k = int32(key_text)
    if k is None:
        return "bad_key"
    if value_text == "":
        return "dropped"
    if value_text is None:
        return "null_value"
    toks = split_line(value_text)
    if len(toks) != n_fields:
        return "bad_arity"
    if n_fields == 6 and int32(toks[5]) is None:
        return "bad_quantity"
    if any(java_double(t) is None for t in toks[1:5]):
        return "bad_number"
    return "ok"


def java_double_text(x: float) -> str:
    """Shortest round-trip digits in the JVM's Double.toString layout."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    t = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, t.digits))
    exp = t.exponent
    stripped = digits.rstrip("0")
    exp += len(digits) - len(stripped)
    digits = stripped or "0"
    e = len(digits) - 1 + exp
    if -3 <= e < 7:
        if e >= 0:
            whole = digits[: e + 1].ljust(e + 1, "0")
            frac = digits[e + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-e - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{e}"


def json_string(s: str) -> str:
    out = ['"']
    for ch in s:
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ch == "\t":
            out.append("\\t")
        elif ch == "\b":
            out.append("\\b")
        elif ch == "\f":
            out.append("\\f")
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


def json_price(x: float) -> str:
    s = java_double_text(x)
    return f'"{s}"' if s in ("NaN", "Infinity", "-Infinity") else s


def bar_json(toks, has_quantity: bool) -> str:
    parts = ['"date":' + json_string(toks[0])]
    if has_quantity:
        parts.append('"quantity":' + str(int32(toks[5])))
    for name, t in zip(["open", "high", "low", "close"], toks[1:5]):
        parts.append(f'"{name}":' + json_price(java_double(t)))
    return "{" + ",".join(parts) + "}"


def batch_of(ts_ms: int, interval_ms: int) -> int:
    return ts_ms // interval_ms


def lane_requests(records, lanes):
    """records: iterable of dicts with envelope fields (timestamp as epoch ms).

    lanes: dicts with lane, topics, host_prefix, port, path, interval_ms,
    n_fields.  Returns {(lane, batch_id, key): (url, n_records, body)}.
    """
    topic_lane = {t: lane for lane in lanes for t in lane["topics"]}
    seen = set()
    groups: dict = {}
    for r in records:
        rk = (r["topic"], r["partition"], r["offset"])
        if rk in seen or r["topic"] not in topic_lane:
            continue
        seen.add(rk)
        lane = topic_lane[r["topic"]]
        kt, vt = decode(r["key"]), decode(r["value"])
        if outcome(kt, vt, lane["n_fields"]) != "ok":
            continue
        key = int32(kt)
        b = batch_of(r["ts_ms"], lane["interval_ms"])
        toks = split_line(vt)
        groups.setdefault((lane["lane"], b, key), []).append(
            (rk, bar_json(toks, lane["n_fields"] == 6))
        )
    out = {}
    for (ln, b, key), items in groups.items():
        lane = next(x for x in lanes if x["lane"] == ln)
        items.sort()
        url = f"http://{lane['host_prefix']}{key}:{lane['port']}{lane['path']}"
        out[(ln, b, key)] = (url, len(items), "[" + ",".join(j for _, j in items) + "]")
    return out
