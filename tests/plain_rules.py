"""Plain-Python statements of the parsing rules, used as brute-force statements in tests.

They restate the rules record by record, independently of the Spark expressions under test.
"""

from __future__ import annotations

import ast
import json
import re
from datetime import datetime

TEXT = ["event_id", "name", "event_name", "category", "item_id"]
FIELDS = TEXT + ["item_quantity", "event_time"]
_SHAPE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(?:[.]([0-9]{1,6}))?")
_EPOCH = datetime(1970, 1, 1)


def decode(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode("utf-8", errors="replace")


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def parse_message(text: str | None) -> dict:
    """The seven message fields of a payload, or all None when it is not a JSON object."""
    empty = dict.fromkeys(FIELDS)
    if not text:
        return empty
    s = text.lstrip(" \t\n\r")
    if not s.startswith("{"):
        return empty
    try:
        obj, _ = json.JSONDecoder().raw_decode(s)
    except ValueError:
        try:
            obj = ast.literal_eval(s)
        except (ValueError, SyntaxError):
            return empty
    if not isinstance(obj, dict):
        return empty
    out = {k: _as_text(obj.get(k)) for k in TEXT}
    q = obj.get("item_quantity")
    out["item_quantity"] = q if isinstance(q, int) and not isinstance(q, bool) and -(2**31) <= q < 2**31 else None
    t = obj.get("event_time")
    out["event_time"] = _as_text(t)
    return out


def wall_clock(text: str | None) -> datetime | None:
    """An accepted event-time text as a naive datetime, else None."""
    if text is None:
        return None
    m = _SHAPE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None


def utc_micros(dt: datetime | None) -> int | None:
    if dt is None:
        return None
    delta = dt - _EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def warehouse_row(payload: bytes | None) -> tuple:
    """The warehouse row a topic value lands as (time as UTC microseconds)."""
    m = parse_message(decode(payload))
    name = m["event_name"]
    q = m["item_quantity"]
    return (
        m["event_id"],
        m["name"],
        None if name is None else name.replace("_", " "),
        m["category"],
        m["item_id"],
        q,
        utc_micros(wall_clock(m["event_time"])),
    )


def split_csv(line: str) -> list[tuple[str, bool]]:
    """RFC 4180 fields of one line as (text, was_quoted)."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            k = line.find(",", j)
            fields.append(("".join(buf), True))
            if k < 0:
                return fields
            i = k + 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append((line[i:], False))
                return fields
            fields.append((line[i:k], False))
            i = k + 1


def csv_value(field: tuple[str, bool] | None) -> str | None:
    if field is None:
        return None
    text, quoted = field
    return text if quoted or text != "" else None


def staged_rows(lines: list[tuple[str, int, str]], columns=FIELDS) -> list[tuple]:
    """Rows of staged files given (file_name, line_no, line) tuples."""
    files: dict[str, list[tuple[int, str]]] = {}
    for f, n, line in lines:
        files.setdefault(f, []).append((n, line))
    out = []
    for f, numbered in files.items():
        numbered.sort()
        header = None
        for n, line in numbered:
            if line.endswith("\r"):
                line = line[:-1]
            if n == 1:
                header = [csv_value(x) for x in split_csv(line.removeprefix("\ufeff"))]
                continue
            if line == "":
                continue
            fields = split_csv(line)
            row = [f, n]
            for c in columns:
                pos = header.index(c) if header and c in header else -1
                v = csv_value(fields[pos]) if 0 <= pos < len(fields) else None
                if c in ("item_quantity", "insert_seq"):
                    ok = v is not None and re.fullmatch(r"[+-]?[0-9]+", v)
                    lim = 2**31 if c == "item_quantity" else 2**63
                    v = int(v) if ok and -lim <= int(v) < lim else None
                elif c == "event_time":
                    v = wall_clock(v)
                row.append(v)
            out.append(tuple(row))
    return out
