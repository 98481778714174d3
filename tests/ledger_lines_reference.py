"""A plain-Python statement of the export-line rules, used to check the Spark parser."""

from __future__ import annotations

import csv
import math
import re
from datetime import datetime, timedelta, timezone

HEADER = "id,account_id,foreign_id,currency,balance_delta,timestamp_at,created_at,description"
_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_FIELD = re.compile(r'"(?:[^"]|"")*"|[^",]*')


def _split(line):
    """Fields of a well-formed CSV line, or None."""
    fields, pos = [], 0
    while True:
        m = _FIELD.match(line, pos)
        fields.append(m.group(0))
        pos = m.end()
        if pos == len(line):
            break
        if line[pos] != ",":
            return None
        pos += 1
    out = []
    for f in fields:
        if f.startswith('"'):
            out.append(f[1:-1].replace('""', '"'))
        else:
            out.append(f)
    # cross-check with the csv module on well-formed lines
    assert next(csv.reader([line])) == out or line == ""
    return out


def _time(text, forms):
    for pattern, tz in forms:
        try:
            t = datetime.strptime(text, pattern)
        except ValueError:
            continue
        if pattern.endswith("%f") or ".%f" in pattern:
            frac = text.split(".")[-1][:6] if "." in text else ""
            if len(re.sub(r"[^0-9].*$", "", frac)) != 6:
                continue
        return t.replace(tzinfo=tz)
    return None


UTC = timezone.utc
PLUS2 = timezone(timedelta(hours=2))
POSTING = [
    ("%Y-%m-%d %H:%M:%S", UTC),
    ("%Y-%m-%d %H:%M:%S.%f", UTC),
    ("%Y-%m-%d %H:%M:%S.%f+00:00", UTC),
    ("%Y-%m-%dT%H:%M:%SZ", UTC),
    ("%Y-%m-%dT%H:%M:%S.%fZ", UTC),
    ("%Y-%m-%dT%H:%M:%S+02:00", PLUS2),
    ("%Y-%m-%dT%H:%M:%S.%f+02:00", PLUS2),
]
CREATION = [("%Y-%m-%d %H:%M:%S", UTC), ("%Y-%m-%d %H:%M:%S.%f", UTC)]
_STRICT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?(Z|\+00:00|\+02:00)?")


def parse_line(line):
    """(valid, values) for one non-blank, non-header line; values are None when invalid."""
    fields = _split(line)
    if fields is None or len(fields) != 8:
        return False, None
    fid, acc, fk, cur, amt, ts, created, desc = fields
    if not _INT.fullmatch(fid) or not (-(2**63) <= int(fid) < 2**63):
        return False, None
    for c in (acc, fk):
        if c and (not _INT.fullmatch(c) or not (-(2**63) <= int(c) < 2**63)):
            return False, None
    if amt and amt != "NaN" and not _DEC.fullmatch(amt):
        return False, None
    posted = None
    if ts:
        if not _STRICT.fullmatch(ts) or (ts.endswith("+00:00") and "T" in ts):
            return False, None
        posted = _time(ts, POSTING)
        if posted is None:
            return False, None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?", created):
        return False, None
    made = _time(created, CREATION)
    if made is None:
        return False, None
    value = float("nan") if amt == "NaN" else (float(amt) if amt else None)
    return True, (
        int(fid),
        int(acc) if acc else None,
        int(fk) if fk else None,
        cur or None,
        value,
        posted,
        made,
        desc or None,
    )


def parse_lines(rows):
    """rows: iterable of (file_name, line_no, line) -> list of output tuples."""
    out = []
    for file_name, line_no, line in rows:
        if line.strip() == "" or line == HEADER:
            continue
        ok, values = parse_line(line)
        out.append((file_name, line_no, ok) + (values if ok else (None,) * 8))
    return out


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
