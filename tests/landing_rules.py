"""Plain-Python readings of the landing rules, used to check the Spark jobs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

ORDER_FIELDS = [
    ("Row ID", "row_id", "string"), ("Order ID", "order_id", "string"),
    ("Order Date", "order_date", "string"), ("Ship Date", "ship_date", "string"),
    ("Ship Mode", "ship_mode", "string"), ("Customer ID", "customer_id", "string"),
    ("Product ID", "product_id", "string"), ("Quantity", "quantity", "integer"),
    ("Price", "price", "number"), ("Discount", "discount", "number"), ("Profit", "profit", "number"),
]


class JsonInt(str):
    pass


class JsonFloat(str):
    pass


def loads(text: str):
    return json.loads(text, parse_int=JsonInt, parse_float=JsonFloat)


def earliest(rows):
    """rows: (file_name, landed_at, body) -> {file_name: (landed_at, body)} earliest first."""
    out = {}
    for name, landed, body in sorted(rows, key=lambda r: (r[1], r[2])):
        out.setdefault(name, (landed, body))
    return out


def body_reason(body: str):
    try:
        value = loads(body)
    except ValueError:
        value = None
        parsed = False
    else:
        parsed = True
    if body.lstrip(" \t\r\n").startswith("{"):
        lines = [line for line in body.split("\n") if line.strip()]
        if len(lines) >= 2:
            try:
                if all(isinstance(loads(line), dict) for line in lines):
                    return "json_lines"
            except ValueError:
                pass
    if parsed and isinstance(value, list) and all(isinstance(e, dict) for e in value):
        return None
    if parsed and not isinstance(value, list):
        return "not_array"
    return "malformed"


def _typed(value, kind):
    if value is None or isinstance(value, (bool, dict, list)):
        return None
    if kind == "string":
        return str(value)
    if kind == "integer":
        if isinstance(value, JsonInt) and -2**31 <= int(value) < 2**31:
            return int(value)
        return None
    if isinstance(value, (JsonInt, JsonFloat)):
        return float(value)
    return None


def order_rows(files):
    rows = []
    for name, (_, body) in files.items():
        if body_reason(body) is not None:
            continue
        for element in loads(body):
            rows.append((name,) + tuple(_typed(element.get(k), kind) for k, _, kind in ORDER_FIELDS))
    return rows


def field_errors(files):
    known = {k: kind for k, _, kind in ORDER_FIELDS}
    out = []
    for name, (_, body) in files.items():
        if body_reason(body) is not None:
            continue
        for position, element in enumerate(loads(body)):
            for key, value in element.items():
                if key not in known:
                    out.append((name, position, key, "unknown_key"))
                elif value is not None and _typed(value, known[key]) is None:
                    out.append((name, position, key, "wrong_type"))
    return out


def dmy(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    d, m, y = (int(p) for p in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def csv_records(body: str):
    text = body[1:] if body.startswith("﻿") else body
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return [(i + 1, [f if f != "" else None for f in r]) for i, r in enumerate(records)]


def product_problem(fields):
    if len(fields) != 6:
        return "field_count"
    if fields[5] is not None and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", fields[5]):
        return "bad_price"
    return None
