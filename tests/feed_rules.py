"""A plain-Python statement of the feed parsing rules, used to check the Spark parsers."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ORDER_COLUMNS = ["id_pedido", "produto", "valor_unitario", "quantidade", "data_criacao", "uf", "id_cliente"]
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")
CENT = Decimal("0.01")
LIMIT = Decimal("1e10")


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def split_fields(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            continue
        if ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    fields.append("".join(cur))
    return fields


def money(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    value = Decimal(text).quantize(CENT, rounding=ROUND_HALF_UP)
    return value if abs(value) < LIMIT else None


def integer(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def timestamp(text):
    if not isinstance(text, str) or not TIME.fullmatch(text):
        return None
    t = text.replace("Z", "+00:00")
    try:
        value = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def parse_order_line(text: str):
    fields = split_fields(text)
    raw = [(fields[i] if i < len(fields) else None) for i in range(7)]
    raw = [None if f == "" else f for f in raw]
    typed = (raw[0], raw[1], money(raw[2]), integer(raw[3]), timestamp(raw[4]), raw[5], integer(raw[6]))
    reason = None
    if len(fields) != 7:
        reason = "field_count"
    elif any(raw[i] is not None and typed[i] is None for i in (2, 3, 6)):
        reason = "bad_number"
    elif raw[4] is not None and typed[4] is None:
        reason = "bad_time"
    return typed, reason


def order_rows(lines):
    """lines: iterable of (file_path, line_number, line). Yields (typed, reason, key)."""
    for path, number, line in lines:
        text = strip_cr(line)
        if number == 1 or text == "":
            continue
        typed, reason = parse_order_line(text)
        yield typed, reason, (path, number, line)


def _is_number(v):
    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def parse_payment_line(text: str, flag_key: str = "status_fraude"):
    try:
        obj = json.loads(text, parse_float=Decimal)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 6, "malformed"
    bad = False

    def text_of(key):
        # a JSON scalar other than a string keeps its JSON text
        v = obj.get(key)
        if v is None or isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, int):
            return str(v)
        if isinstance(v, Decimal):
            return str(v)
        return json.dumps(v, separators=(",", ":"))

    def boolean(container, key):
        nonlocal bad
        v = container.get(key)
        if v is None or isinstance(v, bool):
            return v
        bad = True
        return None

    def amount():
        nonlocal bad
        v = obj.get("valor_pagamento")
        if v is None:
            return None
        if not _is_number(v):
            bad = True
            return None
        d = Decimal(v).quantize(CENT, rounding=ROUND_HALF_UP)
        if abs(d) >= LIMIT:
            bad = True
            return None
        return d

    id_pedido = text_of("id_pedido")
    method = text_of("forma_pagamento")
    value = amount()
    status = boolean(obj, "status")
    raw_time = obj.get("data_processamento")
    time = timestamp(raw_time)
    if raw_time is not None and time is None:
        bad = True
    fraud = obj.get("avaliacao_fraude")
    unknown = any(k not in ("id_pedido", "forma_pagamento", "valor_pagamento", "status",
                            "data_processamento", "avaliacao_fraude") for k in obj)
    if fraud is None:
        assessment = None
    elif not isinstance(fraud, dict):
        bad = True
        assessment = None
    else:
        flag = boolean(fraud, flag_key)
        score = fraud.get("score_fraude")
        if score is not None and not _is_number(score):
            bad = True
            score = None
        assessment = (flag, None if score is None else float(score))
        unknown = unknown or any(k not in ("status_fraude", "score_fraude") for k in fraud)
    row = (id_pedido, method, value, status, time, assessment)
    reason = "bad_type" if bad else ("unknown_key" if unknown else None)
    return row, reason


def payment_rows(lines, flag_key: str = "status_fraude"):
    for path, number, line in lines:
        text = strip_cr(line)
        if text == "":
            continue
        row, reason = parse_payment_line(text, flag_key)
        yield row, reason, (path, number, line)
