"""Plain-Python versions of the decoding rules and joins, used as test oracles.

They follow the documented rules record by record, with Python's json module
and datetime, and share no code with the Spark implementation.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

MISSING = object()
S = -999999999
UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


class _Dup(ValueError):
    pass


def _pairs(items):
    keys = [k for k, _ in items]
    if len(keys) != len(set(keys)):
        raise _Dup("duplicate key")
    return dict(items)


def _bad_constant(name):
    raise ValueError(name)


def strict_json(raw):
    """(True, document) for one valid JSON document, else (False, None)."""
    if raw is None:
        return False, None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    try:
        doc = json.loads(text, object_pairs_hook=_pairs, parse_float=Number, parse_constant=_bad_constant)
    except (ValueError, RecursionError):
        return False, None
    return True, doc


def field(data, name):
    if not isinstance(data, dict):
        return MISSING
    return data.get(name, MISSING)


def _in_range(n, bits):
    return -(1 << (bits - 1)) <= n < (1 << (bits - 1))


class Number(Decimal):
    """A JSON fraction or exponent that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def long_value(v):
    if v is MISSING or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if _in_range(v, 64) else None
    if isinstance(v, Decimal):
        n = int(v)
        return n if _in_range(n, 64) else None
    if isinstance(v, str):
        t = v.strip()
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
            return None
        try:
            n = int(Decimal(t))
        except (InvalidOperation, ValueError, OverflowError):
            return None
        return n if _in_range(n, 64) else None
    return None


def wrap(n, bits):
    m = 1 << bits
    n %= m
    return n - m if n >= m // 2 else n


def rule_long(v, mode):
    n = long_value(v)
    if mode == "null":
        return n
    return S if n is None else n


def rule_int(v, mode):
    n = long_value(v)
    if mode == "null":
        return n if n is not None and _in_range(n, 32) else None
    if v is MISSING:
        return None
    return S if n is None else wrap(n, 32)


def rule_byte(v, mode):
    n = long_value(v)
    if mode == "null":
        return n if n is not None and _in_range(n, 8) else None
    return -128 if n is None else wrap(n, 8)


def rule_decimal(v, mode):
    if v is MISSING or v is None or isinstance(v, (bool, dict, list)):
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        if len(d.as_tuple().digits) > 38:
            return None
    elif isinstance(v, str):
        if v != v.strip() or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v):
            return None
        mantissa = re.split("[eE]", v)[0]
        if len(re.sub(r"[^0-9]", "", mantissa)) > 38:
            return None
        d = Decimal(v)
    else:
        return None
    import decimal

    with decimal.localcontext() as ctx:
        ctx.prec = 120
        if abs(d) >= Decimal(10) ** 20:
            return None
        return d.quantize(Decimal("1e-18"), rounding=decimal.ROUND_HALF_UP)


def text_of(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ""
    if isinstance(v, Decimal):
        return getattr(v, "text", str(v))
    return str(v)


def rule_string(v, mode):
    if v is MISSING:
        return None
    if v is None:
        return None if mode == "null" else "null"
    return text_of(v)


def strict_ts(v):
    if v is MISSING or v is None:
        return None
    t = text_of(v)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?", t)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()[:6]])
    except ValueError:
        return None


def strict_date(v):
    if v is MISSING or v is None:
        return None
    t = text_of(v)[:10]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return None


def _rolled_ms(y, mo, d, h=0, mi=0, s=0):
    """Lenient roll-over; results outside years 1 to 9999 are unusable."""
    if y <= 0:
        return -1
    yy, mm = divmod(y * 12 + (mo - 1), 12)
    # Count days from the first of the month with proleptic Gregorian ordinals,
    # which stay valid where datetime cannot go.
    try:
        first = dt.date(yy, mm + 1, 1).toordinal()
    except ValueError:
        return -1
    days = first + (d - 1) - dt.date(1970, 1, 1).toordinal()
    ms = (days * 86400 + h * 3600 + mi * 60 + s) * 1000
    if not (-62135596800000 <= ms < 253402300800000):
        return -1
    return ms


def lenient_ts_ms(v):
    if v is MISSING or v is None:
        return -1
    m = re.match(r"\s*(\d{1,9})-(\d{1,9})-(\d{1,9}) (\d{1,9}):(\d{1,9}):(\d{1,9})", text_of(v))
    if not m:
        return -1
    return _rolled_ms(*[int(g) for g in m.groups()])


def lenient_date_ms(v):
    if v is MISSING or v is None:
        return -1
    m = re.match(r"\s*(\d{1,9})-(\d{1,9})-(\d{1,9})", text_of(v))
    if not m:
        return -1
    return _rolled_ms(*[int(g) for g in m.groups()])


def ms_text(ms):
    t = EPOCH + dt.timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%d %H:%M:%S")


def ms_ts(ms):
    return (EPOCH + dt.timedelta(milliseconds=ms)).replace(tzinfo=None)


def ts_text(ts):
    return None if ts is None else ts.strftime("%Y-%m-%d %H:%M:%S")


def distinct_records(rows, topics=None):
    """rows: dicts with topic, partition, offset, ...; one per coordinate."""
    seen = {}
    for r in rows:
        if topics is not None and r["topic"] not in topics:
            continue
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def valid_images(rows, topics):
    out = []
    for r in distinct_records(rows, topics):
        ok, doc = strict_json(r["value"])
        if ok:
            data = doc.get("data", MISSING) if isinstance(doc, dict) else MISSING
            out.append((r, doc, data))
    return out


DETAIL_TOPICS = {"retail.sales_order_detail", "retail.sales_order_detail.resync"}
ORDER_TOPICS = {"retail.sales_order", "retail.sales_order.resync"}
VERSION_TOPICS = {"retail.data_version"}


def details(rows, mode="null"):
    out = []
    for _, _, data in valid_images(rows, DETAIL_TOPICS):
        if mode == "null":
            ut = strict_ts(field(data, "update_time"))
            out.append((
                rule_long(field(data, "id"), mode),
                rule_long(field(data, "sales_order_id"), mode),
                rule_long(field(data, "data_version"), mode),
                ts_text(strict_ts(field(data, "create_time"))),
                ut,
            ))
        else:
            out.append((
                rule_long(field(data, "id"), mode),
                rule_long(field(data, "sales_order_id"), mode),
                rule_long(field(data, "data_version"), mode),
                ms_text(lenient_ts_ms(field(data, "create_time"))),
                ms_ts(lenient_ts_ms(field(data, "update_time"))),
            ))
    return out


def orders(rows, mode="null"):
    out = []
    for _, _, data in valid_images(rows, ORDER_TOPICS):
        if mode == "null":
            out.append((
                rule_long(field(data, "id"), mode),
                rule_string(field(data, "data_version"), mode),
                ts_text(strict_ts(field(data, "create_time"))),
                ts_text(strict_ts(field(data, "update_time"))),
            ))
        else:
            out.append((
                rule_long(field(data, "id"), mode),
                rule_string(field(data, "data_version"), mode),
                ms_text(lenient_ts_ms(field(data, "create_time"))),
                ms_text(lenient_ts_ms(field(data, "update_time"))),
            ))
    return out


def join(d_rows, o_rows, how="inner", dkey=1, okey=0, pred=None):
    by_key = {}
    for o in o_rows:
        by_key.setdefault(o[okey], []).append(o)
    out = []
    matched_orders = set()
    for d in d_rows:
        hit = False
        if d[dkey] is not None:
            for i, o in enumerate(by_key.get(d[dkey], [])):
                if pred is None or pred(d, o):
                    out.append(d + o)
                    hit = True
                    matched_orders.add(id(o))
        if not hit and how in ("left", "full"):
            out.append(d + (None,) * len(o_rows[0] if o_rows else 4))
    if how in ("right", "full"):
        width = len(d_rows[0]) if d_rows else 5
        for o in o_rows:
            if id(o) not in matched_orders:
                out.append((None,) * width + o)
    return out


def multiset(rows):
    return Counter(tuple(r) for r in rows)


def spec_row(data, mode):
    """The detail rule-spec columns of one row image."""
    def g(name):
        return field(data, name)

    if mode == "null":
        return (
            rule_long(g("id"), mode), rule_long(g("sales_order_id"), mode), rule_byte(g("status"), mode),
            rule_int(g("quantity"), mode), rule_decimal(g("unit_price"), mode), strict_date(g("delivery_date")),
            rule_string(g("remark"), mode), strict_ts(g("update_time")),
        )
    return (
        rule_long(g("id"), mode), rule_long(g("sales_order_id"), mode), rule_byte(g("status"), mode),
        rule_int(g("quantity"), mode), rule_decimal(g("unit_price"), mode), lenient_date_ms(g("delivery_date")),
        rule_string(g("remark"), mode), lenient_ts_ms(g("update_time")),
    )


def typed_spec(rows, mode):
    return [
        (r["topic"], r["partition"], r["offset"]) + spec_row(data, mode)
        for r, _, data in valid_images(rows, DETAIL_TOPICS)
    ]


def timestamp_columns(rows):
    out = []
    for r, _, data in valid_images(rows, DETAIL_TOPICS):
        c = lenient_ts_ms(field(data, "create_time"))
        u = lenient_ts_ms(field(data, "update_time"))
        out.append((r["topic"], r["partition"], r["offset"], c, ms_text(c), u, ms_ts(u)))
    return out


def version_changes(rows):
    """(ts, offset, id, deleted, data_string, create_time, update_time) per valid change with an id."""
    out = []
    for r, doc, data in valid_images(rows, VERSION_TOPICS):
        i = rule_long(field(data, "id"), "null")
        if i is None:
            continue
        kind = doc.get("type") if isinstance(doc, dict) else None
        out.append((
            r["timestamp"], r["offset"], i, kind == "delete",
            rule_string(field(data, "data_string"), "null"),
            strict_ts(field(data, "create_time")), strict_ts(field(data, "update_time")),
        ))
    return sorted(out, key=lambda c: (c[0], c[1]))


def state_at(snapshot, changes, instant=None):
    """snapshot: {id: (data_string, create_time, update_time)}; changes from version_changes."""
    state = dict(snapshot)
    for ts, _, i, deleted, s, c, u in changes:
        if instant is not None and not ts < instant:
            break
        if deleted:
            state.pop(i, None)
        else:
            state[i] = (s, c, u)
    return state


def lookups(detail_rows_with_ts, snapshot, changes, ttl_seconds):
    """Details (5 columns + record timestamp) enriched as of their floored record time."""
    out = []
    cache = {}
    for row in detail_rows_with_ts:
        d, t = row[:5], row[5]
        if ttl_seconds:
            epoch = int(t.timestamp())
            at = dt.datetime.fromtimestamp(epoch - epoch % ttl_seconds, tz=t.tzinfo)
        else:
            at = t
        if at not in cache:
            cache[at] = state_at(snapshot, changes, at)
        state = cache[at]
        if d[2] is not None and d[2] in state:
            out.append(d + (d[2],) + state[d[2]])
    return out


def details_with_ts(rows):
    out = []
    for r, _, data in valid_images(rows, DETAIL_TOPICS):
        out.append((
            rule_long(field(data, "id"), "null"), rule_long(field(data, "sales_order_id"), "null"),
            rule_long(field(data, "data_version"), "null"),
            ts_text(strict_ts(field(data, "create_time"))), strict_ts(field(data, "update_time")),
            r["timestamp"],
        ))
    return out


def watermarks(rows, delay_seconds=1):
    recs = []
    for r, _, data in valid_images(rows, DETAIL_TOPICS):
        recs.append((r["timestamp"], r["topic"], r["partition"], r["offset"], strict_ts(field(data, "update_time"))))
    recs.sort(key=lambda x: x[:4])
    high = None
    out = []
    for ts, topic, part, off, ev in recs:
        wm = None if high is None else high - dt.timedelta(seconds=delay_seconds)
        late = ev is not None and wm is not None and ev < wm
        out.append((topic, part, off, ev, wm, late))
        if ev is not None and (high is None or ev > high):
            high = ev
    return out


def changelog(d_rows, o_rows, how, d_batch, o_batch):
    """d_rows/o_rows: tuples whose batch is given by d_batch(row)/o_batch(row)."""
    out = []
    first_o, first_d = {}, {}
    for o in o_rows:
        if o[0] is not None:
            first_o[o[0]] = min(first_o.get(o[0], o_batch(o)), o_batch(o))
    for d in d_rows:
        if d[1] is not None:
            first_d[d[1]] = min(first_d.get(d[1], d_batch(d)), d_batch(d))
    for d in d_rows:
        for o in o_rows:
            if d[1] is not None and d[1] == o[0]:
                out.append((max(d_batch(d), o_batch(o)), 1) + d + o)
    if how in ("left", "full"):
        for d in d_rows:
            b, f = d_batch(d), first_o.get(d[1]) if d[1] is not None else None
            if f is None or f > b:
                out.append((b, 1) + d + (None,) * 4)
            if f is not None and f > b:
                out.append((f, -1) + d + (None,) * 4)
    if how in ("right", "full"):
        for o in o_rows:
            b, f = o_batch(o), first_d.get(o[0]) if o[0] is not None else None
            if f is None or f > b:
                out.append((b, 1) + (None,) * 5 + o)
            if f is not None and f > b:
                out.append((f, -1) + (None,) * 5 + o)
    return out
