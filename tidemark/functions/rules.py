"""Typed extraction of row-image fields, in two modes.

``null`` mode (the default) gives SQL NULL for a field that is absent, JSON
null, unparseable or out of range, and gives times their native types.

``sentinel`` mode gives fixed fallback values instead, for users who opt
into them: a missing or bad long is -999999999,
a byte wraps to 8 bits with -128 as fallback, an integer wraps to 32 bits,
times are lenient epoch milliseconds with -1 as fallback, and a JSON null
string is the text ``null``. Missing keys then share one value and join with
each other, which is why sentinels are not the default.

Every rule is a Spark expression over a VARIANT row image; nothing runs in
Python.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import times

NULL_MODE = "null"
SENTINEL_MODE = "sentinel"
MODES = (NULL_MODE, SENTINEL_MODE)

# Fallback constants of sentinel mode.
MISSING_LONG = -999999999
MISSING_BYTE = -128
DEFAULT_DECIMAL = "decimal(38,18)"

# Digits with or without a fraction, and what is before the fraction.
_PLAIN_TEXT = r"^\s*[+-]?\d+(\.\d+)?\s*$"
_INTEGRAL_PART = r"^\s*([+-]?\d+)"
_NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_SPACED_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The content of a JSON string, or a JSON number outside of strings.
_STRING_OR_NUMBER = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"|(-?\d[\d.eE+-]*)'
_EDGE_SPACE = r"^\s+|\s+$"


def member(data: Column, name: str, prefix: str = "$") -> Column:
    """The VARIANT member ``name`` of an object; SQL NULL when absent or ``data`` is no object.

    ``prefix`` is the path of the object within ``data``, such as ``$.data``.
    """
    if not name.replace("_", "").isalnum():
        raise ValueError(f"unsupported field name {name!r}")
    return F.try_variant_get(data, f"{prefix}.{name}", "variant")


class Field:
    """Views of one row-image field used by the rules.

    Built from ``data`` directly, every view re-reads the member; a
    :func:`typed_frame` builds it from columns computed once per row instead.
    """

    def __init__(self, v: Column, kind: Column | None = None, raw_text: Column | None = None, parts: Column | None = None, exact_text: Column | None = None):
        self.v = v
        self.kind = F.schema_of_variant(v) if kind is None else kind
        self.raw_text = F.try_variant_get(v, "$", "string") if raw_text is None else raw_text
        self.exact_text = self.raw_text if exact_text is None else exact_text
        self.parts = parts
        self.absent = self.v.isNull()
        self.is_null = F.is_variant_null(self.v)
        self.is_text = self.kind == F.lit("STRING")
        self.is_number = self.kind.startswith("DECIMAL") | self.kind.isin("BIGINT", "DOUBLE")
        self.is_container = self.kind.startswith("OBJECT") | self.kind.startswith("ARRAY")

    @classmethod
    def of(cls, data: Column, name: str) -> "Field":
        return cls(member(data, name))

    def scalar_text(self) -> Column:
        """A scalar's text (numbers with their digits), empty text for objects and arrays."""
        return F.when(self.is_container, F.lit("")).otherwise(self.exact_text)

    def time_text(self) -> Column:
        """The text a time rule reads: NULL for JSON null or a missing field."""
        return F.when(~self.is_null, self.scalar_text())


def _field(data, name: str | None) -> Field:
    """A :class:`Field` as given, or the member ``name`` of a row-image column."""
    return data if isinstance(data, Field) else Field.of(data, name)


def _text_to_long(text: Column) -> Column:
    return F.when(text.rlike(_PLAIN_TEXT), F.regexp_extract(text, _INTEGRAL_PART, 1).try_cast("bigint")).when(
        text.rlike(_SPACED_NUMBER_TEXT), F.regexp_replace(text, _EDGE_SPACE, "").try_cast("double").try_cast("bigint")
    )


def _long_value(f: Field) -> Column:
    """Integral value of a number, numeric text or boolean, truncated toward zero; else NULL."""
    return (
        F.when(f.is_number | (f.kind == F.lit("BOOLEAN")), F.try_variant_get(f.v, "$", "bigint"))
        .when(f.is_text, _text_to_long(f.raw_text))
    )


def _wrap(value: Column, bits: int) -> Column:
    size = F.lit(1 << bits).cast("bigint")
    half = F.lit(1 << (bits - 1)).cast("bigint")
    return F.pmod(F.pmod(value, size) + half, size) - half


def long_rule(data, name: str | None = None, mode: str = NULL_MODE) -> Column:
    f = _field(data, name)
    value = _long_value(f)
    if mode == NULL_MODE:
        return value
    return F.coalesce(value, F.lit(MISSING_LONG).cast("bigint"))


def integer_rule(data, name: str | None = None, mode: str = NULL_MODE) -> Column:
    f = _field(data, name)
    value = _long_value(f)
    if mode == NULL_MODE:
        return value.try_cast("int")
    wrapped = _wrap(value, 32).cast("int")
    return F.when(f.absent, F.lit(None).cast("int")).otherwise(
        F.coalesce(wrapped, F.lit(MISSING_LONG).cast("int"))
    )


def byte_rule(data, name: str | None = None, mode: str = NULL_MODE) -> Column:
    f = _field(data, name)
    value = _long_value(f)
    if mode == NULL_MODE:
        return value.try_cast("tinyint")
    return F.coalesce(_wrap(value, 8).cast("tinyint"), F.lit(MISSING_BYTE).cast("tinyint"))


def decimal_rule(data, name: str | None = None, mode: str = NULL_MODE, type_name: str = DEFAULT_DECIMAL) -> Column:
    """Exact decimal of a number or numeric text; NULL for padded or non-numeric text.

    A number of more than 38 digits is rejected rather than rounded. The rule is
    the same in both modes.
    """
    f = _field(data, name)
    text = f.exact_text
    digits = F.length(F.regexp_replace(F.regexp_replace(text, r"[eE].*$", ""), r"[^0-9]", ""))
    text_ok = text.rlike(_NUMBER_TEXT) & (digits <= 38)
    return F.when((f.is_number | f.is_text) & text_ok, text.try_cast(type_name))


def string_rule(data, name: str | None = None, mode: str = NULL_MODE) -> Column:
    f = _field(data, name)
    if mode == NULL_MODE:
        return F.when(~f.is_null, f.scalar_text())
    return F.when(f.is_null, F.lit("null")).otherwise(f.scalar_text())


def timestamp_rule(data, name: str | None = None, mode: str = NULL_MODE) -> Column:
    """NULL mode: TIMESTAMP of a strict text time. Sentinel mode: lenient epoch ms, or -1."""
    f = _field(data, name)
    if mode == NULL_MODE:
        # The text of a number, an object or an array is never a strict time.
        return times.strict_timestamp(f.raw_text)
    if f.parts is not None:
        return times.lenient_ms(f.parts)
    return times.lenient_timestamp_ms(f.time_text())


def date_rule(data, name: str | None = None, mode: str = NULL_MODE) -> Column:
    """NULL mode: DATE of a strict ``yyyy-MM-dd`` prefix. Sentinel mode: midnight epoch ms, or -1."""
    f = _field(data, name)
    if mode == NULL_MODE:
        return times.strict_date(f.time_text())
    if f.parts is not None:
        return times.lenient_ms(f.parts)
    return times.lenient_date_ms(f.time_text())


def time_text_rule(data, name: str | None = None, mode: str = NULL_MODE) -> Column:
    """A time field rendered as ``yyyy-MM-dd HH:mm:ss`` text.

    NULL mode gives NULL for an invalid time; sentinel mode renders the
    lenient milliseconds, so an unusable time shows as 1969-12-31 23:59:59.
    """
    if mode == NULL_MODE:
        return times.strict_time_text(_field(data, name).raw_text)
    return times.ms_to_text(timestamp_rule(data, name, mode))


def time_instant_rule(data, name: str | None = None, mode: str = NULL_MODE) -> Column:
    """A time field as a TIMESTAMP; sentinel mode maps -1 to 1969-12-31 23:59:59.999."""
    parsed = timestamp_rule(data, name, mode)
    if mode == NULL_MODE:
        return parsed
    return times.ms_to_timestamp(parsed)


_RULES = {
    "long": long_rule,
    "bigint": long_rule,
    "integer": integer_rule,
    "int": integer_rule,
    "byte": byte_rule,
    "tinyint": byte_rule,
    "string": string_rule,
    "timestamp": timestamp_rule,
    "date": date_rule,
    "time_text": time_text_rule,
    "time_instant": time_instant_rule,
}


def rule(type_name: str, data, name: str | None = None, mode: str = NULL_MODE) -> Column:
    """Apply the rule for ``type_name`` (``long``, ``decimal(p,s)``, ``time_text``, ...)."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    key = type_name.strip().lower()
    if key.startswith("decimal"):
        return decimal_rule(data, name, mode, key)
    if key not in _RULES:
        raise ValueError(f"no extraction rule for type {type_name!r}")
    return _RULES[key](data, name, mode)


def typed_columns(data: Column, spec: dict[str, str], mode: str = NULL_MODE) -> list[Column]:
    """One column per ``{name: type}`` entry of ``spec``, extracted from ``data``."""
    return [rule(type_name, data, name, mode).alias(name) for name, type_name in spec.items()]


_LENIENT_TIME_TYPES = {"timestamp", "time_text", "time_instant"}
_INTEGRAL_TYPES = {"long", "bigint", "integer", "int", "byte", "tinyint"}


def _quoted_numbers(text: Column) -> Column:
    """JSON text with its numbers as strings, so that a parser leaves their digits alone."""
    return F.regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')


def written_members(text: Column, document: Column, names: tuple[str, ...]) -> Column:
    """The members of the named objects in a JSON text as ``{name: {member: text}}``, digits as written.

    NULL where ``document``, the parsed text, has no number that VARIANT may write otherwise.
    """
    schema = "struct<" + ", ".join(f"`{name}`: map<string,string>" for name in names) + ">"
    may_differ = F.schema_of_variant(document).rlike("DECIMAL|DOUBLE")
    return F.when(may_differ, F.from_json(_quoted_numbers(text), schema))


def _keeps_digits(type_name: str) -> bool:
    return type_name.strip().lower().startswith(("string", "decimal"))


def typed_frame(
    df: DataFrame,
    data: Column,
    spec: dict[str, str],
    mode: str = NULL_MODE,
    keep: list[str] | tuple[str, ...] = (),
    prefix: str = "$",
    raw: str | None = None,
) -> DataFrame:
    """``keep`` columns plus one typed column per ``spec`` entry, read from ``data``.

    Fields are read at ``prefix`` within ``data``: a path such as ``$.data``
    reads the row image inside a change record without copying it first.

    ``raw`` names a column with the JSON text that ``data`` was parsed from. VARIANT
    keeps a number's value but not its digits, so string and decimal fields take
    the digits of fractions and exponents from there. The column is dropped.

    Each field's member, kind and text are computed once per row in a first
    projection, and a lenient time's fields in a second, before the rules
    read them; evaluating them inside every branch of the rules would repeat
    the variant lookups many times per row.
    """
    keep = list(keep)
    names = {name: f"_f{i}" for i, name in enumerate(spec)}
    first = []
    for name, tag in names.items():
        v = member(data, name, prefix)
        kind = F.schema_of_variant(v)
        text = F.try_variant_get(v, "$", "string")
        if spec[name].strip().lower() in _INTEGRAL_TYPES:
            # Integral rules read the text of JSON strings only.
            text = F.when(kind == F.lit("STRING"), text)
        first += [v.alias(f"{tag}_v"), kind.alias(f"{tag}_k"), text.alias(f"{tag}_t")]
    staged = df.select(*keep, *first, *([F.col(raw).cast("string").alias("_raw")] if raw else []))
    second = []
    for name, type_name in spec.items():
        tag = names[name]
        key = type_name.strip().lower()
        if mode == SENTINEL_MODE and key in _LENIENT_TIME_TYPES | {"date"}:
            f = Field(F.col(f"{tag}_v"), F.col(f"{tag}_k"), F.col(f"{tag}_t"))
            parts = times.lenient_date_parts if key == "date" else times.lenient_time_parts
            second.append(parts(f.time_text()).alias(f"{tag}_p"))
    written = [name for name, kind in spec.items() if raw and _keeps_digits(kind)]
    if written:
        kinds = [F.col(f"{names[name]}_k") for name in written]
        any_number = functools.reduce(operator.or_, [k.startswith("DECIMAL") | (k == "DOUBLE") for k in kinds])
        schema = ", ".join(f"`{name}`: string" for name in written)
        for outer in reversed(prefix.split(".")[1:]):
            schema = f"`{outer}`: struct<{schema}>"
        second.append(F.when(any_number, F.from_json(_quoted_numbers(F.col("_raw")), f"struct<{schema}>")).alias("_written"))
    if second:
        staged = staged.select("*", *second)
    final = []
    for name, type_name in spec.items():
        tag = names[name]
        parts = F.col(f"{tag}_p") if f"{tag}_p" in staged.columns else None
        f = Field(F.col(f"{tag}_v"), F.col(f"{tag}_k"), F.col(f"{tag}_t"), parts)
        if name in written:
            digits = F.col(".".join(["_written", *prefix.split(".")[1:], name]))
            f.exact_text = F.when(f.is_number & digits.isNotNull(), digits).otherwise(f.raw_text)
        final.append(rule(type_name, f, mode=mode).alias(name))
    return staged.select(*keep, *final)
