"""Decoding of raw records into parsed JSON key and value.

A value is valid when it is not NULL and is UTF-8 text holding exactly one
JSON document with no key repeated inside any object. Spark's JSON parser
rejects repeated keys but stops reading after the first document, so
trailing text is caught by parsing the text wrapped as ``[t]``: it must
parse to an array of exactly one element. That wrapper can only be closed
early by a ``]`` inside ``t``; for the few texts that contain one, the text
is also parsed as ``{"k":t}``. Text after a document breaks one of the two
forms, because a continuation that is valid inside an array (``, value``)
is invalid inside an object (``, "name": value``) and the other way round,
and a stray closing bracket can only match one of them. Typical records are
thus parsed once, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.topics import COORDINATES

NULL_VALUE = "null_value"
INVALID_JSON = "invalid_json"
# Where a document parsed with ``wrapped`` is found.
WRAPPED = "$[0]"
# Anything but JSON's white space.
_NOT_BLANK = r"[^ \t\r\n]"
# A closing bracket, or the character that stands for bytes which are no UTF-8 text. Texts
# without either need no closer look.
_SUSPECT = r"[\]\uFFFD]"


def _as_element(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _as_member(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))


def _holds_one(text: Column, as_element: Column) -> Column:
    closed_once = F.is_valid_utf8(text) & ((F.instr(text, "]") == 0) | _as_member(text).isNotNull())
    return (
        text.isNotNull()
        & as_element.isNotNull()
        & text.rlike(_NOT_BLANK)
        & F.try_variant_get(as_element, "$[1]", "variant").isNull()
        & (~text.rlike(_SUSPECT) | closed_once)
    )


def _document(text: Column, as_element: Column) -> Column:
    return F.when(_holds_one(text, as_element), F.try_variant_get(as_element, "$[0]", "variant"))


def json_document(raw: Column) -> Column:
    """VARIANT of a binary or string column holding one strict JSON document, else NULL.

    A JSON ``null`` document gives a variant null, not SQL NULL.
    """
    text = raw.cast("string")
    return _document(text, _as_element(text))


def with_document(df: DataFrame, raw: str, out: str, wrapped: bool = False) -> DataFrame:
    """Add column ``out``: the strict JSON document of column ``raw`` (see :func:`json_document`).

    ``wrapped`` leaves the document inside its wrapping array, at path ``WRAPPED``, which
    saves copying it where only some members are read. The parse is the output of a
    one-row ``explode``: filters on the document are not pushed below that, where they
    would parse each text again.
    """
    text, parsed = F.col(raw).cast("string"), F.col(f"_{out}_e")
    staged = df.select("*", F.explode(F.array(_as_element(text))).alias(f"_{out}_e"))
    document = F.when(_holds_one(text, parsed), parsed) if wrapped else _document(text, parsed)
    return staged.withColumn(out, document).drop(f"_{out}_e")


def parse_values(records: DataFrame, keep_raw: bool = False, wrapped: bool = False) -> DataFrame:
    """Replace ``value`` by its parsed VARIANT (NULL when invalid) and add ``_reason``.

    ``_reason`` is NULL for a valid record; filter on it with :func:`keep_valid`.
    ``keep_raw`` keeps the raw bytes as ``raw_value``; for ``wrapped`` see :func:`with_document`.
    """
    others = [c for c in records.columns if c != "value"]
    raw = [F.col("value").alias("raw_value")] if keep_raw else []
    staged = records.select(*others, *raw, F.col("value").alias("_raw"), F.col("value").isNull().alias("_tombstone"))
    parsed = with_document(staged, "_raw", "value", wrapped).drop("_raw")
    reason = F.when(F.col("_tombstone"), F.lit(NULL_VALUE)).when(F.col("value").isNull(), F.lit(INVALID_JSON))
    return parsed.withColumn("_reason", reason).drop("_tombstone")


def _guard(reason: Column, fail_on_invalid: bool) -> Column:
    if not fail_on_invalid:
        return reason.isNull()
    message = F.concat(
        F.lit("invalid record "),
        F.col("topic"),
        F.lit("/"),
        F.col("partition").cast("string"),
        F.lit("@"),
        F.col("offset").cast("string"),
        F.lit(": "),
        reason,
    )
    return F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message))


def keep_valid(parsed: DataFrame, fail_on_invalid: bool = False) -> DataFrame:
    """Drop the invalid records of a :func:`parse_values` result, or fail on the first one."""
    return parsed.filter(_guard(F.col("_reason"), fail_on_invalid)).drop("_reason")


def decode_envelope(records: DataFrame, fail_on_invalid: bool = False) -> DataFrame:
    """One row per distinct valid record: topic, partition, offset, timestamp, key, value.

    ``key`` and ``value`` are VARIANT; ``key`` is NULL when missing or invalid.
    """
    parsed = parse_values(records.select("topic", "partition", "offset", "timestamp", "key", "value"))
    with_key = with_document(parsed, "key", "key")
    deduped = with_key.dropDuplicates(COORDINATES)
    return keep_valid(deduped, fail_on_invalid).select("topic", "partition", "offset", "timestamp", "key", "value")


def quarantine(records: DataFrame) -> DataFrame:
    """One row per distinct invalid record, with the raw value and a reason.

    ``reason`` is ``null_value`` for a tombstone and ``invalid_json`` otherwise.
    Together with :func:`decode_envelope` this splits the distinct records exactly.
    """
    parsed = parse_values(records.select("topic", "partition", "offset", "timestamp", "value"), keep_raw=True)
    flagged = parsed.select("topic", "partition", "offset", "timestamp", "raw_value", "_reason").dropDuplicates(COORDINATES)
    return flagged.filter(F.col("_reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", F.col("raw_value").alias("value"), F.col("_reason").alias("reason")
    )
