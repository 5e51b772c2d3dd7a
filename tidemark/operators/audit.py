"""An audit trail of updates: every field that a change record reports, before and after."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import envelope, rules
from tidemark.sources import topics as topic_source


def changed_fields(records: DataFrame, topics: Iterable[str] | str) -> DataFrame:
    """One row per member of ``old`` in each distinct valid record of type ``update``.

    ``old_value`` and ``new_value`` are the field's texts in ``old`` and ``data`` by the
    string rule: NULL where the field is JSON null or missing. Fields need not be known
    beforehand, and names match exactly. Works on batches and streams; the record is parsed
    once, and only the texts of its changed fields are shuffled.
    """
    coordinates = topic_source.COORDINATES
    listed = topic_source.subscribed(records, topics).select(*coordinates, "value")
    parsed = envelope.parse_values(listed, keep_raw=True)
    value = F.col("value")
    images = parsed.select(
        *coordinates,
        "_reason",
        (F.try_variant_get(value, "$.type", "string") == "update").alias("_update"),
        rules.rule("long", rules.Field(rules.member(value, "id", "$.data"))).alias("id"),
        rules.rule("long", value, "ts").alias("changed_at"),
        *[F.try_variant_get(value, f"$.{name}", "map<string,variant>").alias(name) for name in ("old", "data")],
        rules.written_members(F.col("raw_value").cast("string"), value, ("old", "data")).alias("_written"),
    )

    def text(image: str, name: Column) -> Column:
        plain = rules.Field(F.try_element_at(F.col(image), name))
        written = F.try_element_at(F.col(f"_written.{image}"), name)
        plain.exact_text = F.when(plain.is_number & written.isNotNull(), written).otherwise(plain.raw_text)
        return rules.rule("string", plain)

    def change(name: Column) -> Column:
        return F.struct(name.alias("field"), text("old", name).alias("old_value"), text("data", name).alias("new_value"))

    changes = F.when(F.col("_update"), F.transform(F.map_keys("old"), change))
    narrow = images.select(*coordinates, "_reason", "id", "changed_at", changes.alias("changes"))
    distinct = envelope.keep_valid(topic_source.distinct_records(narrow))
    return distinct.select(*coordinates, "id", "changed_at", F.inline("changes"))
