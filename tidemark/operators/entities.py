"""Typed CDC tables built from raw message-log records.

Each entity reads the row image (``value.data``) of every valid change record
of its topics, whatever the change type: inserts, updates, deletes and
bootstrap inserts all add a row, and nothing is merged by id. Repeated
copies of one record (same topic, partition and offset) count once; the same
change sent again at a later offset is a separate record and stays.

The work per record is a scan with the topic filter pushed into the reader,
one JSON parse and a projection to a few typed columns, all before the
single shuffle that removes repeated coordinates. That shuffle moves only
the narrow typed rows, never the raw JSON.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import envelope, rules
from tidemark.sources import topics as topic_source

COORDS = topic_source.COORDINATES


@dataclass(frozen=True)
class Entity:
    """A typed table: its topics and a ``{column: rule}`` spec per mode."""

    name: str
    topics: tuple[str, ...]
    spec: dict[str, str]
    sentinel_spec: dict[str, str] = field(default_factory=dict)

    def columns(self) -> list[str]:
        return list(self.spec)

    def spec_for(self, mode: str) -> dict[str, str]:
        if mode == rules.SENTINEL_MODE and self.sentinel_spec:
            return self.sentinel_spec
        return self.spec


SALES_ORDER = Entity(
    name="sales_order",
    topics=("retail.sales_order", "retail.sales_order.resync"),
    spec={
        "id": "long",
        "data_version": "string",
        "create_time": "time_text",
        "update_time": "time_text",
    },
)

SALES_ORDER_DETAIL = Entity(
    name="sales_order_detail",
    topics=("retail.sales_order_detail", "retail.sales_order_detail.resync"),
    spec={
        "id": "long",
        "sales_order_id": "long",
        "data_version": "long",
        "create_time": "time_text",
        "update_time": "time_instant",
    },
)

DATA_VERSION = Entity(
    name="data_version",
    topics=("retail.data_version",),
    spec={
        "id": "long",
        "data_string": "string",
        "create_time": "time_text",
        "update_time": "time_text",
    },
)

# The column-to-type spec used to show every extraction rule on detail images.
DETAIL_RULES_SPEC = {
    "id": "long",
    "sales_order_id": "long",
    "status": "byte",
    "quantity": "integer",
    "unit_price": "decimal(38,18)",
    "delivery_date": "date",
    "remark": "string",
    "update_time": "timestamp",
}


def row_images(records: DataFrame, topics: Iterable[str] | str, fail_on_invalid: bool = False) -> DataFrame:
    """topic, partition, offset and ``data``: the row image of each distinct valid record.

    ``data`` is NULL when the member is missing, JSON null, or the value is
    not an object; otherwise it is the member as it is.
    """
    parsed = envelope.parse_values(topic_source.subscribed(records, topics).select(*COORDS, "value"))
    data = F.try_variant_get(F.col("value"), "$.data", "variant")
    data = F.when(~F.is_variant_null(data), data)
    images = parsed.select(*COORDS, data.alias("data"), "_reason")
    return envelope.keep_valid(topic_source.distinct_records(images), fail_on_invalid)


def typed(
    records: DataFrame,
    topics: Iterable[str] | str,
    spec: dict[str, str],
    mode: str = rules.NULL_MODE,
    keep: Iterable[str] = (),
    fail_on_invalid: bool = False,
    repeated: bool = False,
) -> DataFrame:
    """Distinct valid records of ``topics`` with ``spec``'s typed columns.

    The coordinates and any ``keep`` columns of the raw records (such as
    ``timestamp``) come first. With ``repeated``, copies of a record stay.
    """
    keep = [c for c in keep if c not in COORDS]
    listed = topic_source.subscribed(records, topics).select(*COORDS, *keep, "value")
    parsed = envelope.parse_values(listed, keep_raw=True, wrapped=True)
    image = f"{envelope.WRAPPED}.data"
    extracted = rules.typed_frame(
        parsed, F.col("value"), spec, mode, keep=[*COORDS, *keep, "_reason"], prefix=image, raw="raw_value"
    )
    return envelope.keep_valid(extracted if repeated else topic_source.distinct_records(extracted), fail_on_invalid)


def build(
    records: DataFrame,
    entity: Entity,
    mode: str = rules.NULL_MODE,
    keep: Iterable[str] = (),
    fail_on_invalid: bool = False,
    topics: Iterable[str] | str | None = None,
    repeated: bool = False,
) -> DataFrame:
    """The typed ``entity`` table: exactly its columns, plus any ``keep`` columns first."""
    keep = list(keep)
    rows = typed(records, topics or entity.topics, entity.spec_for(mode), mode, keep, fail_on_invalid, repeated)
    return rows.select(*keep, *entity.columns())


def sales_order(records: DataFrame, mode: str = rules.NULL_MODE, **kwargs) -> DataFrame:
    """id BIGINT, data_version STRING, create_time STRING, update_time STRING."""
    return build(records, SALES_ORDER, mode, **kwargs)


def sales_order_detail(records: DataFrame, mode: str = rules.NULL_MODE, **kwargs) -> DataFrame:
    """id, sales_order_id, data_version BIGINT, create_time STRING, update_time TIMESTAMP."""
    return build(records, SALES_ORDER_DETAIL, mode, **kwargs)


def data_version(records: DataFrame, mode: str = rules.NULL_MODE, **kwargs) -> DataFrame:
    """id BIGINT, data_string STRING, create_time STRING, update_time STRING."""
    return build(records, DATA_VERSION, mode, **kwargs)
