"""Schemas, constraints and defaults for the warehouse tables. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from tillhouse.rules import TEXT_FIELDS

# Sentinel for columns that default to the run timestamp.
RUN_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark SQL type, constraints and default value.

    A derived column has overflowed its type if it is null while its ``computed_from`` columns are not.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: object = None
    computed_from: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose key is its first ``key_width`` fields (one by default).

    ``lineage`` fields are stored alongside the declared fields but only read on request.
    ``partitions`` lists the stored columns that the table is partitioned by.
    """

    name: str
    fields: tuple[Field, ...]
    lineage: tuple[Field, ...] = ()
    partitions: tuple[str, ...] = ()
    key_width: int = 1

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def keys(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.lineage

    @property
    def stored_columns(self) -> list[str]:
        return [field.name for field in self.stored_fields]

    @property
    def schema(self) -> str:
        return _fields_to_ddl(self.fields)

    @property
    def stored_schema(self) -> str:
        return _fields_to_ddl(self.stored_fields)


def _fields_to_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


MONEY = "decimal(18,2)"
UNIT_PRICE = "decimal(12,2)"
LINE_AMOUNT = "decimal(15,2)"
PERCENTAGE = "decimal(5,2)"

_STAGING_LINEAGE_FIELDS = (Field("ingestion_id", "bigint"), Field("batch_id", "bigint"))

STAGING = TableSpec(
    "raw_transactions",
    (
        Field("ingestion_id", "bigint", required=True),
        *(Field(name, "string") for name in TEXT_FIELDS),
        Field("ingested_at", "timestamp", default=RUN_TIME),
        Field("batch_id", "bigint", required=True),
    ),
    partitions=("batch_id",),
)

CORE = TableSpec(
    "clean_transactions",
    (
        Field("transaction_id", "bigint", required=True),
        Field("invoice_no", "string", required=True, max_length=20),
        Field("stock_code", "string", required=True, max_length=20),
        Field("description", "string"),
        Field("quantity", "int", required=True),
        Field("unit_price", UNIT_PRICE, required=True),
        Field("total_amount", LINE_AMOUNT, computed_from=("quantity", "unit_price")),
        Field("customer_id", "string", max_length=20),
        Field("country", "string", max_length=100),
        Field("transaction_timestamp", "timestamp", required=True),
        Field("is_cancellation", "boolean", default=False),
        Field("processed_at", "timestamp", default=RUN_TIME),
    ),
    lineage=(*_STAGING_LINEAGE_FIELDS, Field("sales_month", "date")),
    partitions=("batch_id", "sales_month"),
)

# Business fields of a line item: the core fields except transaction_id and processed_at.
LINE_FIELDS = CORE.fields[1:-1]
LINE_COLUMNS = tuple(field.name for field in LINE_FIELDS)

QUARANTINE = TableSpec(
    "invalid_transactions",
    (
        Field("invalid_id", "bigint", required=True),
        Field("rejection_reason", "string", required=True),
        Field("rejected_at", "timestamp", default=RUN_TIME),
        Field("original_data", "string", required=True),
    ),
    lineage=_STAGING_LINEAGE_FIELDS,
    partitions=("batch_id",),
)

DAILY_SUMMARY = TableSpec(
    "daily_sales_summary",
    (
        Field("sales_date", "date", required=True),
        Field("total_revenue", MONEY),
        Field("order_count", "bigint"),
        Field("unique_customers", "bigint"),
        Field("cancellation_count", "bigint"),
        Field("last_updated_at", "timestamp", default=RUN_TIME),
    ),
)

PRODUCT_METRICS = TableSpec(
    "product_metrics",
    (
        Field("stock_code", "string", required=True, max_length=20),
        Field("description", "string"),
        Field("total_quantity_sold", "bigint", default=0),
        Field("total_revenue", MONEY, default=0),
        Field("transaction_count", "bigint", default=0),
        Field("cancellation_rate", PERCENTAGE, default=0),
        Field("last_sold_at", "timestamp"),
    ),
    # Whether the metrics were aggregated from the core lines and can therefore be updated incrementally.
    lineage=(Field("counted", "boolean"),),
)

_EVENT_FIELDS = (
    Field("event_id", "bigint"),
    Field("user_id", "bigint"),
    Field("ip_address", "string"),
    Field("amount", LINE_AMOUNT),
    Field("event_type", "string"),
    Field("country", "string"),
)
RAW_EVENTS = TableSpec("raw_events", _EVENT_FIELDS)
CLEAN_EVENTS = TableSpec("clean_events", _EVENT_FIELDS)
INVALID_EVENTS = TableSpec(
    "invalid_events", (Field("event_id", "bigint"), Field("rejection_reason", "string"))
)

WORKBOOKS = TableSpec(
    "workbooks",
    (
        Field("file_name", "string", required=True),
        Field("received_at", "timestamp", required=True),
        Field("file_bytes", "binary", required=True),
    ),
)

PROFILE_VECTORS = TableSpec(
    "profile_vectors",
    (
        Field("profile_id", "bigint", required=True),
        Field("kind", "string", required=True),
        Field("entity_key", "string", required=True),
        Field("embedding", "array<float>"),
    ),
)

QUESTIONS = TableSpec(
    "questions",
    (
        Field("question_id", "bigint", required=True),
        Field("question", "string", required=True),
        Field("kind", "string"),
        Field("country", "string"),
        Field("from_date", "date"),
        Field("until_date", "date"),
        Field("embedding", "array<float>"),
    ),
)
