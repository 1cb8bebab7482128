"""Build small DataFrames from default rows with overrides, and collect results as Python values."""

from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pyarrow as pa

from tillhouse import schemas
from tillhouse.sources.datasets import DATASETS, get_dataset_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (5, 12, 15, 18)
    },
}


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


MONDAY, TUESDAY, WEDNESDAY = (parse_utc(f"2025-03-0{day}") for day in (3, 4, 5))

STAGED_LINE = {
    "invoice": "100",
    "stock_code": "A1",
    "description": "mug",
    "quantity": "2",
    "invoice_date": "2024-05-20 16:57:00",
    "price": "2.50",
    "customer_id": "412.0",
    "country": "Albrenia",
    "batch_id": 1,
}
CORE_LINE = {
    "invoice_no": "100",
    "stock_code": "A1",
    "description": "mug",
    "quantity": 2,
    "unit_price": Decimal("2.50"),
    "total_amount": Decimal("5.00"),
    "customer_id": "412",
    "country": "Albrenia",
    "transaction_timestamp": parse_utc("2024-05-20 16:57:00"),
    "is_cancellation": False,
    "processed_at": parse_utc("2024-05-21"),
}


def create_arrow_table(spec, rows):
    return pa.Table.from_pylist(
        rows, pa.schema({f.name: _ARROW_TYPES[f.type] for f in spec.fields})
    )


def create_df(spark, spec, rows):
    return spark.createDataFrame(create_arrow_table(spec, list(rows)))


def create_staging_table(*overrides, first_id=1):
    rows = [
        {**STAGED_LINE, "ingestion_id": id_, **override}
        for id_, override in enumerate(overrides, first_id)
    ]
    return create_arrow_table(schemas.STAGING, rows)


def create_core_table(*overrides, first_id=1):
    rows = [
        {**CORE_LINE, "transaction_id": id_, **override}
        for id_, override in enumerate(overrides, first_id)
    ]
    return create_arrow_table(schemas.CORE, rows)


def staged(spark, *overrides, first_id=1):
    return spark.createDataFrame(create_staging_table(*overrides, first_id=first_id))


def core(spark, *overrides):
    return spark.createDataFrame(create_core_table(*overrides))


def collect_records(result):
    """Collect a DataFrame or Arrow table as a list of dicts, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    timestamp_type = _ARROW_TYPES["timestamp"]
    schema = [
        (f.name, timestamp_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(schema)).to_pylist()


def values(result, *columns):
    """Collect rows as sorted tuples (nulls last), or as scalars if exactly one column is requested."""
    rows = [
        tuple(row.values())
        for row in collect_records(result.select(*columns) if columns else result)
    ]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def row_multiset(result):
    """Return a multiset of rows for order-independent comparison, with floats rounded to nine decimal places."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize, row.values())) for row in collect_records(result)
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the datasets in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASETS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_dataset_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()
