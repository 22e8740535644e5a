"""Helpers for writing small source tables in tests."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickledger.sources.schemas import SCHEMAS

DEFAULT_LOADED_AT = datetime(2025, 5, 31, 12)


def write_tables(base_dir: Path, **tables: list[dict]) -> Path:
    """Write all source tables to `base_dir`, creating empty tables for any not provided."""
    for name in SCHEMAS:
        add_file(base_dir, name, tables.get(name, []))
    return base_dir


def add_file(base_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a source table. Omitted columns are null, except load timestamps, which have a default."""
    table_dir = base_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows_with_defaults = [
        {"loaded_at": DEFAULT_LOADED_AT, "updated_at": DEFAULT_LOADED_AT} | row
        for row in rows
    ]
    table = pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(SCHEMAS[name]))
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def read_rows(base_dir: Path, name: str) -> list[dict]:
    return pq.read_table(base_dir / f"{name}.parquet").to_pylist()


def money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.001"))


def may_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 5, day, hour, minute)


def booking(
    firm: str | None, day: date | None, amount: object, **overrides: object
) -> dict:
    return {
        "firm_id": firm,
        "commission_date": day,
        "commission_amount": money(amount),
        **overrides,
    }


def make_invoice(
    number: str,
    firm: str | None,
    day: date | str | None,
    amount: float | None,
    **overrides: object,
) -> dict:
    row = {
        "invoice_id": number,
        "firm_id": firm,
        "invoice_date": day and str(day),
        "invoice_amount_gbp": amount,
    }
    return row | {"status": "paid", "currency": "GBP"} | overrides
