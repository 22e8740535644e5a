"""Staging layer: standardize each source to the warehouse's column names and types without dropping rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.numbers import MONEY
from clickledger.functions.parsing import parse_leading_date
from clickledger.functions.payloads import channel

ORDER_STATUSES = ("active", "refunded", "denied")
REVERSED_STATUSES = ("refunded", "denied")


def standardize_checkouts(checkouts: DataFrame) -> DataFrame:
    """Stage order versions, adding a non-null flag that is true when the status is exactly `active`."""
    renamed = checkouts.withColumnsRenamed(
        {"id": "order_id", "user_id": "affiliate_user_id"}
    )
    return renamed.withColumn(
        "is_active_conversion", F.col("status").eqNullSafe("active")
    )


def standardize_sessions(web_sessions: DataFrame) -> DataFrame:
    """Stage web sessions, adding their acquisition channel."""
    return web_sessions.withColumnRenamed("distinct_id", "visitor_id").withColumn(
        "channel", channel()
    )


def standardize_touches(touches: DataFrame) -> DataFrame:
    """Stage first-party tracking events of all types."""
    return touches.drop("loaded_at")


def standardize_ledger(ledger: DataFrame) -> DataFrame:
    """Stage the ledger as entered. Duplicate firm-days and missing values are left for finance to resolve."""
    return ledger.drop("loaded_at")


def standardize_firms(firms: DataFrame) -> DataFrame:
    """Stage the firm master data."""
    return firms.withColumnsRenamed({"id": "firm_id", "name": "firm_name"})


def standardize_invoices(invoices: DataFrame) -> DataFrame:
    """Stage invoice versions with typed dates and amounts. Unparseable values become null."""
    return invoices.withColumns(
        {
            **_parse_invoice_columns(),
            "currency": F.upper("currency"),
            "status": F.lower("status"),
        }
    )


def unreadable_invoices(invoices: DataFrame) -> DataFrame:
    """Return the raw invoice rows with values that staging cannot parse, listing the affected columns."""
    invalid_columns = (
        F.when(F.isnotnull(name) & parsed.isNull(), name)
        for name, parsed in _parse_invoice_columns().items()
    )
    return invoices.withColumn("unreadable", F.concat_ws(", ", *invalid_columns)).where(
        F.col("unreadable") != ""
    )


def _parse_invoice_columns() -> dict[str, Column]:
    return {
        "invoice_date": parse_leading_date(F.col("invoice_date").cast("string")),
        "invoice_amount_gbp": F.col("invoice_amount_gbp").try_cast(MONEY),
    }
