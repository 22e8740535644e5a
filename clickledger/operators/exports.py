"""Parse all-string spreadsheet exports into typed rows for the raw tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions import parsing


@dataclass(frozen=True)
class ExportLayout:
    """Parsing rules for one export type. All fields refer to columns by their source headers."""

    required: str
    renames: Mapping[str, str]
    parsers: Mapping[str, Callable[[Column], Column]]


CHECKOUT_EXPORT = ExportLayout(
    required="order_id",
    renames={
        "order_id": "id",
        "created_date": "created_at",
        "affiliate_user_id": "user_id",
        "order_price_gbp": "order_price",
        "referral_bonus_gbp": "referral_bonus",
    },
    parsers={
        "created_date": parsing.parse_date_or_time,
        "order_price_gbp": parsing.parse_money,
        "referral_bonus_gbp": parsing.parse_money,
        "first_order": parsing.parse_flag,
    },
)

SESSION_EXPORT = ExportLayout(
    required="session_id",
    renames={"visitor_id": "distinct_id"},
    parsers={
        "session_date": parsing.parse_date,
        "session_start_at": parsing.parse_zoned_time,
        "session_duration_seconds": parsing.parse_count,
        "events_in_session": parsing.parse_count,
        "has_checkout_started": parsing.parse_flag,
        "has_conversion": parsing.parse_flag,
    },
)


def validate_export(
    export_df: DataFrame, layout: ExportLayout
) -> tuple[DataFrame, DataFrame]:
    """Split an export into valid rows, typed and renamed for the raw table, and rejected rows.

    Strings are trimmed and empty strings become null. A row is rejected if its required column is
    empty or any value fails to parse. Rejected rows keep their original values and gain a `reason`.
    """
    cleaned_columns = {
        header: (
            parsing.null_if_empty(F.trim(header))
            if dtype == "string"
            else F.col(header)
        )
        for header, dtype in export_df.dtypes
    }
    parsed_columns = cleaned_columns | {
        header: parse(cleaned_columns[header])
        for header, parse in layout.parsers.items()
    }
    errors = [
        F.when(cleaned_columns[layout.required].isNull(), f"missing {layout.required}")
    ]
    errors += [
        F.when(
            cleaned_columns[header].isNotNull() & parsed_columns[header].isNull(),
            f"unreadable {header}",
        )
        for header in layout.parsers
    ]
    checked_df = export_df.withColumn("reason", F.concat_ws("; ", *errors))
    valid_df = checked_df.where(F.col("reason") == "").select(
        *(
            value.alias(layout.renames.get(header, header))
            for header, value in parsed_columns.items()
        )
    )
    return valid_df, checked_df.where(F.col("reason") != "")
