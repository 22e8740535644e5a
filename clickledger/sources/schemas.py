"""Declared source schemas. All columns are nullable so that invalid rows reach the data quality checks."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from clickledger.functions.numbers import MONEY

TEXT = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()
LONG = LongType()
BOOLEAN = BooleanType()

AD_CLICK_IDS = ("gclid", "fbclid")
CAMPAIGN_TAGS = ("utm_source", "utm_medium", "utm_campaign", "utm_content")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _text_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


SCHEMAS = {
    "checkouts": _build_schema(
        id=TEXT,
        created_at=TIMESTAMP,
        **_text_fields(
            "click_id", "affiliate_session_id", "user_id", "firm_id", "status"
        ),
        order_price=MONEY,
        referral_bonus=MONEY,
        coupon_used=TEXT,
        trading_platform=TEXT,
        first_order=BOOLEAN,
        account_size=TEXT,
        loaded_at=TIMESTAMP,
    ),
    "web_sessions": _build_schema(
        session_id=TEXT,
        distinct_id=TEXT,
        session_date=DATE,
        session_start_at=TIMESTAMP,
        session_duration_seconds=LONG,
        events_in_session=LONG,
        **_text_fields("click_id_from_url", *AD_CLICK_IDS, *CAMPAIGN_TAGS),
        country_code=TEXT,
        session_entry_pathname=TEXT,
        has_checkout_started=BOOLEAN,
        has_conversion=BOOLEAN,
        loaded_at=TIMESTAMP,
    ),
    "touches": _build_schema(
        event_id=TEXT,
        event_at=TIMESTAMP,
        **_text_fields("event_type", "visitor_id", "web_session_id"),
        **_text_fields(
            "affiliate_click_id", "affiliate_session_id", *AD_CLICK_IDS, *CAMPAIGN_TAGS
        ),
        loaded_at=TIMESTAMP,
    ),
    "ledger": _build_schema(
        commission_date=DATE,
        firm_id=TEXT,
        firm_name=TEXT,
        sales_amount=MONEY,
        commission_amount=MONEY,
        loaded_at=TIMESTAMP,
    ),
    "invoices": _build_schema(
        **_text_fields("invoice_id", "invoice_date", "firm_id"),
        invoice_amount_gbp=DoubleType(),
        currency=TEXT,
        status=TEXT,
        updated_at=TIMESTAMP,
    ),
    "firms": _build_schema(id=TEXT, name=TEXT),
    "user_links": _build_schema(user_id=TEXT, visitor_id=TEXT, linked_at=TIMESTAMP),
    "tracking_log": _build_schema(
        log_id=LONG, logged_at=TIMESTAMP, stage=TEXT, trace_id=TEXT, body=TEXT
    ),
    "checkout_export": _build_schema(
        row_id=LONG,
        **_text_fields(
            "order_id",
            "created_date",
            "click_id",
            "affiliate_session_id",
            "affiliate_user_id",
        ),
        **_text_fields(
            "firm_id", "status", "order_price_gbp", "referral_bonus_gbp", "coupon_used"
        ),
        **_text_fields("trading_platform", "first_order", "account_size"),
    ),
    "session_export": _build_schema(
        row_id=LONG,
        **_text_fields("session_id", "visitor_id", "session_date", "session_start_at"),
        **_text_fields("session_duration_seconds", "events_in_session"),
        **_text_fields("click_id_from_url", *AD_CLICK_IDS, *CAMPAIGN_TAGS),
        **_text_fields(
            "country_code",
            "session_entry_pathname",
            "has_checkout_started",
            "has_conversion",
        ),
    ),
}
