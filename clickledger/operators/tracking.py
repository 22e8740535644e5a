"""Parse the raw tracking log and find where click ids are lost between landing page and postback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.ordering import Descending
from clickledger.functions.parsing import null_if_empty, parse_exact_money
from clickledger.functions.payloads import (
    channel,
    decode_parameter,
    parse_json_fields,
    get_json_string,
    extract_query_string,
    extract_raw_parameter,
)
from clickledger.operators.keyed import first_per_key
from clickledger.sources.schemas import AD_CLICK_IDS, CAMPAIGN_TAGS

STAGES = ("landing", "persist", "handoff", "postback")
URL_STAGES = ("landing", "handoff")

_URL_PARAMETERS = ("click_id", *AD_CLICK_IDS, *CAMPAIGN_TAGS)


def parse_landings(log: DataFrame) -> DataFrame:
    """Extract the click ids, campaign tags and channel from each landing URL."""
    return _decode_landings(_extract_raw_landings(log).distinct())


def get_first_landings(log: DataFrame) -> DataFrame:
    """Return the earliest landing of each trace, parsed as in `parse_landings`."""
    landings = _extract_raw_landings(log.where(F.isnotnull("trace_id")))
    return _decode_landings(
        first_per_key(landings, ["trace_id"], ["logged_at", "log_id"])
    )


def get_latest_postbacks(log: DataFrame) -> DataFrame:
    """Return the latest parseable postback for each order, with the click id and commission it sent."""
    payload = F.col("payload")
    postbacks = (
        log.where(F.col("stage") == "postback")
        # Wrap the payload in a generator (explode) so that the filter below does not parse it again.
        .withColumn(
            "payload",
            F.explode(
                F.array(
                    parse_json_fields(
                        F.col("body"), "order_id", "click_id", "commission"
                    )
                )
            ),
        )
        .select(
            "logged_at",
            "log_id",
            "trace_id",
            get_json_string(payload["order_id"]).alias("order_id"),
            get_json_string(payload["click_id"]).alias("sent_click_id"),
            parse_exact_money(get_json_string(payload["commission"])).alias(
                "sent_commission"
            ),
        )
        .where(F.col("order_id") != "")
    )
    return first_per_key(
        postbacks, ["order_id"], [Descending("logged_at"), Descending("log_id")]
    )


def trace_click_id_loss(log: DataFrame) -> DataFrame:
    """For each trace with a postback, report which stages had the click id and the first stage missing it.

    A stage without a parseable entry is unknown (null) and is never reported as `lost_at`.
    """
    stage, payload = F.col("stage"), F.col("payload")
    is_url = stage.isin(*URL_STAGES)
    has_click = F.when(
        is_url & F.isnotnull("body"),
        extract_raw_parameter(extract_query_string("body"), "click_id").isNotNull(),
    ).when(
        payload.isNotNull(),
        null_if_empty(get_json_string(payload["click_id"])).isNotNull(),
    )
    traces = (
        log.where(F.isnotnull("trace_id"))
        .withColumn(
            "payload", F.when(~is_url, parse_json_fields(F.col("body"), "click_id"))
        )
        .withColumn("has_click", has_click)
        .groupBy("trace_id")
        .agg(
            F.min("logged_at").alias("started_at"),
            *(
                F.bool_or(F.when(stage == name, F.col("has_click"))).alias(
                    f"{name}_has_click"
                )
                for name in STAGES
            ),
            F.bool_or(stage == "postback").alias("is_purchase"),
        )
    )
    lost_at = F.coalesce(
        *(F.when(~F.col(f"{name}_has_click"), name) for name in STAGES)
    )
    return (
        traces.where("is_purchase").drop("is_purchase").withColumn("lost_at", lost_at)
    )


def audit_postbacks(log: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each order's latest postback with the network's record, from the start of the log onward."""
    postbacks = get_latest_postbacks(log)
    recorded_orders = orders.select(
        "order_id",
        "created_at",
        F.col("click_id").alias("recorded_click_id"),
        F.col("referral_bonus").alias("recorded_commission"),
        F.lit(True).alias("is_recorded"),
    )
    has_postback = F.isnotnull("log_id")
    log_start = log.agg(F.min("logged_at")).scalar()
    finding = (
        F.when(F.isnull("is_recorded"), "not_recorded")
        .when(~has_postback, "no_postback")
        .when(~F.equal_null("sent_click_id", "recorded_click_id"), "click_differs")
        .when(
            ~F.equal_null("sent_commission", "recorded_commission"),
            "commission_differs",
        )
        .otherwise("agrees")
    )
    return (
        postbacks.join(recorded_orders, "order_id", "full")
        .where(has_postback | (F.col("created_at") >= log_start))
        .select(
            "order_id",
            "sent_click_id",
            "recorded_click_id",
            "sent_commission",
            "recorded_commission",
            finding.alias("finding"),
        )
    )


def _extract_raw_landings(log: DataFrame) -> DataFrame:
    landings = log.where(F.col("stage") == "landing").withColumn(
        "query", extract_query_string("body")
    )
    parameters = (
        extract_raw_parameter("query", name).alias(name) for name in _URL_PARAMETERS
    )
    return landings.select("log_id", "logged_at", "trace_id", *parameters)


def _decode_landings(landings: DataFrame) -> DataFrame:
    decoded = landings.withColumns(
        {name: decode_parameter(F.col(name)) for name in _URL_PARAMETERS}
    )
    return decoded.withColumn("channel", channel())
