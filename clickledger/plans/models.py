"""The warehouse's staging and intermediate models, and the constraints declared on all models."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import (
    attribution,
    monitoring,
    orders,
    reconciliation,
    sessions,
    staging,
)
from clickledger.operators.constraints import (
    accepted_values,
    not_null,
    primary_key,
    run_constraints,
)
from clickledger.sources.readers import Inputs, read_sources, get_latest_snapshot
from clickledger.sources.scratch import materialize
from clickledger.sources.store import Transaction

ATTRIBUTION_MART = "conversion_attribution_mart"
DAILY_MART = "commission_daily_mart"
RECONCILIATION_MART = "commission_reconciliation_mart"
CHECKS_MART = "reconciliation_checks_mart"
MARTS = (ATTRIBUTION_MART, DAILY_MART, RECONCILIATION_MART, CHECKS_MART)

# The attribution mart's rows with all order and match columns, as needed by audits and models.
CREDITED_ORDERS = "credited_orders"

_ORDER_CONSTRAINTS = primary_key("order_id") + not_null("firm_id")

# Priority 99 is reserved for touches with no identifier, which never appear in the identity bridge.
_MATCH_PRIORITIES = (1, 2, 3, 99)

CONSTRAINTS = {
    "staged_checkouts": _ORDER_CONSTRAINTS
    + accepted_values("status", staging.ORDER_STATUSES),
    "staged_sessions": primary_key("session_id")
    + not_null("visitor_id", "session_date"),
    "staged_ledger": not_null("commission_date", "firm_id", "commission_amount"),
    "staged_touches": primary_key("event_id") + not_null("event_at"),
    "latest_conversions": _ORDER_CONSTRAINTS,
    "session_channels": primary_key("web_session_id") + not_null("visitor_id"),
    "identity_bridge": (
        not_null("event_id")
        + accepted_values(
            "match_method", [tier.method for tier in attribution.ALL_TIERS]
        )
        + accepted_values("match_priority", _MATCH_PRIORITIES)
    ),
    "conversion_matches": primary_key("order_id"),
    "conversion_attribution_mart": _ORDER_CONSTRAINTS,
    "commission_daily_mart": not_null("commission_date", "firm_id"),
    "reconciliation_checks_mart": (
        not_null("check_name", "check_run_at")
        + accepted_values(
            "severity",
            [monitoring.CRITICAL, monitoring.WARNING, monitoring.INFORMATION],
        )
        + accepted_values("status", [monitoring.PASS, monitoring.FAIL])
    ),
}


class Models:
    """Lazily built DataFrames over one set of sources. Each source is opened on first use.

    If `inputs` points to a warehouse build, its stored tables are read instead of recomputed,
    unless `rebuild` is set.
    """

    def __init__(self, spark: SparkSession, inputs: Inputs, rebuild: bool = False):
        self._spark, self._inputs = spark, inputs
        snapshot = None if rebuild else get_latest_snapshot(spark, inputs)
        self._warehouse = (
            snapshot if snapshot and snapshot.has(CREDITED_ORDERS) else None
        )
        self._sources: dict[str, DataFrame] = {}

    def open(self, *names: str) -> None:
        """Open several sources at once, which is faster than opening them sequentially."""
        self._sources |= read_sources(
            self._spark,
            self._inputs,
            [name for name in names if name not in self._sources],
        )

    def source(self, name: str) -> DataFrame:
        self.open(name)
        return self._sources[name]

    def settle_bridge(self) -> None:
        """Materialize the identity bridge, keeping only the columns needed for matching and constraint checks."""
        identifier_columns = (tier.touch_column for tier in attribution.EXACT_TIERS)
        required_columns = (
            *attribution.CANDIDATE_COLUMNS,
            *identifier_columns,
            "match_method",
            "match_priority",
        )
        self.identity_bridge = materialize(
            self.identity_bridge.select(*required_columns)
        )

    @cached_property
    def staged_checkouts(self) -> DataFrame:
        return staging.standardize_checkouts(self.source("checkouts"))

    @cached_property
    def staged_sessions(self) -> DataFrame:
        return staging.standardize_sessions(self.source("web_sessions"))

    @cached_property
    def staged_touches(self) -> DataFrame:
        return staging.standardize_touches(self.source("touches"))

    @cached_property
    def staged_ledger(self) -> DataFrame:
        if self._warehouse:
            return self._warehouse.read(DAILY_MART)
        return staging.standardize_ledger(self.source("ledger"))

    @cached_property
    def staged_invoices(self) -> DataFrame:
        return staging.standardize_invoices(self.source("invoices"))

    @cached_property
    def firms(self) -> DataFrame:
        return staging.standardize_firms(self.source("firms"))

    @cached_property
    def latest_conversions(self) -> DataFrame:
        return orders.latest_conversions(self.staged_checkouts)

    @cached_property
    def current_orders(self) -> DataFrame:
        return orders.current_orders(self.staged_checkouts)

    @cached_property
    def session_channels(self) -> DataFrame:
        return sessions.session_channels(self.staged_sessions)

    @cached_property
    def current_sessions(self) -> DataFrame:
        return sessions.current_sessions(self.staged_sessions)

    @cached_property
    def identity_bridge(self) -> DataFrame:
        return attribution.identity_bridge(self.staged_touches)

    @cached_property
    def matched_orders(self) -> DataFrame:
        if self._warehouse:
            return attribution.detach_sessions(self.credited_orders, "session_start_at")
        self.open("checkouts", "touches")
        return attribution.match_orders(self.current_orders, self.identity_bridge)

    @cached_property
    def attribution_outcomes(self) -> DataFrame:
        """Each order's attribution status and method, from the stored mart if available, else `matched_orders`."""
        return (
            self._warehouse.read(ATTRIBUTION_MART)
            if self._warehouse
            else self.matched_orders
        )

    @cached_property
    def credited_orders(self) -> DataFrame:
        if self._warehouse:
            return self._warehouse.read(CREDITED_ORDERS)
        self.open("checkouts", "touches", "web_sessions")
        return attribution.attach_sessions(
            self.matched_orders, self.current_sessions, "session_start_at"
        )

    @cached_property
    def conversion_matches(self) -> DataFrame:
        return self.credited_orders.select(
            *(name for name in attribution.FACT_COLUMNS if name != "firm_name")
        )

    @cached_property
    def conversion_fact(self) -> DataFrame:
        return attribution.conversion_fact(self.credited_orders, self.firms)

    @cached_property
    def billed_amounts(self) -> DataFrame:
        return reconciliation.billed_amounts(self.staged_invoices)

    @cached_property
    def commission_reconciliation(self) -> DataFrame:
        if self._warehouse:
            return self._warehouse.read(RECONCILIATION_MART)
        self.open("ledger", "invoices")
        return reconciliation.reconcile(self.staged_ledger, self.billed_amounts)


def report_constraints(txn: Transaction, models: Mapping[str, DataFrame]) -> None:
    """Check the models' declared constraints and add each failure count to the transaction's report."""
    results = sorted(run_constraints(models, CONSTRAINTS).collect())
    failures = {
        f"{row.model}.{row.column_name} {row.test}": row.failures for row in results
    }
    txn.report("constraint_failures", failures, needs_attention=any(failures.values()))
