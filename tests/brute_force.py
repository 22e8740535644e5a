"""Brute-force Python references for the jobs that SQL cannot express. Each takes a folder of source tables."""

import json
import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from pathlib import Path
from statistics import mean
from urllib.parse import unquote_plus

import numpy as np

from clickledger.definitions import definition
from tests.comparing import database, run_sql_definition
from tests.tables import read_rows

PAID_CHANNELS = ("google", "meta", "bing")


def get_url_parameter(url: str | None, name: str) -> str | None:
    query = (url or "").partition("#")[0].partition("?")[2]
    values = [
        param.partition("=")[2]
        for param in query.split("&")
        if param.startswith(f"{name}=")
    ]
    if not values or not values[0]:
        return None
    return (
        values[0]
        if re.search("%(?![0-9A-Fa-f]{2})", values[0])
        else unquote_plus(values[0])
    )


def landing_url_capture(folder: Path) -> set[tuple]:
    captures = set()
    for entry in read_rows(folder, "tracking_log"):
        param_names = (
            "click_id",
            "gclid",
            "fbclid",
            "utm_source",
            "utm_medium",
            "utm_campaign",
            "utm_content",
        )
        _, gclid, fbclid, source, *_ = values = [
            get_url_parameter(entry["body"], name) for name in param_names
        ]
        channel = "google" if gclid else "meta" if fbclid else source and source.lower()
        if entry["stage"] == "landing":
            captures.add(
                (
                    entry["log_id"],
                    entry["logged_at"],
                    entry["trace_id"],
                    *values,
                    channel,
                )
            )
    return captures


def log_session_recovery(folder: Path) -> list[tuple]:
    trace_ids = {}
    for entry in sorted(
        run_sql_definition("log_payloads", folder),
        key=lambda row: (row["logged_at"], row["log_id"]),
    ):
        order_id = json.loads(entry["payload"] or "{}").get("order_id")
        if (
            entry["stage"] == "postback"
            and entry["trace_id"] is not None
            and isinstance(order_id, str)
            and order_id
        ):
            trace_ids[order_id] = entry["trace_id"]
    captures_desc = sorted(
        landing_url_capture(folder), key=lambda row: (row[1], row[0]), reverse=True
    )
    landings = {
        row[2]: dict(zip(("click_id", "gclid", "fbclid"), row[3:]))
        for row in captures_desc
    }

    sessions = {row["web_session_id"]: row for row in _read_sorted_sessions(folder)}
    candidates = defaultdict(set)
    for pair in run_sql_definition("identity_bridge", folder):
        candidates["click_id", pair["affiliate_click_id"]] |= {
            pair["web_session_id"]
        } & sessions.keys()
    for session_id, session in sessions.items():
        candidates["gclid", session["gclid"]].add(session_id)
        candidates["fbclid", session["fbclid"]].add(session_id)

    def recover_session(trace_id: str | None) -> tuple:
        landing = {} if trace_id is None else landings.get(trace_id, {})
        for method, value in landing.items():
            if value is not None and len(candidates[method, value]) == 1:
                (session_id,) = candidates[method, value]
                return (
                    trace_id,
                    landing["click_id"],
                    method,
                    session_id,
                    *map(sessions[session_id].get, ("channel", "utm_campaign")),
                )
        return trace_id, landing.get("click_id"), None, None, None, None

    orders = [
        row
        for row in run_sql_definition("conversion_matches", folder)
        if row["web_session_id"] is None
    ]
    return [
        (
            row["order_id"],
            row["commission_gbp"],
            *recover_session(trace_ids.get(row["order_id"])),
        )
        for row in orders
    ]


def load_build_report(folder: Path) -> list[tuple]:
    """Append the exports to their source tables, then build the report from each job's SQL definition."""
    connection = database(folder)
    for table, loader in (
        ("checkouts", "load_checkout_export"),
        ("web_sessions", "load_session_export"),
    ):
        accepted_sql = f"SELECT * EXCLUDE (row_id), TIMESTAMP '2025-06-15 06:00' AS loaded_at FROM ({definition(loader)})"
        connection.execute(
            f"CREATE TABLE all_{table} AS FROM {table} UNION ALL BY NAME {accepted_sql}"
        )
        connection.execute(f"CREATE OR REPLACE VIEW {table} AS FROM all_{table}")
    sections = [
        ("load_raw_sources", "'raw', source, any_value(row_count), NULL"),
        ("warehouse_build", "'model', model, any_value(row_count), NULL"),
        ("constraint_suite", "'tests', 'passed', count(*) FILTER (passed), NULL"),
        ("constraint_suite", "'tests', 'failed', count(*) FILTER (NOT passed), NULL"),
    ]
    for name, group_column, amount_column in (
        ("conversion_attribution_mart", "attribution_status", "commission_gbp"),
        ("conversion_attribution_mart", "attribution_method", "commission_gbp"),
        ("commission_reconciliation_mart", "reconciliation_status", "variance"),
        ("commission_anomalies_latest", "anomaly_flag", "commission_today"),
    ):
        sections.append(
            (
                name,
                f"'{group_column}', {group_column}, count(*), ifnull(sum({amount_column}), 0)",
            )
        )
    statements = (
        f"SELECT {columns} FROM ({definition(name)}) GROUP BY ALL"
        for name, columns in sections
    )
    return [
        row for statement in statements for row in connection.sql(statement).fetchall()
    ]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def ledger_firm_repair(folder: Path) -> list[tuple]:
    def normalize(name: str) -> str:
        return " ".join(filter(None, name.lower().split(" ")))

    firms = [firm for firm in read_rows(folder, "firms") if firm["name"] is not None]
    unmatched_counts = Counter(
        row["firm_name"]
        for row in read_rows(folder, "ledger")
        if row["firm_id"] is None
    )
    unmatched_counts.pop(None, None)
    suggestions = []
    for name, row_count in unmatched_counts.items():
        distances = {
            firm["id"]: edit_distance(normalize(name), normalize(firm["name"]))
            for firm in firms
        }
        min_distance = min(
            (distance for distance in distances.values() if distance <= 2), default=None
        )
        closest = [
            firm_id
            for firm_id, distance in distances.items()
            if distance == min_distance
        ]
        suggestions.append(
            (
                name,
                row_count,
                min_distance,
                len(closest),
                closest[0] if len(closest) == 1 else None,
            )
        )
    return suggestions


def multi_hop_attribution(folder: Path) -> list[tuple]:
    orders = run_sql_definition("conversion_matches", folder)
    neighbours = defaultdict(set)
    edges = [
        (("user", row["user_id"]), ("visitor", row["visitor_id"]))
        for row in read_rows(folder, "user_links")
    ]
    edges += [
        (("visitor", row["visitor_id"]), ("session", row["affiliate_session_id"]))
        for row in read_rows(folder, "touches")
    ]
    edges += [
        (("user", row["affiliate_user_id"]), ("session", row["affiliate_session_id"]))
        for row in orders
    ]
    for left, right in edges:
        if left[1] and right[1]:
            neighbours[left].add(right)
            neighbours[right].add(left)
    paid_visitors = {
        ("visitor", row["visitor_id"]): row["channel"]
        for row in _read_sorted_sessions(folder)
        if row["channel"] in PAID_CHANNELS
    }

    def find_nearest_paid_visitor(user_id: str | None) -> tuple:
        visited, hops = {("user", user_id)}, 0
        while not visited & paid_visitors.keys():
            expanded = visited.union(*(neighbours[node] for node in visited))
            if expanded == visited:
                return None, None, None
            visited, hops = expanded, hops + 1
        nearest = min(visited & paid_visitors.keys())
        return hops, nearest[1], paid_visitors[nearest]

    return [
        (row["order_id"], *find_nearest_paid_visitor(row["affiliate_user_id"]))
        for row in orders
        if not row["attribution_method"]
    ]


def markov_channel_credit(folder: Path) -> list[tuple]:
    journeys = _build_journeys(folder)
    session_counts = Counter(channel for path, _ in journeys for channel in path)
    start_state, conversion_state, null_state = range(3)
    channel_states = {channel: state for state, channel in enumerate(session_counts, 3)}
    transition_counts = np.zeros((len(channel_states) + 3,) * 2)
    for path, converted in journeys:
        for transition in pairwise(
            [
                start_state,
                *map(channel_states.get, path),
                conversion_state if converted else null_state,
            ]
        ):
            transition_counts[transition] += 1

    def conversion_probability(removed_state: int) -> float:
        transition_matrix = transition_counts / np.maximum(
            transition_counts.sum(axis=1, keepdims=True), 1
        )
        transition_matrix[removed_state] = 0
        return np.linalg.inv(np.eye(len(transition_matrix)) - transition_matrix)[
            start_state, conversion_state
        ]

    conversions = sum(converted for _, converted in journeys)
    if not conversions:
        return [
            (channel, count, None, None) for channel, count in session_counts.items()
        ]
    removal_effects = {
        channel: float(
            1 - conversion_probability(state) / conversion_probability(null_state)
        )
        for channel, state in channel_states.items()
    }
    return [
        (
            channel,
            session_counts[channel],
            effect,
            conversions * effect / sum(removal_effects.values()),
        )
        for channel, effect in removal_effects.items()
    ]


def shapley_channel_credit(folder: Path) -> list[tuple]:
    groups = (*PAID_CHANNELS, "other", "none")
    journeys = Counter(
        (
            frozenset(
                (
                    channel
                    if channel in PAID_CHANNELS
                    else "none" if channel is None else "other"
                )
                for channel in path
            ),
            converted,
        )
        for path, converted in _build_journeys(folder)
    )

    def conversion_rate(coalition: tuple) -> float:
        covered = [
            (count, count * converted)
            for (channels, converted), count in journeys.items()
            if channels <= set(coalition)
        ]
        return (
            sum(conversions for _, conversions in covered)
            / sum(count for count, _ in covered)
            if covered
            else 0.0
        )

    return [
        (
            group,
            sum(
                count for (channels, _), count in journeys.items() if group in channels
            ),
            sum(
                count
                for (channels, converted), count in journeys.items()
                if group in channels and converted
            ),
            mean(
                conversion_rate(ordering[: ordering.index(group) + 1])
                - conversion_rate(ordering[: ordering.index(group)])
                for ordering in permutations(groups)
            ),
        )
        for group in groups
    ]


def _read_sorted_sessions(folder: Path) -> list[dict]:
    sessions = run_sql_definition("current_sessions", folder)
    return sorted(
        sessions,
        key=lambda row: (str(row["session_start_at"] or ""), row["web_session_id"]),
    )


def _build_journeys(folder: Path) -> list[tuple[list, bool]]:
    converted_journeys = []
    open_paths = defaultdict(list)
    for row in _read_sorted_sessions(folder):
        if row["visitor_id"] is not None and row["session_start_at"]:
            open_paths[row["visitor_id"]].append(row["channel"])
            if row["has_conversion"]:
                converted_journeys.append((open_paths.pop(row["visitor_id"]), True))
    return converted_journeys + [(path, False) for path in open_paths.values()]


BRUTE_FORCE = {
    implementation.__name__: implementation
    for implementation in (
        landing_url_capture,
        log_session_recovery,
        load_build_report,
        ledger_firm_repair,
        multi_hop_attribution,
        markov_channel_credit,
        shapley_channel_credit,
    )
}
