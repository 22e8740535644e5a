"""Solve absorbing Markov chains estimated from transition counts."""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.executors import map_groups
from clickledger.operators.frames import union_by_name
from clickledger.session import get_shuffle_partitions
from clickledger.sources.scratch import materialize

_STATES_PER_TASK, _VALUES_AT_ONCE = 64, 1 << 22
_DIRECTIONS, _TOLERANCE = 30, 1e-14


def compute_absorption(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each starting `state`'s goal absorption probability (`absorbed`) and `expected_visits` to itself.

    `transitions` counts the `steps` from each `source` to each `target`. `states` counts each state's `visits`
    and its direct transitions to the goal (`wins`); all other visits led to a further step or ended in a loss.
    `absorbed` is exactly zero for a state from which the goal is unreachable.

    Each state requires its own sparse linear solve. States are distributed across tasks, each of which receives
    all distinct transitions and solves its states in batches. No table of all state pairs is materialized.
    """
    num_tasks = max(
        1,
        min(
            get_shuffle_partitions(states.sparkSession),
            ceil(states.count() / _STATES_PER_TASK),
        ),
    )
    replicated_chain = union_by_name(transitions, states).withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
    )
    solve = partial(_solve_partition, tasks=num_tasks)
    schema = "state string, absorbed double, expected_visits double"
    return materialize(
        map_groups(
            replicated_chain.repartition(4 * num_tasks, "task"), "task", solve, schema
        )
    )


def _solve_partition(chain: pa.Table, tasks: int) -> pa.Table:
    """Solve for this task's states, which are assigned round-robin across `tasks` tasks.

    A state's incoming and outgoing transition counts never exceed its visit count. Scaling rows and columns
    by the square root of the visit counts therefore makes the system positive definite, which guarantees
    that a minimal-residual method converges.
    """
    states, transitions = chain.filter(chain["state"].is_valid()).sort_by(
        "state"
    ), chain.filter(chain["state"].is_null())
    transitions = transitions.sort_by(
        [("source", "ascending"), ("target", "ascending")]
    )
    source, target = (
        pc.index_in(transitions[column], states["state"]).to_numpy()
        for column in ("source", "target")
    )
    scale = np.sqrt(states["visits"].to_numpy())
    weights = transitions["steps"].to_numpy() / (scale[source] * scale[target])
    unique_sources, source_offsets = np.unique(source, return_index=True)

    def matvec(vectors: np.ndarray) -> np.ndarray:
        products = vectors.copy()
        products[:, unique_sources] -= np.add.reduceat(
            vectors[:, target] * weights, source_offsets, axis=1
        )
        return products

    state_indices = np.arange(chain["task"][0].as_py(), len(states), tasks)
    batch_size = max(
        1, _VALUES_AT_ONCE // (len(transitions) + 2 * _DIRECTIONS * len(states))
    )
    expected_visits = []
    for batch in np.split(
        state_indices, range(batch_size, len(state_indices), batch_size)
    ):
        one_hot = batch[:, None] == np.arange(len(states))
        expected_visits.append(_solve_gcr(matvec, one_hot.astype(float))[one_hot])
    absorption_probs = (
        _solve_gcr(matvec, states["wins"].to_numpy()[None] / scale)[0].clip(0) / scale
    )
    columns = [
        states["state"].take(state_indices),
        absorption_probs[state_indices],
        np.concatenate(expected_visits),
    ]
    return pa.table(columns, names=["state", "absorbed", "expected_visits"])


def _solve_gcr(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` for each row using the restarted generalised conjugate residual (GCR) method."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", left, right)[:, None]

    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    basis = []
    while (
        unconverged := dot(residual, residual) > _TOLERANCE**2 * dot(rhs, rhs)
    ).any():
        direction = residual * unconverged
        product = matvec(direction)
        for basis_direction, basis_product in basis:
            coefficient = dot(product, basis_product)
            direction = direction - coefficient * basis_direction
            product = product - coefficient * basis_product
        norm = np.where(unconverged, np.sqrt(dot(product, product)), 1)
        direction = direction / norm
        product = product / norm
        step_size = dot(residual, product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        basis = (
            [*basis, (direction, product)]
            if len(basis) + 1 < min(_DIRECTIONS, rhs.shape[1])
            else []
        )
    return solution
