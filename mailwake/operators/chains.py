"""Block-iterative solver for an absorbing Markov chain with a sparse transition matrix.

Every state is an origin that starts with one unit of probability mass. In each pass, a task propagates the mass from
one block of origins through one block of states until it is absorbed or exits the block. Spark then shuffles the
outgoing mass to its target block. A task needs only its own block's transitions, and no rows are collected to the
driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, isnull, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from mailwake.scratch import materialize, materialize_measured
from mailwake.session import ship_library

BLOCK_STATES = 256
MAX_PASSES = 500

# Convergence threshold: iteration stops once no (origin, state) pair has more residual probability mass than this.
TOLERANCE = 1e-13

_TOTAL_COLUMNS = ("from_start", "from_itself", "total_reward")
_PASS_SCHEMA = pa.schema(
    {
        "origin": pa.int64(),
        "state": pa.int64(),
        **dict.fromkeys(("waiting", *_TOTAL_COLUMNS), pa.float64()),
    }
)


class ConvergenceError(ArithmeticError):
    """Raised when the solver does not converge within the maximum number of passes."""


def expected_visits(
    transitions: DataFrame,
    num_states: int,
    block_size: int = BLOCK_STATES,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Compute the expected visits ``from_start`` (state 0) and ``from_itself``, and ``total_reward``, per ``state``.

    States are numbered from 0. ``transitions`` has a ``source``, a ``target`` (null for absorption), the transition
    probability ``chance``, and the ``reward`` that the transition contributes to each visit of its source.
    """

    def block_id(column: str) -> Column:
        return floor(col(column) / block_size)

    origin_blocks = explode(
        sequence(lit(0).cast("long"), lit((num_states - 1) // block_size))
    )
    transition_blocks = materialize(transitions).withColumns(
        {"block": block_id("source"), "origins": origin_blocks}
    )
    solver_state = transitions.sparkSession.range(num_states).selectExpr(
        "id AS origin",
        "id AS state",
        "1d AS waiting",
        *(f"0d AS {name}" for name in _TOTAL_COLUMNS),
    )
    ship_library(transitions.sparkSession)
    for _ in range(max_passes):
        residuals = solver_state.where("waiting > 0").withColumns(
            {"block": block_id("state"), "origins": block_id("origin")}
        )
        cogrouped = residuals.groupBy("block", "origins").cogroup(
            transition_blocks.groupBy("block", "origins")
        )
        propagated = cogrouped.applyInArrow(
            lambda left, right: _propagate_block(block_size, left, right),
            from_arrow_schema(_PASS_SCHEMA),
        )
        sums = (F.sum(name).alias(name) for name in ("waiting", *_TOTAL_COLUMNS))
        solver_state = (
            propagated.union(solver_state.where(isnull("origin")))
            .groupBy("origin", "state")
            .agg(*sums)
        )
        solver_state, metrics = materialize_measured(
            solver_state, most=F.max("waiting")
        )
        if (metrics["most"] or 0) <= TOLERANCE:
            return (
                solver_state.where(isnull("origin"))
                .select("state", *_TOTAL_COLUMNS)
                .fillna(0.0)
            )
    raise ConvergenceError(
        f"{metrics['most']:.3g} of a path's chance is still under way after {max_passes} passes"
    )


def _propagate_block(
    block_size: int, residuals: pa.Table, transitions: pa.Table
) -> pa.Table:
    """Solve one block and return its outgoing mass per origin, plus its contributions to the totals (null origin)."""
    if not len(residuals):
        return _PASS_SCHEMA.empty_table()
    origins = residuals["origin"].to_numpy()
    states = residuals["state"].to_numpy()
    origin_offset = origins[0] // block_size * block_size
    state_offset = states[0] // block_size * block_size
    sources = transitions["source"].to_numpy() - state_offset
    targets = transitions["target"].fill_null(-1).to_numpy()
    probabilities = transitions["chance"].to_numpy()
    is_internal = targets // block_size == state_offset // block_size
    inflow, transition_matrix = np.zeros((2, block_size, block_size))
    inflow[states - state_offset, origins - origin_offset] = residuals[
        "waiting"
    ].to_numpy()
    transition_matrix[targets[is_internal] - state_offset, sources[is_internal]] = (
        probabilities[is_internal]
    )
    visits = np.linalg.solve(np.identity(block_size) - transition_matrix, inflow)

    rewards = np.bincount(sources, transitions["reward"].to_numpy(), block_size)
    outputs = [
        {
            "state": origin_offset + np.arange(block_size),
            "total_reward": rewards @ visits,
        }
    ]
    if origin_offset == state_offset:
        outputs.append(
            {
                "state": state_offset + np.arange(block_size),
                "from_itself": visits.diagonal(),
            }
        )
    if origin_offset == 0:
        outputs.append(
            {"state": state_offset + np.arange(block_size), "from_start": visits[:, 0]}
        )
    is_outgoing = ~is_internal & (targets >= 0)
    exit_states, exit_indices = np.unique(targets[is_outgoing], return_inverse=True)
    exit_probabilities = np.zeros((len(exit_states), block_size))
    exit_probabilities[exit_indices, sources[is_outgoing]] = probabilities[is_outgoing]
    outflow = exit_probabilities @ visits
    target_indices, origin_indices = np.nonzero(outflow)
    outputs.append(
        {
            "origin": origin_offset + origin_indices,
            "state": exit_states[target_indices],
            "waiting": outflow[target_indices, origin_indices],
        }
    )
    return pa.concat_tables(
        [_PASS_SCHEMA.empty_table(), *map(pa.table, outputs)], promote_options="default"
    )
