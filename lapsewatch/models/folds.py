"""Batched training of the baseline model for every fold and penalty.

MLlib fits one model at a time and would convert and cache the data again for each. With only
five coefficients, the loss, gradient and Hessian of all models can instead be aggregated in one
pass, and Newton's method needs about seven passes regardless of the number of models.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.features import FEATURE_EXPRESSIONS, feature_columns
from lapsewatch.models.logistic import MAX_ITERATIONS, ChurnModel, TrainingSet
from lapsewatch.schemas import LABEL

log = logging.getLogger(__name__)

_N_COEFFICIENTS = len(FEATURE_EXPRESSIONS) + 1
# Newton's method converges quadratically, so a final step this small leaves an error of about 1e-7.
_STEP_TOLERANCE = 3e-4


@dataclass
class _FitState:
    """Optimiser state for one model. The intercept is the last coefficient."""

    held_out: int
    training: TrainingSet
    penalty: float
    trial: np.ndarray = field(default_factory=lambda: np.zeros(_N_COEFFICIENTS))
    best: np.ndarray = field(default_factory=lambda: np.zeros(_N_COEFFICIENTS))
    best_objective: float = np.inf
    converged: bool = False

    def advance(self, aggregates: np.ndarray) -> None:
        """Take a Newton step from `trial`, or halve the last step if the objective increased."""
        (loss,), gradient, hessian = np.split(aggregates, [1, 1 + _N_COEFFICIENTS])
        ridge = np.diag([self.penalty] * len(FEATURE_EXPRESSIONS) + [0.0])
        objective = loss + self.trial @ ridge @ self.trial / 2
        if objective > self.best_objective * (1 + 1e-10):
            self.trial = (self.trial + self.best) / 2
            return
        step = np.linalg.solve(
            hessian.reshape(ridge.shape) + ridge, gradient + ridge @ self.trial
        )
        self.best, self.best_objective = self.trial, objective
        self.trial = self.trial - step
        self.converged = bool(np.abs(step).max() < _STEP_TOLERANCE)

    def model(self) -> ChurnModel:
        *weights, intercept = (self.trial if self.converged else self.best).tolist()
        scaling = self.training.scaling
        n_train = self.training.n_customers
        return ChurnModel(scaling, tuple(weights), intercept, n_train, self.converged)


def _aggregate_derivatives(
    features: DataFrame, states: Sequence[_FitState]
) -> np.ndarray:
    """Compute each model's loss, gradient and flattened Hessian at `trial` in a single pass."""
    # The closure captures only plain values, so executors do not need this package installed.
    model_params = [
        (
            state.held_out,
            state.training.scaling.means,
            state.training.scaling.scales,
            state.trial,
        )
        for state in states
    ]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(model_params), 1 + _N_COEFFICIENTS + _N_COEFFICIENTS**2))
        for batch in batches:
            folds, labels, *columns = (column.to_numpy() for column in batch.columns)
            unscaled = np.array([*columns, np.ones(len(batch))]).T
            for total, (held_out, means, scales, coefficients) in zip(
                totals, model_params
            ):
                design = (unscaled - [*means, 0]) / [*scales, 1]
                train_mask = folds != held_out
                margins = design @ coefficients
                softplus = np.logaddexp(0, margins)
                probabilities = np.exp(margins - softplus)
                loss = train_mask @ (softplus - labels * margins)
                gradient = (train_mask * (probabilities - labels)) @ design
                hessian = (
                    train_mask * probabilities * (1 - probabilities) * design.T
                ) @ design
                total += [loss, *gradient, *hessian.flat]
        yield pa.record_batch({"cell": np.arange(totals.size), "part": totals.ravel()})

    aggregates = (
        features.mapInArrow(aggregate_partition, "cell bigint, part double")
        .groupBy("cell")
        .sum("part")
    )
    return np.array([total for _, total in sorted(aggregates.collect())]).reshape(
        len(states), -1
    )


def fit_fold_models(
    customers: DataFrame, n_folds: int, penalties: Sequence[float]
) -> dict[tuple[float, int], ChurnModel]:
    """Fit one model per penalty and `fold`, learning scaling and weights from the other folds."""
    train_splits = {
        fold: customers.filter(f"fold != {fold}") for fold in range(n_folds)
    }
    tasks = {
        fold: partial(TrainingSet.of, split) for fold, split in train_splits.items()
    }
    states = []
    for fold, training in run_concurrently(customers.sparkSession, tasks).items():
        training.require_unique_minimum(min(penalties))
        states += [_FitState(fold, training, penalty) for penalty in penalties]

    features, active_states = (
        customers.select("fold", LABEL, *feature_columns()),
        states,
    )
    for _ in range(MAX_ITERATIONS):
        for state, aggregates in zip(
            active_states, _aggregate_derivatives(features, active_states)
        ):
            state.advance(aggregates)
        active_states = [state for state in active_states if not state.converged]
        if not active_states:
            break
    else:
        log.warning("%d fold models did not converge", len(active_states))
    return {(state.penalty, state.held_out): state.model() for state in states}
