"""L2-regularised logistic regression, fitted to its exact optimum using Spark aggregations.

The objective is the summed log loss plus ``penalty`` times half the squared weights, on unscaled
inputs and with an unpenalised intercept. With few features the Hessian fits in one row of sums, so
Newton's method needs about seven scans where a gradient method needs dozens. All folds and
penalties share the same scans.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log2

from carryrisk.functions.literals import create_literal_df
from carryrisk.models.newton import NewtonSolver, log_loss, loss_sums
from carryrisk.models.scoring import MODEL_TABLE, filter_trainable_rows
from carryrisk.sources.outputs import Outputs

PENALTY = 1
INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticModel:
    """Models the log-odds of default as ``intercept`` plus a weighted sum of unscaled inputs."""

    intercept: float
    weights: Mapping[str, float]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of default as a native expression; null if any input is null."""
        log_odds = sum(col(term) * weight for term, weight in self.weights.items())
        return df.withColumn(output_col, 1 / (1 + exp(-(log_odds + self.intercept))))

    def terms(self) -> dict[str, float]:
        """Return the intercept and weights, keyed by term name."""
        return {INTERCEPT: self.intercept, **self.weights}

    def save(self, store: Outputs) -> None:
        """Write the coefficients to the ``model`` table."""
        records = [
            {"term": term, "weight": weight} for term, weight in self.terms().items()
        ]
        schema = "term string, weight double"
        store.write(MODEL_TABLE, create_literal_df(store.spark, records, schema))

    @classmethod
    def load(cls, store: Outputs) -> LogisticModel:
        """Load a model written by :meth:`save`."""
        weights = dict(store.read(MODEL_TABLE).collect())
        return cls(weights.pop(INTERCEPT), weights)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each Arrow batch into a single binary ``block`` value."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of :func:`_serialize_batches` into the original Arrow batches."""
    for batch in packed:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def _aggregate_blocks(
    blocks_df: DataFrame,
    scales: Mapping[str, float],
    agg_func: Callable[..., np.ndarray | float],
    trials: Sequence[tuple[np.ndarray, Sequence[int]]],
) -> np.ndarray:
    """Sum ``agg_func`` over the rows of each (weights, folds) trial in a single pass.

    Each feature is divided by its scale. Every task processes its Arrow batches with matrix
    operations and emits one vector of partial sums.
    """

    def aggregate_partition(
        packed: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(())
        for batch in _deserialize_batches(packed):
            features = np.array(
                [batch[name].to_numpy() / scale for name, scale in scales.items()]
            )
            labels, folds = batch["is_default"].to_numpy(), batch["fold"].to_numpy()
            masks = [np.isin(folds, trial_folds) for _, trial_folds in trials]
            sums = sums + [
                agg_func(weights, features, mask, mask * labels)
                for (weights, _), mask in zip(trials, masks)
            ]
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    partial_sums_df = blocks_df.mapInArrow(
        aggregate_partition, "place bigint, value double"
    )
    totals_df = partial_sums_df.groupBy("place").sum("value")
    return np.reshape(
        [value for _, value in sorted(totals_df.collect())], (len(trials), -1)
    )


class TrainingSet:
    """Context manager that caches the trainable rows with their fold assignments.

    Rows are cached as serialized Arrow batches. Otherwise Spark would convert them to Arrow row by
    row on every scan, which costs several times as much as the aggregation itself.

    The solver works on scaled features. Each scale is the power of two nearest to the feature's
    geometric mean, which is robust to a few outliers.
    """

    def __init__(self, rows: DataFrame, inputs: Sequence[str], fold: Column):
        self.inputs = list(inputs)
        self._rows = filter_trainable_rows(rows, inputs).select(
            *inputs, "is_default", fold.alias("fold")
        )
        self._blocks = self._rows.mapInArrow(_serialize_batches, "block binary")
        self._outcomes = Counter()
        self._units = np.ones(len(inputs))

    def __enter__(self) -> TrainingSet:
        log_sums = [
            F.sum(log2(F.abs(col(name).cast("double")) + 1)) for name in self.inputs
        ]
        rows = self._blocks.persist().mapInArrow(
            _deserialize_batches, self._rows.schema
        )
        stats = (
            rows.groupBy("fold", "is_default").agg(F.count("*"), *log_sums).collect()
        )
        self._outcomes.update(
            {(fold, label): count for fold, label, count, *_ in stats}
        )
        if stats:
            exponents = (
                np.sum([row[3:] for row in stats], axis=0) / self._outcomes.total()
            )
            self._units = 2 ** exponents.round().clip(max=np.finfo(float).maxexp - 1)
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def _sums(self, agg_func: Callable, trials: Sequence[tuple]) -> np.ndarray:
        return _aggregate_blocks(
            self._blocks, dict(zip(self.inputs, self._units)), agg_func, trials
        )

    def count(self, folds: Sequence[int], labels: Sequence[int] = (0, 1)) -> int:
        """Count the rows matching the given folds and labels."""
        return sum(self._outcomes[key] for key in itertools.product(folds, labels))

    def fit(
        self, configs: Sequence[tuple[float, Sequence[int]]]
    ) -> list[LogisticModel | None]:
        """Fit one model per (penalty, folds) pair; None where the folds lack a class."""
        solvers = {}
        for idx, (penalty, folds) in enumerate(configs):
            loans = self.count(folds)
            defaults = self.count(folds, labels=[1])
            if 0 < defaults < loans:
                solvers[idx] = NewtonSolver(
                    penalty / self._units / self._units, defaults, loans
                )
        while pending := [idx for idx, solver in solvers.items() if not solver.done]:
            trials = [(solvers[idx].weights, configs[idx][1]) for idx in pending]
            for idx, sums in zip(pending, self._sums(loss_sums, trials)):
                solvers[idx].advance(sums)
        models = [None] * len(configs)
        for idx, solver in solvers.items():
            intercept, *weights = (solver.weights / [1, *self._units]).tolist()
            models[idx] = LogisticModel(intercept, dict(zip(self.inputs, weights)))
        return models

    def log_losses(
        self, pairs: Sequence[tuple[LogisticModel | None, int]]
    ) -> list[float | None]:
        """Return the mean log loss per (model, fold); None for a missing model or empty fold."""
        trials = {
            idx: (np.multiply([*model.terms().values()], [1, *self._units]), [fold])
            for idx, (model, fold) in enumerate(pairs)
            if model and self.count([fold])
        }
        losses = [None] * len(pairs)
        if trials:
            sums = self._sums(log_loss, list(trials.values()))
            for (idx, (_, folds)), loss in zip(trials.items(), sums[:, 0].tolist()):
                losses[idx] = loss / self.count(folds)
        return losses


def fit_logistic(
    train: DataFrame, inputs: Sequence[str], penalty: float = PENALTY
) -> LogisticModel | None:
    """Fit a logistic model for ``is_default``; return None if the trainable rows lack a class."""
    with TrainingSet(train, inputs, fold=lit(0)) as training_set:
        return training_set.fit([(penalty, [0])])[0]
