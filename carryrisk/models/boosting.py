"""Gradient-boosted tree model trained with MLlib."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, when

from carryrisk.functions.credit import SEED
from carryrisk.functions.literals import create_literal_df
from carryrisk.functions.numbers import is_complete
from carryrisk.models.scoring import MODEL_TABLE, filter_trainable_rows
from carryrisk.sizing import cache_bytes
from carryrisk.sources.outputs import Outputs
from carryrisk.workspace import materialize

NUM_TREES = 100
_GBT_PARAMS = {
    "labelCol": "is_default",
    "featuresCol": "_features",
    "maxDepth": 6,
    "stepSize": 0.3,
    "maxBins": 256,
    "checkpointInterval": 10,
    "seed": SEED,
}
# Each level of each tree requires a full scan, so partitions should be moderately sized.
_FEWEST_ROWS_PER_TASK = 10_000
_MOST_ROWS_PER_TASK = 2_000_000
# MLlib caches each row's bins, its residual and its last three predictions as Java objects.
_CACHED_BYTES_PER_ROW = 220
_CACHED_BYTES_PER_INPUT = 4


def _assemble_features(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    feature_cols = [
        coalesce(col(name).cast("double"), lit(math.nan)) for name in inputs
    ]
    return df.withColumn("_features", array_to_vector(array(*feature_cols)))


@dataclass(frozen=True)
class BoostedModel:
    """A fitted GBT ensemble and its ordered input column names."""

    inputs: tuple[str, ...]
    ensemble: GBTClassificationModel

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of default as ``output_col``; null if any input is null."""
        params = {self.ensemble.rawPredictionCol: "", self.ensemble.predictionCol: ""}
        scored_df = self.ensemble.transform(_assemble_features(df, self.inputs), params)
        default_prob = when(
            is_complete(self.inputs), vector_to_array(col("probability"))[1]
        )
        return scored_df.select(*df.columns, default_prob.alias(output_col))

    def log_loss_by_trees(self, df: DataFrame) -> list[float]:
        """Return the mean natural log loss on trainable rows after each tree, in one scan."""
        features_df = _assemble_features(
            filter_trainable_rows(df, self.inputs), self.inputs
        )
        # MLlib's loss is the deviance, which is twice the log loss.
        return [
            deviance / 2
            for deviance in self.ensemble.evaluateEachIteration(features_df)
        ]

    def gain_shares(self) -> dict[str, float]:
        """Return each feature's importance as its share of the total split gain in training."""
        return dict(
            zip(self.inputs, self.ensemble.featureImportances.toArray().tolist())
        )

    def save(self, store: Outputs) -> None:
        """Write the ensemble to a new folder, and publish a ``model`` table that points to it."""
        record = {
            "inputs": self.inputs,
            "ensemble": f"ensemble-{uuid.uuid4().hex[:12]}",
        }
        self.ensemble.save(f"{store.folder}/{record['ensemble']}")
        schema = "inputs array<string>, ensemble string"
        store.write(MODEL_TABLE, create_literal_df(store.spark, [record], schema))

    @classmethod
    def load(cls, store: Outputs) -> BoostedModel:
        """Load a model written by :meth:`save`."""
        inputs, ensemble_dir = store.read(MODEL_TABLE).first()
        return cls(
            tuple(inputs), GBTClassificationModel.load(f"{store.folder}/{ensemble_dir}")
        )


def max_concurrent_fits(train: DataFrame, inputs: Sequence[str]) -> int:
    """Estimate how many concurrent fits executor memory can hold, with a minimum of one.

    Exceeding this limit spills cached rows to disk, where they are reread for every tree level.
    """
    bytes_per_row = _CACHED_BYTES_PER_ROW + _CACHED_BYTES_PER_INPUT * len(inputs)
    bytes_per_fit = bytes_per_row * max(filter_trainable_rows(train, inputs).count(), 1)
    return max(cache_bytes(train.sparkSession) // bytes_per_fit, 1)


def fit_boosted_trees(
    train: DataFrame,
    inputs: Sequence[str],
    trees: int = NUM_TREES,
    key: str = "customer_id",
) -> BoostedModel | None:
    """Fit a GBT classifier for ``is_default``, or return None if the trainable rows lack a class.

    MLlib derives bin edges from a seeded sample of each partition. Partitioning therefore depends
    only on the row count and the unique ``key``, making the model independent of input partitioning
    and cluster size. The training data is checkpointed to the shared folder, as are the residuals
    every ten trees, so losing an executor repeats a few passes rather than the whole fit.
    """
    df = filter_trainable_rows(train, inputs).select(key, *inputs, "is_default")
    loans, defaults = df.select(count("*"), count_if(col("is_default") == 1)).first()
    if not 0 < defaults < loans:
        return None
    num_partitions = math.ceil(
        max(math.sqrt(loans / _FEWEST_ROWS_PER_TASK), loans / _MOST_ROWS_PER_TASK)
    )
    features_df = _assemble_features(
        materialize(df.repartition(num_partitions, key).sortWithinPartitions(key)),
        inputs,
    )
    return BoostedModel(
        tuple(inputs), GBTClassifier(maxIter=trees, **_GBT_PARAMS).fit(features_df)
    )
