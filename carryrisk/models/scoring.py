"""Feature preparation and the scoring interface shared by all default-risk models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from carryrisk.functions.credit import UNRATED, assign_rating, is_labelled
from carryrisk.functions.numbers import is_complete
from carryrisk.operators.features import add_income_ratios
from carryrisk.sources.outputs import Outputs

# Null for unrated loans, since models would treat the numeric UNRATED value as the best rating.
RATING_INPUT = "known_rating"
MODEL_TABLE = "model"


class Model(Protocol):
    """A fitted probability-of-default model."""

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of default as ``output_col``; null if any input is null."""

    def save(self, store: Outputs) -> None:
        """Save the model to a job's output store."""


def add_model_inputs(loans: DataFrame) -> DataFrame:
    """Add all model input columns. Missing or non-finite values are null."""
    rated_df = add_income_ratios(loans).withColumn("rating", assign_rating())
    return rated_df.withColumn(
        RATING_INPUT, when(col("rating") != UNRATED, col("rating"))
    )


def filter_trainable_rows(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Return the rows that have a label and no missing inputs."""
    return df.filter(is_labelled() & is_complete(inputs))


def score_pd(
    model: Model | None, df: DataFrame, output_col: str = "raw_pd"
) -> DataFrame:
    """Score batch or streaming :func:`add_model_inputs` output; null if ``model`` is None."""
    return (
        model.score(df, output_col)
        if model
        else df.withColumn(output_col, lit(None).cast("double"))
    )
