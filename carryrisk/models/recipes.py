"""Features, training functions and test fractions for the four standard default-risk models."""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carryrisk.functions.credit import is_held_out
from carryrisk.models.boosting import NUM_TREES, fit_boosted_trees
from carryrisk.models.logistic import fit_logistic
from carryrisk.models.rating_only import fit_rating_only
from carryrisk.models.scoring import RATING_INPUT, Model, add_model_inputs
from carryrisk.operators.features import RATIOS
from carryrisk.schemas import FEATURES


@dataclass(frozen=True)
class Recipe:
    """Training configuration for a model. The borrower ID is never used as a feature."""

    name: str
    inputs: tuple[str, ...]
    test_share: float
    learn: Callable[[DataFrame], Model | None]

    def prepare(self, loans: DataFrame) -> DataFrame:
        """Add the model inputs and an ``is_test`` flag to every loan."""
        return add_model_inputs(loans).withColumn(
            "is_test", is_held_out(self.test_share)
        )

    def fit(self, prepared_df: DataFrame) -> Model | None:
        """Fit a model on the training split, or return None if the split lacks a class."""
        return self.learn(prepared_df.filter(~col("is_test")))


def logistic_recipe(name: str, inputs: tuple[str, ...], test_share: float) -> Recipe:
    """Build a logistic regression recipe for the given model inputs."""
    return Recipe(
        name, inputs, test_share, functools.partial(fit_logistic, inputs=inputs)
    )


def boosted_recipe(
    inputs: tuple[str, ...] = FEATURES, trees: int = NUM_TREES
) -> Recipe:
    """Build a gradient-boosted tree recipe with a 30% test split."""
    fit_func = functools.partial(fit_boosted_trees, inputs=inputs, trees=trees)
    return Recipe("boosted", inputs, 0.3, fit_func)


_RATED_FEATURES = tuple(
    RATING_INPUT if name == "fico_score" else name for name in FEATURES
)

LOGISTIC = logistic_recipe("logistic", FEATURES + RATIOS, test_share=0.6)
RATING_LOGISTIC = logistic_recipe(
    "rating_logistic", _RATED_FEATURES + RATIOS, test_share=0.7
)
RATING_ONLY = Recipe(
    "rating_only", (RATING_INPUT,), test_share=0.7, learn=fit_rating_only
)
BOOSTED = boosted_recipe()
STANDARD_RECIPES = (LOGISTIC, RATING_LOGISTIC, RATING_ONLY, BOOSTED)
