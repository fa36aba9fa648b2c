"""Matrix factorisation of ratings by alternating least squares (ALS).

The `pyspark.ml` implementation only supports 32-bit ids, needs a separate row for each duplicate
pair, and assigns all ratings of a user or movie to one task. A hot key, such as a shared account or
a popular movie, makes that task a straggler that dominates the job. This implementation
pre-aggregates duplicate pairs and splits hot keys across tasks.
"""

from tablefit.operators.factorization.equations import FactorSettings
from tablefit.operators.factorization.model import FACTOR_SCHEMA, FactorModel
from tablefit.operators.factorization.training import (
    fit_factor_models,
    fit_factors,
    fold_in,
)

__all__ = [
    "FACTOR_SCHEMA",
    "FactorModel",
    "FactorSettings",
    "fit_factor_models",
    "fit_factors",
    "fold_in",
]
