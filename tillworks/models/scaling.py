"""Feature scaling for customer models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop, when

# Long-tailed features that are log-transformed before modelling.
LOG_SCALED = ("frequency", "monetary")


def scale_feature(feature: str) -> Column:
    """Return the unstandardised feature as a double, applying ``log1p`` if it is long-tailed."""
    return log1p(feature) if feature in LOG_SCALED else F.col(feature).cast("double")


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation of each model input, fitted on the training data."""

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, customers: DataFrame, features: Sequence[str]) -> "Scaling":
        feature_cols = [scale_feature(feature) for feature in features]
        # Floating-point error can give a constant column a non-zero stddev, so compare min and max instead.
        stddev_exprs = [
            when(F.min(col) < F.max(col), stddev_pop(col)).otherwise(0.0)
            for col in feature_cols
        ]
        means, stddevs = customers.agg(
            array(*map(avg, feature_cols)), array(*stddev_exprs)
        ).first()
        return cls(list(features), means, stddevs)

    def standardized(self) -> dict[str, Column]:
        """Return the z-score of each feature, or 0 for features that were constant in the training data."""
        return {
            feature: (scale_feature(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(self.features, self.means, self.deviations)
        }

    def point(self) -> Column:
        """Return the standardised features as a single array column."""
        return array(*self.standardized().values())
