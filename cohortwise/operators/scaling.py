"""Z-score standardization, which puts features with different units on a common scale."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.columns import array, double, quoted
from cohortwise.functions.frames import resolve_feature_columns, create_small_df
from cohortwise.schemas import CUSTOMER_ID

SCALER_SCHEMA = (
    "position INT, feature STRING, mean DOUBLE, scale DOUBLE, n_customers BIGINT"
)


def safe_scales(means: np.ndarray, stddevs: np.ndarray) -> np.ndarray:
    """Return the standard deviations, substituting 1 for features that are constant up to floating-point error."""
    return np.where(stddevs > 4 * np.finfo(float).eps * np.abs(means), stddevs, 1.0)


@dataclass(frozen=True)
class Scaler:
    """Each feature's mean and population standard deviation over ``n_customers`` customers."""

    features: tuple[str, ...]
    means: np.ndarray
    scales: np.ndarray
    n_customers: int

    @classmethod
    def fit(
        cls, customers: DataFrame, features: Sequence[str] | None = None
    ) -> "Scaler":
        """Compute feature statistics in one pass. Raises ``ValueError`` listing any features with missing values."""
        features = resolve_feature_columns(customers, features)
        values = [
            f"coalesce(double({quoted(name)}), double('nan'))" for name in features
        ]
        stat_exprs = [
            f"array(avg({value}), stddev_pop({value}), first({value}))"
            for value in values
        ]
        n_customers, *feature_stats = customers.selectExpr(
            "count(*)", *stat_exprs
        ).first()
        if not n_customers:
            return cls(features, np.zeros(len(features)), np.ones(len(features)), 0)
        means, stddevs, first_values = np.array(feature_stats).T
        invalid_features = [
            name for name, mean in zip(features, means) if not np.isfinite(mean)
        ]
        if invalid_features:
            raise ValueError(
                f"Features have missing values: {', '.join(invalid_features)}"
            )
        means = np.where(stddevs == 0, first_values, means)
        return cls(features, means, safe_scales(means, stddevs), n_customers)

    @property
    def shape(self) -> tuple[int, int]:
        """The number of customers and the number of features."""
        return self.n_customers, len(self.features)

    def z_scores(self) -> list[str]:
        """Return a SQL expression for each feature's z-score."""
        return [
            f"((double({quoted(name)}) - {double(mean)}) / {double(scale)})"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, customers: DataFrame) -> DataFrame:
        """Return the customer ID and one standardized ``z_`` column per feature."""
        columns = [
            f"{sql} AS {quoted('z_' + name)}"
            for name, sql in zip(self.features, self.z_scores())
        ]
        return customers.selectExpr(CUSTOMER_ID, *columns)

    def points(self, customers: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the customer ID, ``extra_exprs``, and the z-scores as an array column named ``point``."""
        return customers.selectExpr(
            CUSTOMER_ID, *extra_exprs, f"{array(self.z_scores())} AS point"
        )

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Convert rows of feature values to z-scores."""
        return (values - self.means) / self.scales

    def unscale(self, points: np.ndarray) -> np.ndarray:
        """Convert rows of z-scores back to the original feature units."""
        return points * self.scales + self.means

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler as one row per feature with its mean and scale."""
        rows = zip(self.features, self.means.tolist(), self.scales.tolist())
        return create_small_df(
            spark,
            [(index, *row, self.n_customers) for index, row in enumerate(rows)],
            SCALER_SCHEMA,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        """Restore a scaler from the output of ``to_table``."""
        _, features, means, scales, counts = zip(*sorted(table.collect()))
        return cls(features, np.array(means), np.array(scales), counts[0])
