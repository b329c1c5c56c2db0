"""Two-dimensional PCA projection of standardised customer features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.columns import array, double, named_exprs, total
from cohortwise.functions.frames import create_small_df
from cohortwise.operators.passes import Blocks
from cohortwise.operators.scaling import Scaler
from cohortwise.schemas import CUSTOMER_ID

N_COMPONENTS = 2

# Loadings that differ by less than this are tied when a component's sign is chosen.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Projection:
    """The loadings of the leading principal components, one per row, and their explained variance ratios.

    If the total variance is zero, there are no components and every customer is projected to the origin.
    """

    scaler: Scaler
    loadings: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(cls, customers: DataFrame, scaler: Scaler) -> "Projection":
        """Fit PCA from a Gram matrix computed in one pass. Each component's largest loading is made positive."""
        n_features = len(scaler.features)
        gram = np.zeros(n_features * n_features)
        if scaler.n_customers > 1:
            [gram] = Blocks.pack(customers, array(scaler.z_scores())).add_up(
                [(0, _gram_matrix)]
            )
        if not gram.any():
            return cls(scaler, np.empty((0, n_features)), np.empty(0))
        eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(n_features, n_features))
        eigenvalues = eigenvalues[::-1].clip(min=0)
        loadings = eigenvectors.T[::-1][:N_COMPONENTS]
        max_indices = (
            np.abs(loadings)
            >= np.abs(loadings).max(axis=1, keepdims=True) - _TIE_TOLERANCE
        ).argmax(axis=1)
        signs = np.sign(np.take_along_axis(loadings, max_indices[:, None], axis=1))
        return cls(
            scaler, loadings * signs, eigenvalues[:N_COMPONENTS] / eigenvalues.sum()
        )

    def components(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with its ``loading`` and the component's ``variance_share``."""
        rows = [
            (component, feature, loading, ratio)
            for component, (loadings, ratio) in enumerate(
                zip(self.loadings.tolist(), self.variance_shares.tolist()), 1
            )
            for feature, loading in zip(self.scaler.features, loadings)
        ]
        return create_small_df(
            spark,
            rows,
            "component INT, feature STRING, loading DOUBLE, variance_share DOUBLE",
        )

    def coordinates(self, customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Project the customers, returning the customer id, the ``keep`` columns, ``pc1`` and ``pc2``."""
        pc_exprs = {f"pc{component}": "0D" for component in range(1, N_COMPONENTS + 1)}
        for name, loadings in zip(pc_exprs, self.loadings):
            pc_exprs[name] = total(
                f"{z} * {double(loading)}"
                for z, loading in zip(self.scaler.z_scores(), loadings)
            )
        return customers.select(CUSTOMER_ID, *keep, *named_exprs(**pc_exprs))


def density_grid(
    coordinates: DataFrame, group: str, cell_size: float = 0.25
) -> DataFrame:
    """Count customers per group and square grid cell, so that the projection can be plotted at any data volume."""
    cells = named_exprs(
        cell_x=f"floor(pc1 / {double(cell_size)})",
        cell_y=f"floor(pc2 / {double(cell_size)})",
    )
    return (
        coordinates.groupBy(*cells, group)
        .agg(*named_exprs(n_customers="count(*)"))
        .selectExpr(
            "*",
            "n_customers / sum(n_customers) OVER (PARTITION BY cell_x, cell_y) AS share_of_cell",
        )
    )


def _gram_matrix(block: np.ndarray) -> np.ndarray:
    return (block @ block.T).ravel()
