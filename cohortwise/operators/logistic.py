"""Fit one logistic regression per group, for any number of groups of any size.

Groups with a small row count are shuffled once, and each is fitted in a single task. Larger groups stay
distributed and are fitted together, with one pass per Newton step. Both paths run the same algorithm
on all of a group's rows.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.functions.columns import (
    array,
    is_finite,
    named_exprs,
    quoted,
    string,
    string_literals,
)
from cohortwise.functions.frames import (
    resolve_feature_columns,
    require_columns,
    create_small_df,
)
from cohortwise.functions.vectors import to_matrix
from cohortwise.operators.joins import join_lookup
from cohortwise.operators.newton import NO_FOLD, ModelVariant, logistic_regression
from cohortwise.operators.passes import Blocks, run_on_block
from cohortwise.storage import materialize

# Minimum number of labelled customers required to fit a model for a group.
MIN_LABELLED = 100

MAX_VALUES_PER_TASK = 500_000
MAX_FITS_PER_PASS = 2_048

_MODEL_SCHEMA = (
    "held_out INT, c DOUBLE, n_labelled BIGINT, n_responders BIGINT, "
    "means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, coefficients ARRAY<DOUBLE>, intercept DOUBLE"
)


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration: one model per ``groups`` key, predicting a binary ``target`` from ``features``."""

    groups: tuple[str, ...]
    features: tuple[str, ...]
    target: str = "responded"
    min_labelled: int = MIN_LABELLED

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        group: str,
        target: str = "responded",
        features: Sequence[str] | None = None,
        min_labelled: int = MIN_LABELLED,
    ) -> "ModelSpec":
        """Build a spec. ``features`` defaults to all columns except the id, the group and the target."""
        require_columns(customers, [group, target])
        return cls(
            (group,),
            resolve_feature_columns(customers, features, exclude=[group, target]),
            target,
            min_labelled,
        )

    @property
    def label(self) -> str:
        """SQL expression for the target as 0, 1 or null. Any other value fails the job."""
        target = f"double({quoted(self.target)})"
        message = string(f"{self.target} must be 0, 1 or null")
        return f"if({target} NOT IN (0, 1), raise_error({message}), int({target}))"

    def labelled(self, customers: DataFrame) -> DataFrame:
        """Filter to customers whose group keys and label are not null."""
        return customers.where(
            " AND ".join(
                f"{quoted(name)} IS NOT NULL" for name in [*self.groups, self.target]
            )
        )


def fit_models(
    customers: DataFrame,
    spec: ModelSpec,
    variants: Sequence[ModelVariant] = (ModelVariant(),),
) -> DataFrame:
    """Fit one model per variant for each group with enough labelled customers and both classes.

    Variants that hold out a fold require a ``fold`` column. ``customers`` is scanned more than once.
    """
    fold = "fold" if any(variant.held_out != NO_FOLD for variant in variants) else "0"
    values = array(
        [
            f"double({spec.label})",
            f"double({fold})",
            *map(_require_finite, spec.features),
        ]
    )
    rows = spec.labelled(customers).selectExpr(*spec.groups, f"{values} AS values")
    schema = StructType.fromDDL(
        f"{rows.drop('values').schema.toDDL()}, {_MODEL_SCHEMA}"
    )
    group_sizes = rows.groupBy(*spec.groups).count()
    max_rows_per_task = max(
        MAX_VALUES_PER_TASK // len(spec.features), spec.min_labelled
    )
    large_groups = group_sizes.where(f"count > {max_rows_per_task}").drop("count")
    large_group_models = []
    if not large_groups.isEmpty():
        large_groups = materialize(large_groups)
        key_batches = itertools.batched(
            large_groups.toLocalIterator(), max(MAX_FITS_PER_PASS // len(variants), 1)
        )
        large_group_models = [
            _fit_across_tasks(rows, keys, spec, variants, schema)
            for keys in key_batches
        ]
        rows = join_lookup(rows, large_groups, spec.groups, "left_anti")
    models = reduce(
        DataFrame.unionByName,
        large_group_models,
        _fit_within_tasks(rows, spec, variants, schema),
    )
    return materialize(
        models.select(
            "*", *named_exprs(features=f"array({string_literals(spec.features)})")
        )
    )


def _require_finite(feature: str) -> str:
    message = string(f"Feature {feature} has missing values")
    return f"if({is_finite(quoted(feature))}, double({quoted(feature)}), raise_error({message}))"


def _fit_within_tasks(
    rows: DataFrame,
    spec: ModelSpec,
    variants: Sequence[ModelVariant],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        models = []
        if len(group) >= spec.min_labelled:
            block = np.ascontiguousarray(to_matrix(group["values"]).T)
            models = [
                run_on_block(logistic_regression(variant), block)
                for variant in variants
            ]
        [key] = group.select(spec.groups)[:1].to_pylist()
        return pa.Table.from_pylist(
            [key | model for model in models if model], arrow_schema
        )

    return rows.groupBy(*spec.groups).applyInArrow(fit_group, schema)


def _fit_across_tasks(
    rows: DataFrame,
    keys: Sequence[Row],
    spec: ModelSpec,
    variants: Sequence[ModelVariant],
    schema: StructType,
) -> DataFrame:
    spark = rows.sparkSession
    indexed_keys = [(*key, group_id) for group_id, key in enumerate(keys)]
    group_lookup = create_small_df(
        spark, indexed_keys, f"{rows.drop('values').schema.toDDL()}, number INT"
    )
    group_rows = rows.join(
        broadcast(group_lookup), list(spec.groups)
    ).sortWithinPartitions("number")
    runs = list(itertools.product(range(len(keys)), variants))
    with Blocks.pack(group_rows, "values", group="number").cached() as blocks:
        models = blocks.run(
            [logistic_regression(variant) for _, variant in runs],
            [group_id for group_id, _ in runs],
        )
    model_rows = [
        (*keys[group_id], *model.values())
        for (group_id, _), model in zip(runs, models)
        if model
    ]
    return materialize(create_small_df(spark, model_rows, schema))
