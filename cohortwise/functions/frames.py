"""Column validation and other DataFrame utilities."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from cohortwise.schemas import CUSTOMER_ID


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from the DataFrame."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required column(s): {', '.join(missing)}")


def resolve_feature_columns(
    df: DataFrame, features: Sequence[str] | None = None, exclude: Iterable[str] = ()
) -> tuple[str, ...]:
    """Return the feature column names, defaulting to all columns except the customer ID and those in ``exclude``.

    Raises a ``ValueError`` naming the column if a feature is missing or not numeric.
    """
    if features is None:
        excluded = {CUSTOMER_ID, *exclude}
        features = [name for name in df.columns if name not in excluded]
    if not features:
        raise ValueError("The table has no feature columns.")
    require_columns(df, features)
    for name in features:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, NumericType):
            raise ValueError(
                f"Feature column {name} is {data_type.simpleString()}, not numeric."
            )
    return tuple(features)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, with an explicit count to prevent AQE coalescing."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *keys)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. of centroids) via Arrow, so Spark can read it without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
