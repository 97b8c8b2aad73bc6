"""Cluster centres and nearest-centre assignment."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.sql import quoted
from cohortmill.operators.clustering.arithmetic import (
    find_nearest_centres,
    squared_norms,
)
from cohortmill.operators.columns import require_columns, select_features
from cohortmill.runtime import MAX_MODEL_ROWS, collect_small


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster centres sorted by ascending id, so that distance ties resolve to the lower id."""

    features: tuple[str, ...]
    ids: np.ndarray
    points: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def id_type(self) -> str:
        return "int" if self.ids.dtype == np.int32 else "bigint"

    @classmethod
    def of(
        cls,
        features: Sequence[str],
        ids: Sequence[int],
        points: Sequence,
        id_type: str = "int",
    ) -> "Centres":
        points = np.array(points, float).reshape(len(ids), len(features))
        if not np.isfinite(points).all() or len(set(ids) - {None}) < len(ids):
            raise ValueError(
                "Centres need distinct ids and a finite value in every feature."
            )
        ids = np.array(ids, np.int32 if id_type == "int" else np.int64)
        return cls(tuple(features), np.sort(ids), points[np.argsort(ids)])

    @classmethod
    def numbered(cls, features: Sequence[str], points: Sequence) -> "Centres":
        return cls.of(features, range(len(points)), points)

    @classmethod
    def from_table(cls, df: DataFrame, features: Sequence[str]) -> "Centres":
        """Read centres from a DataFrame with `centre_id` and one column per feature."""
        rows = collect_small(
            select_features(df, ["centre_id", *features]), MAX_MODEL_ROWS, "centres"
        )
        return cls.of(
            features,
            [row[0] for row in rows],
            [row[1:] for row in rows],
            dict(df.dtypes)["centre_id"],
        )

    def to_table(self, spark: SparkSession, **metrics: np.ndarray) -> DataFrame:
        """Return a DataFrame with `centre_id`, the features, and any additional per-centre metrics."""
        columns = {
            "centre_id": self.ids,
            **dict(zip(self.features, self.points.T)),
            **metrics,
        }
        return spark.createDataFrame(pa.table(columns))

    def moved_to(self, points: np.ndarray) -> "Centres":
        return replace(self, points=points)

    def only(self, mask: np.ndarray) -> "Centres":
        return replace(self, ids=self.ids[mask], points=self.points[mask])


def kmeans_assign(df: DataFrame, centres: Centres, details: bool = False) -> DataFrame:
    """Add `centre_id`, the nearest centre by Euclidean distance, breaking ties by lowest id.

    With `details`, also add the `distance` to that centre and the second-nearest centre,
    `runner_up_id`. Rows with a missing feature get nulls. Supports streaming DataFrames.

    A SQL expression with a hundred distances exceeds the JVM's method size limit
    for compilation. A matrix product over Arrow batches is many times faster.
    """
    require_columns(df, centres.features)
    ids = centres.ids
    centre_points = centres.points
    id_type = centres.id_type
    fields = {"centre_id": id_type} | (
        {"distance": "double", "runner_up_id": id_type} if details else {}
    )

    @F.arrow_udf(
        f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in fields.items())}>"
    )
    def nearest_centre(*features: pa.Array) -> pa.Array:
        points = np.column_stack(
            [feature.to_numpy(zero_copy_only=False) for feature in features]
        )
        is_assignable = np.isfinite(points).all(axis=1) & (len(ids) > 0)
        labels, offsets = find_nearest_centres(points[is_assignable], centre_points)
        arrays = [_scatter_with_nulls(ids[labels], is_assignable)]
        if details:
            has_runner_up = is_assignable & (len(ids) > 1)
            runner_up_labels, _ = find_nearest_centres(
                points[has_runner_up], centre_points, skip=labels
            )
            arrays += [
                _scatter_with_nulls(np.sqrt(squared_norms(offsets)), is_assignable),
                _scatter_with_nulls(ids[runner_up_labels], has_runner_up),
            ]
        return pa.StructArray.from_arrays(arrays, list(fields))

    nearest_col = nearest_centre(
        *(F.expr(f"double({quoted(name)})") for name in centres.features)
    )
    return (
        df.withColumn("_nearest", nearest_col)
        .withColumns({f: F.col(f"_nearest.{f}") for f in fields})
        .drop("_nearest")
    )


def _scatter_with_nulls(values: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    """Return an array with `values` where `is_valid` is true and nulls elsewhere."""
    result = np.zeros(len(is_valid), values.dtype)
    result[is_valid] = values
    return pa.array(result, mask=~is_valid)
