"""A persistable, end-to-end segmentation model that maps raw feature values to segments."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators.clustering.centres import Centres
from cohortmill.operators.clustering.segments import Segments
from cohortmill.operators.columns import apply_preserving_columns
from cohortmill.operators.impute import Imputer
from cohortmill.operators.missing import drop_null_rows, missing_to_null
from cohortmill.operators.scale import Scaler
from cohortmill.runtime import collect_small, small_table


@dataclass(frozen=True)
class FeatureSpace:
    """The imputer and scaler that convert raw records to a model's standardised features."""

    fills: Imputer
    scaler: Scaler

    @property
    def features(self) -> Sequence[str]:
        return list(self.scaler.means)

    def fill(self, df: DataFrame) -> DataFrame:
        return self.fills.transform(missing_to_null(df, self.features))

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and standardise all records. Missing features with no imputation value stay null."""
        return self.scaler.transform(self.fill(df))

    def complete(self, df: DataFrame) -> DataFrame:
        """Impute missing values, drop records that still have a null feature, and standardise the rest."""
        return self.scaler.transform(drop_null_rows(self.fill(df), self.features))


@dataclass(frozen=True)
class Segmentation:
    """The fitted preprocessing and segments needed to label unseen records."""

    space: FeatureSpace
    segments: Segments

    def score(self, df: DataFrame) -> DataFrame:
        """Standardise the features and add `centre_id` and `segment`. Fails if a feature column is missing."""
        return self.segments.label(self.space.transform(df))

    def label(self, df: DataFrame, output_col: str = "segment") -> DataFrame:
        """Add only the segment column, leaving the features in their original units."""
        scored_df = apply_preserving_columns(df, self.space.features, self.score)
        return scored_df.drop("centre_id").withColumnRenamed("segment", output_col)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single row so that it is written atomically."""
        imputer = self.space.fills
        scaler = self.space.scaler
        centres = self.segments.centres
        features = [
            (
                name,
                imputer.strategies.get(name),
                imputer.values.get(name),
                mean,
                scaler.deviations[name],
            )
            for name, mean in scaler.means.items()
        ]
        centre_rows = list(
            zip(
                centres.ids.tolist(),
                self.segments.of_centre.tolist(),
                centres.points.tolist(),
            )
        )
        schema = (
            "features array<struct<name: string, strategy: string, fill: double, mean: double, deviation: double>>, "
            "clustered array<string>, "
            f"centres array<struct<centre_id: {centres.id_type}, segment: int, point: array<double>>>"
        )
        return small_table(spark, [(features, centres.features, centre_rows)], schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Segmentation":
        [(features, clustering_cols, centre_rows)] = collect_small(df, 1, "model rows")
        imputed_features = [feature for feature in features if feature.strategy]
        imputer = Imputer(
            {f.name: f.strategy for f in imputed_features},
            {f.name: f.fill for f in imputed_features},
        )
        scaler = Scaler(
            {f.name: f.mean for f in features}, {f.name: f.deviation for f in features}
        )
        id_type = (
            df.schema["centres"]
            .dataType.elementType["centre_id"]
            .dataType.simpleString()
        )
        centres = Centres.of(
            clustering_cols,
            [c.centre_id for c in centre_rows],
            [c.point for c in centre_rows],
            id_type,
        )
        return cls(
            FeatureSpace(imputer, scaler),
            Segments(centres, np.array([c.segment for c in centre_rows], np.int32)),
        )
