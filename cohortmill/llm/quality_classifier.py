"""Calibrated quality scoring from document statistics, using kernel ridge regression on random Fourier features.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model,
whose normal equations have a fixed size and can be summed across partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortmill.llm.arrays import iter_bounded_batches
from cohortmill.llm.frames import map_text_batches
from cohortmill.llm.statistics import count_statistics
from cohortmill.operators.clustering.points import (
    Block,
    KeyedMatrices,
    Points,
    cached_points,
    to_weighted_points,
)
from cohortmill.runtime import materialise

# The input features are the document length and these ratios of document statistics.
RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_sentence_marks", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
)
N_INPUTS = len(RATIOS) + 1
# Floor on the standard deviation used for scaling, so small changes in a near-constant ratio don't look like outliers.
MIN_DEVIATION = 0.1
# Labelled documents are sparse in a corpus, and each task's normal equations are the same size regardless of row count.
EXAMPLES_PER_TASK = 20_000
# Bin edges for calibrating ridge scores. Out-of-range scores fall into the outermost bins.
CALIBRATION_EDGES = np.linspace(-0.5, 1.5, 1001)


@dataclass(frozen=True)
class FourierFeatures:
    """The feature map `cos(inputs @ frequencies + phases)`, scaled so that inner products approximate the kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        # Avoid `@`: BLAS rounding depends on a row's position in the batch, and equal texts must get equal scores.
        angles = np.einsum("ij,jk->ik", inputs, self.frequencies) + self.phases
        return np.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and an isotonic calibration curve through `(knots, probabilities)`."""

    features: FourierFeatures
    weights: np.ndarray
    intercept: float
    knots: np.ndarray
    probabilities: np.ndarray

    def transform(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add the probability of label 1, without a shuffle. Null text is scored as an empty string.

        Rows are scored independently, and empty input yields empty output. Long texts are not chunked
        and need tens of bytes of memory per input byte.
        """
        return docs.withColumn(
            score_col, map_text_batches(lambda: self._score, "double", text_col)
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        raw_scores = (self.features(_extract_features(texts)) * self.weights).sum(
            axis=1
        ) + self.intercept
        return pa.array(np.interp(raw_scores, self.knots, self.probabilities))


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 512,
    bandwidth: float = 3.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on `(text, label)` rows. The kernel `bandwidth` is in standard deviations of each input.

    The calibration curve is fitted to leave-one-out scores to avoid in-sample bias. If all examples
    have the same label, the model always predicts that label. With no examples, it always predicts 1.
    """
    columns = [*(f"input{i}" for i in range(N_INPUTS)), "label"]

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            yield pa.record_batch(
                [*_extract_features(batch["text"]).T, batch["label"]], columns
            )

    features_df = materialise(
        examples.mapInArrow(featurise, ", ".join(f"{name} double" for name in columns))
    )
    training_df = features_df.repartition(1 + features_df.count() // EXAMPLES_PER_TASK)
    with cached_points(to_weighted_points(training_df, columns), columns) as points:
        means, stds = _mean_and_std(points)
        features = FourierFeatures.draw(
            bandwidth * np.maximum(stds[:-1], MIN_DEVIATION), n_features, seed
        )
        intercept = means[-1]
        if stds[-1] == 0:
            return QualityModel(
                features,
                np.zeros(n_features),
                intercept,
                np.zeros(1),
                np.array([intercept]),
            )

        def compute_normal_equations(block: Block) -> KeyedMatrices:
            design_matrix = features(block.points[:, :-1])
            yield 0, np.column_stack(
                [
                    design_matrix.T @ design_matrix,
                    design_matrix.T @ (block.points[:, -1] - intercept),
                ]
            )

        equations = points.aggregate(compute_normal_equations)[0]
        # Avoid `inv`: OpenBLAS's threaded LU can deadlock after a fork, and the driver forked to launch the JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
        inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
        weights = inverse @ equations[:, -1]

        def compute_calibration_bins(block: Block) -> KeyedMatrices:
            design_matrix = features(block.points[:, :-1])
            labels = block.points[:, -1]
            leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
            loo_scores = labels - (labels - design_matrix @ weights - intercept) / (
                1 - leverage
            )
            bins = np.searchsorted(CALIBRATION_EDGES, loo_scores)
            n_bins = len(CALIBRATION_EDGES) + 1
            yield 0, np.column_stack(
                [
                    np.bincount(bins, x, n_bins)
                    for x in (block.weights, loo_scores, labels)
                ]
            )

        curve = isotonic_curve(points.aggregate(compute_calibration_bins)[0])
    return QualityModel(features, weights, intercept, *curve)


def isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending `(count, score sum, label sum)` bins and return each pool's means."""
    pools = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = count_statistics(texts)
    # The square root stabilises the variance across rare and frequent events.
    ratios = [
        np.sqrt(counts[numerator] / np.maximum(counts[denominator], 1))
        for numerator, denominator in RATIOS
    ]
    return np.column_stack([np.log1p(counts["n_words"]), *ratios])


def _mean_and_std(points: Points) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of each column, or 1 and 0 if there are no rows."""
    sums = points.aggregate(
        lambda block: [
            (0, np.array([block.weights @ block.points**n for n in range(3)]))
        ]
    )
    count, total, sum_squares = sums.get(0, np.ones((3, len(points.features))))
    return total / count, np.sqrt(
        np.maximum(sum_squares / count - (total / count) ** 2, 0)
    )
