"""Toxicity scoring with logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) weakens the effective regularisation of
n-grams that are individually discriminative, and strengthens it for all others.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.llm.arrays import (
    sizes_to_offsets,
    distinct,
    to_list_array,
    row_indices,
    concat_ranges,
    iter_bounded_batches,
    to_struct_array,
    iter_text_slices,
)
from cohortmill.llm.frames import map_text_batches, stored
from cohortmill.llm.words import HASH_MULTIPLIER, split_words
from cohortmill.runtime import materialise, repartition_small_scan

log = logging.getLogger(__name__)

# Hashing uses about 250 bytes per character, so texts and words longer than this are hashed in chunks.
CHUNK_SIZE = 1 << 18
# Each training task sends a full gradient on every iteration, so use large partitions to amortise the cost.
EXAMPLES_PER_TASK = 20_000
MIN_FIT_TASKS = 5

_COUNT_RANGES = 64


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes the character n-grams of lower-cased words, padded with a space on each side, into 2**bits buckets.

    N-grams never cross word boundaries. This excludes many spurious ones, so sizes can be large enough to cover a stem.
    """

    sizes: tuple[int, ...] = (3, 4, 5, 6, 7, 8, 9)
    bits: int = 22

    def __call__(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct `(row, bucket)` pairs in ascending order, filtered by `bucket_mask` if given."""
        is_long = pc.greater(pc.binary_length(texts), CHUNK_SIZE)
        rows, buckets = self._of_short_texts(
            pc.if_else(is_long, "", texts), bucket_mask
        )
        for row in pc.indices_nonzero(is_long).to_pylist():
            row_buckets = self._of_long_text(texts[row : row + 1], bucket_mask)
            insert_at = rows.searchsorted(row)
            rows = np.insert(rows, insert_at, np.full(len(row_buckets), row))
            buckets = np.insert(buckets, insert_at, row_buckets)
        return rows, buckets

    def among(
        self, buckets: np.ndarray
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Build a function that returns `(row, index in buckets)` for n-grams hashed to the given sorted buckets."""
        bucket_mask = np.zeros(1 << self.bits, bool)
        feature_indices = np.zeros(1 << self.bits, np.int32)
        bucket_mask[buckets], feature_indices[buckets] = True, np.arange(len(buckets))

        def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            rows, matched_buckets = self(texts, bucket_mask)
            return rows, feature_indices[matched_buckets]

        return extract_features

    def _of_short_texts(
        self, texts: pa.Array, bucket_mask: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        buckets, counts = self._of_words(
            _lowercase_and_pad(encoded.dictionary), bucket_mask
        )
        codes = encoded.indices.to_numpy()
        rows, codes = np.divmod(
            distinct(
                (row_indices(np.diff(words.bounds)) << 32 | codes)[counts[codes] > 0]
            ),
            1 << 32,
        )
        pair_dtype = np.min_scalar_type(len(texts) << self.bits)
        pairs = np.repeat((rows << self.bits).astype(pair_dtype), counts[codes])
        pairs = distinct(
            pairs
            | buckets.astype(pair_dtype)[
                concat_ranges(sizes_to_offsets(counts)[codes], counts[codes])
            ]
        )
        return (pairs >> self.bits).astype(np.int64), (
            pairs & ((1 << self.bits) - 1)
        ).astype(np.int64)

    def _of_long_text(
        self, text: pa.Array, bucket_mask: np.ndarray | None
    ) -> np.ndarray:
        """Hash one text in chunks and return its buckets. Chunks of a long word overlap so that no n-gram is lost."""
        is_present = np.zeros(1 << self.bits, bool)
        overlap = max(self.sizes) - 1
        words = split_words(text).values.unique()
        for word_slice in iter_text_slices(words):
            padded_words = _lowercase_and_pad(words[word_slice])
            is_present[
                self._of_words(
                    [word for word in padded_words if len(word) <= CHUNK_SIZE],
                    bucket_mask,
                )[0]
            ] = True
            for word in (word for word in padded_words if len(word) > CHUNK_SIZE):
                for start in range(0, len(word), CHUNK_SIZE):
                    is_present[
                        self._of_words(
                            [word[start : start + CHUNK_SIZE + overlap]], bucket_mask
                        )[0]
                    ] = True
        return np.flatnonzero(is_present)

    def _of_words(
        self, words: list[str], bucket_mask: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram buckets, concatenated in word order, and the bucket count for each word."""
        lengths = np.fromiter(map(len, words), np.int64)
        joined = "".join(words)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
        word_indices = row_indices(lengths)
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        pairs_by_size = []
        for size in range(1, max(self.sizes) + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * HASH_MULTIPLIER
            if size in self.sizes:
                starts = np.flatnonzero(
                    word_indices[: len(hashes)] == word_indices[size - 1 :]
                )
                buckets = (hashes[starts] >> (64 - self.bits)).view(np.int64)
                selection = slice(None) if bucket_mask is None else bucket_mask[buckets]
                pairs_by_size.append(
                    word_indices[starts[selection]] << self.bits | buckets[selection]
                )
        pairs = np.sort(np.concatenate(pairs_by_size), kind="stable")
        return pairs & ((1 << self.bits) - 1), np.bincount(
            pairs >> self.bits, minlength=len(words)
        )


def _lowercase_and_pad(words: pa.Array) -> list[str]:
    return [f" {word} " for word in pc.utf8_lower(words).to_numpy(zero_copy_only=False)]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Each bucket present in a text adds its weight (coefficient * log-count ratio) to the log-odds."""

    grams: CharacterNgrams
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float
    converged: bool = True

    def transform(
        self, docs: DataFrame, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add the probability of label 1, without a shuffle. Null or empty text is scored from the intercept alone.

        Rows are scored independently, and empty input gives empty output. Very long texts are scored in full,
        with or without spaces, using about ten bytes of memory per input byte.
        """
        return docs.withColumn(
            score_col, map_text_batches(self._scorer, "double", text_col)
        )

    def _scorer(self) -> Callable[[pa.Array], pa.Array]:
        extract_features = self.grams.among(self.buckets)

        def score(texts: pa.Array) -> pa.Array:
            rows, features = extract_features(texts)
            log_odds = self.intercept + np.bincount(
                rows, self.weights[features], len(texts)
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return score


def fit_toxicity_model(
    examples: DataFrame,
    grams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 1.0,
    min_evidence: float = 10.0,
    min_ratio: float = 1.5,
    penalty: float = 20.0,
    balance: float = 0.75,
    max_iter: int = 60,
) -> ToxicityModel:
    """Fit a toxicity model on `(text, label)` rows.

    An n-gram is selected as a feature if its absolute log-count ratio is at least `min_ratio`
    and its G statistic is at least `min_evidence`. Without this filter, the thousands of harmless
    n-grams in a long text would outweigh a few insults. `penalty` is the L2 penalty on
    the summed loss. A `balance` of 0 weights all examples equally, and 1 weights both classes
    equally. The model's size is bounded by the number of buckets.

    If the regression has not converged after `max_iter` iterations, a warning is logged and `converged` is False.

    With no features (e.g. a single class), every text's score is the fraction of label 1. With no examples, it is 0.
    """
    examples = repartition_small_scan(stored(examples))
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    n_clean = n_examples - n_toxic
    empty_features = (np.zeros(0, np.int64), np.zeros(0))
    if not (n_toxic and n_clean):
        return ToxicityModel(grams, *empty_features, np.inf if n_toxic else -np.inf)

    bucket_stats = log_count_ratios(examples, grams, n_toxic, n_clean, smoothing)
    selected_features = bucket_stats.filter(
        (F.col("evidence") >= min_evidence) & (F.abs("ratio") >= min_ratio)
    )
    table = selected_features.select("bucket", "ratio").toArrow().sort_by("bucket")
    if not table.num_rows:
        return ToxicityModel(grams, *empty_features, np.log(n_toxic / n_clean))

    buckets, ratios = (values.to_numpy() for values in table.columns)
    n_tasks = max(MIN_FIT_TASKS, math.ceil(n_examples / EXAMPLES_PER_TASK))
    vectors = _scaled_vectors(examples, grams, buckets, ratios).repartition(n_tasks)
    toxic_weight = (n_clean / n_toxic) ** balance
    regression = LogisticRegression(
        weightCol="weight", standardization=False, maxIter=max_iter, tol=1e-5
    )
    regression.setRegParam(penalty / (n_clean + toxic_weight * n_toxic))
    model = regression.fit(
        materialise(vectors).withColumn("weight", F.pow(toxic_weight, "label"))
    )
    if not (converged := model.summary.totalIterations < max_iter):
        log.warning(
            "The toxicity regression had not converged after %d iterations; max_iter allows more.",
            max_iter,
        )
    return ToxicityModel(
        grams,
        buckets,
        model.coefficients.toArray() * ratios,
        model.intercept,
        converged,
    )


def log_count_ratios(
    examples: DataFrame,
    grams: CharacterNgrams,
    n_toxic: int,
    n_clean: int,
    smoothing: float,
) -> DataFrame:
    """Return `(bucket, ratio, evidence)`: each bucket's log ratio of toxic to clean document rates, and G statistic."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << grams.bits, np.int32)
        for batch in iter_bounded_batches(batches):
            rows, buckets = grams(batch["text"])
            np.add.at(
                counts,
                2 * buckets + (batch["label"].to_numpy() == 1)[rows],
                np.int32(1),
            )
        # Each task hits most buckets, so its counts are far smaller as compressed dense arrays than as rows.
        compressed = [
            zstandard.compress(part) for part in np.split(counts, _COUNT_RANGES)
        ]
        yield pa.record_batch(
            [np.arange(_COUNT_RANGES), compressed], ["range", "counts"]
        )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(((1 << grams.bits) // _COUNT_RANGES, 2), np.int64)
        for compressed in (
            compressed for batch in batches for compressed in batch["counts"]
        ):
            totals += np.frombuffer(
                zstandard.decompress(compressed.as_py()), np.int32
            ).reshape(-1, 2)
        nonzero_indices = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [
                key[0].as_py() * len(totals) + nonzero_indices,
                *totals[nonzero_indices].T,
            ],
            ["bucket", "clean", "toxic"],
        )

    partial_counts = examples.mapInArrow(count_buckets, "range bigint, counts binary")
    bucket_counts = partial_counts.groupBy("range").applyInArrow(
        merge_counts, "bucket bigint, clean bigint, toxic bigint"
    )
    clean = F.col("clean")
    toxic = F.col("toxic")
    n_examples = n_toxic + n_clean
    # Smooth both rates equally so that rare n-grams are not biased towards the minority class.
    smoothing_rate = smoothing / n_examples
    ratio = F.log(
        (toxic / n_toxic + smoothing_rate) / (clean / n_clean + smoothing_rate)
    )
    unpooled_log_likelihood = _log_likelihood(toxic, n_toxic) + _log_likelihood(
        clean, n_clean
    )
    g_statistic = 2 * (
        unpooled_log_likelihood - _log_likelihood(toxic + clean, n_examples)
    )
    return bucket_counts.select(
        "bucket", ratio.alias("ratio"), g_statistic.alias("evidence")
    )


def _log_likelihood(successes: Column, trials: int) -> Column:
    return sum(
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


def _scaled_vectors(
    examples: DataFrame, grams: CharacterNgrams, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_features = grams.among(buckets)
        for batch in iter_bounded_batches(batches):
            rows, features = extract_features(batch["text"])
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(batch)))
            sparse_vectors = to_struct_array(
                type=np.zeros(len(batch), np.int8),
                size=np.full(len(batch), len(buckets), np.int32),
                indices=to_list_array(features, offsets),
                values=to_list_array(ratios[features], offsets),
            )
            yield pa.record_batch(
                [sparse_vectors, batch["label"]], ["features", "label"]
            )

    return examples.mapInArrow(
        vectorise, StructType().add("features", VectorUDT()).add("label", "double")
    )
