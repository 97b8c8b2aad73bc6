import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cohortmill.llm import quality_classifier, toxicity
from cohortmill.llm.examples import sample_labelled_texts
from cohortmill.llm.quality_classifier import (
    N_INPUTS,
    FourierFeatures,
    QualityModel,
    fit_quality_model,
    isotonic_curve,
)
from cohortmill.llm.toxicity import (
    CharacterNgrams,
    fit_toxicity_model,
    log_count_ratios,
)
from cohortmill.llm.words import HASH_MULTIPLIER
from tests.llm.made_up import DOCS, ODD_TEXTS, junk, prose, rude, words_of
from tests.support import (
    fail_first_task_attempt,
    get_executed_plan,
    collect_sorted_rows,
    values,
    spy_on_calls,
)

EXAMPLES = "text string, label double"


def make_examples(rng, n: int, generators) -> list[tuple[str, float]]:
    """Generate `n` `(text, label)` examples, one in five of which is not prose."""
    minority_label = 1 - generators.index(prose)
    labels = [minority_label if i % 5 == 0 else 1 - minority_label for i in range(n)]
    return [
        (generators[label](rng, int(20 * 2 ** rng.uniform(0, 5))), float(label))
        for label in labels
    ]


@pytest.mark.parametrize(
    ("fit", "makers"),
    [(fit_quality_model, [junk, prose]), (fit_toxicity_model, [prose, rude])],
)
def test_classifies_held_out_texts_and_scores_edge_cases(
    table, documents, rng, fit, makers
):
    model = fit(
        fail_first_task_attempt(table(make_examples(rng, 600, makers), EXAMPLES))
    )
    texts, labels = zip(
        *make_examples(rng, 400, makers), (prose(rng, 50_000), makers.index(prose))
    )
    is_correct = (
        np.array(values(model.transform(documents(texts)), "score")) >= 0.5
    ) == labels
    assert is_correct.mean() >= 0.99 and is_correct[-1]

    edge_case_df = model.transform(
        table([(None, text, "old") for text in ODD_TEXTS], f"{DOCS}, score string")
    )
    scores = values(edge_case_df, "score")
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert edge_case_df.columns == [
        "doc_id",
        "text",
        "score",
    ] and "Exchange" not in get_executed_plan(edge_case_df)
    assert (
        get_executed_plan(edge_case_df.filter("score > 0.5")).count("ArrowEvalPython")
        == 1
    )
    assert model.transform(documents([])).collect() == []


def test_quality_score_is_independent_of_batch_position(documents, rng):
    features = FourierFeatures.draw(np.ones(N_INPUTS), 512, seed=0)
    weights = np.random.default_rng(0).normal(size=512)
    model = QualityModel(
        features, weights, 0.0, np.array([-5.0, 5.0]), np.array([0.0, 1.0])
    )
    texts = [prose(rng, 10 + i) for i in range(13)]
    scores = values(model.transform(documents(texts * 7)), "score")
    assert scores == scores[:13] * 7


def test_detects_toxicity_at_end_of_long_text(table, documents, rng):
    model = fit_toxicity_model(table(make_examples(rng, 600, [prose, rude]), EXAMPLES))
    assert (
        values(
            model.transform(
                documents([f"{prose(rng, 200_000)} {rude(rng, 3).upper()}"])
            ),
            "score",
        )[0]
        > 0.5
    )


@pytest.mark.parametrize(
    ("fit", "labels", "score"),
    [
        (fit_quality_model, [], 1),
        (fit_quality_model, [0, 0], 0),
        (fit_quality_model, [0, 1, 1, 1], 0.75),
        (fit_toxicity_model, [], 0),
        (fit_toxicity_model, [1, 1], 1),
        (fit_toxicity_model, [0, 0, 0, 1], 0.25),
    ],
)
def test_uninformative_training_data_gives_constant_score(
    table, documents, fit, labels, score
):
    model = fit(table([("", float(label)) for label in labels], EXAMPLES))
    assert values(
        model.transform(documents([None, "some text"])), "score"
    ) == pytest.approx([score] * 2)


def test_sampling_keeps_only_binary_labels_and_limits_sample_size(table, documents):
    docs = table([(1, None), (2, "b"), (2, "b"), (3, "c"), (4, "d"), (None, "e")], DOCS)
    labels_df = table(
        [(1, 0), (1, 0), (2, 0), (2, 1), (3, None), (4, 2), (None, 1), (9, 1)],
        "doc_id bigint, text int",
    )
    assert collect_sorted_rows(sample_labelled_texts(docs, labels_df, "text")) == [
        ("", 0),
        ("b", 1),
        ("b", 1),
    ]
    large_labels_df = table([(i, 1) for i in range(5000)], "doc_id bigint, mark int")
    assert (
        400
        < sample_labelled_texts(
            documents(["x"] * 5000), large_labels_df, "mark", max_examples=500
        ).count()
        < 600
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(scales, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_calibration_pools_non_monotonic_bins():
    knots, probabilities = isotonic_curve(
        np.array([[2, 0, 0], [0, 0, 0], [1, 1, 1], [3, 6, 0], [2, 6, 2]], float)
    )
    assert knots.tolist() == [0, 1.75, 3] and probabilities.tolist() == [0, 0.25, 1]


def test_log_count_ratios_use_document_frequency_and_ngrams_do_not_span_documents(
    table,
):
    ngrams = CharacterNgrams(sizes=(3,))
    labelled_df = table(
        [("X", 1.0), ("x", 0.0), ("é", 0.0), ("", 0.0)], EXAMPLES
    ).coalesce(1)
    ratios_df = log_count_ratios(labelled_df, ngrams, n_toxic=1, n_clean=3, smoothing=1)
    x_bucket, e_bucket = ngrams(pa.array(["x", "é"]))[1]
    expected = {
        x_bucket: np.log((1 + 1 / 4) / (1 / 3 + 1 / 4)),
        e_bucket: np.log((1 / 4) / (1 / 3 + 1 / 4)),
    }
    assert {row.bucket: row.ratio for row in ratios_df.collect()} == pytest.approx(
        expected
    )


def test_ridge_weights_and_leave_one_out_scores_match_dense_solver(
    table, rng, monkeypatch
):
    texts, labels = map(np.array, zip(*(rows := make_examples(rng, 60, [junk, prose]))))
    isotonic_calls = spy_on_calls(monkeypatch, quality_classifier, "isotonic_curve")
    model = fit_quality_model(table(rows, EXAMPLES), n_features=24, ridge=0.3)
    features = model.features(quality_classifier._extract_features(pa.array(texts)))
    targets = labels - labels.mean()

    def solve_ridge(train_rows: np.ndarray) -> np.ndarray:
        augmented_features = np.vstack([features[train_rows], 0.3**0.5 * np.eye(24)])
        return np.linalg.lstsq(
            augmented_features, np.pad(targets[train_rows], (0, 24))
        )[0]

    np.testing.assert_allclose(model.weights, solve_ridge(np.arange(60)), atol=1e-9)
    loo_scores = labels.mean() + np.array(
        [features[i] @ solve_ridge(np.arange(60) != i) for i in range(60)]
    )
    bins = quality_classifier.CALIBRATION_EDGES.searchsorted(loo_scores)
    expected = [
        np.bincount(bins, weights, len(isotonic_calls[0][0]))
        for weights in (None, loo_scores, labels)
    ]
    np.testing.assert_allclose(isotonic_calls[0][0].T, expected, atol=1e-9)


def reference_buckets(text: str, ngrams: CharacterNgrams) -> list[int]:
    buckets = set()
    for word in (f" {word.lower()} " for word in words_of(text)):
        for ngram in (
            word[i : i + size]
            for size in ngrams.sizes
            for i in range(len(word) - size + 1)
        ):
            hash_value = sum(
                ord(character) * HASH_MULTIPLIER**power
                for power, character in enumerate(reversed(ngram), 1)
            )
            buckets.add(hash_value % 2**64 >> 64 - ngrams.bits)
    return sorted(buckets)


def test_toxicity_scores_match_reference_logistic_regression(table, documents, rng):
    ngrams, (texts, labels) = CharacterNgrams((3, 4), bits=12), zip(
        *(rows := make_examples(rng, 150, [prose, rude]))
    )
    features = np.zeros((len(rows), 1 << ngrams.bits))
    is_toxic = np.array(labels) == 1
    for row, text in zip(features, texts):
        row[reference_buckets(text, ngrams)] = 1
    ratios = np.log(
        (features[is_toxic].mean(axis=0) + 1 / 150)
        / (features[~is_toxic].mean(axis=0) + 1 / 150)
    )
    design_matrix = np.column_stack(
        [np.ones(150), (features * ratios)[:, abs(ratios) >= 1.5]]
    )
    sample_weights = np.where(is_toxic, 4**0.75, 1)
    penalties = np.append(0, np.full(design_matrix.shape[1] - 1, 20.0))
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = design_matrix.T * (
            sample_weights * scores * (1 - scores)
        ) @ design_matrix + np.diag(penalties)
        gradient = (
            design_matrix.T @ (sample_weights * (scores - is_toxic))
            + penalties * coefficients
        )
        coefficients -= np.linalg.lstsq(hessian, gradient)[0]

    model, unconverged_model = (
        fit_toxicity_model(table(rows, EXAMPLES), ngrams, min_evidence=-1, max_iter=n)
        for n in (99, 2)
    )
    np.testing.assert_allclose(
        values(model.transform(documents(texts)), "score"), scores, atol=5e-3
    )
    assert (model.converged, unconverged_model.converged) == (True, False)


def test_chunked_ngram_hashing_matches_reference(rng, monkeypatch):
    monkeypatch.setattr(toxicity, "CHUNK_SIZE", 20)
    ngrams = CharacterNgrams()
    texts = [
        "a",
        prose(rng, 30),
        "",
        prose(rng, 40).replace(" ", "É"),
        "b c",
        "x" * 19,
        "x" * 21,
    ]
    expected = [
        (row, bucket)
        for row, text in enumerate(texts)
        for bucket in reference_buckets(text, ngrams)
    ]
    assert list(zip(*ngrams(pa.array(texts)))) == expected


def test_peak_memory_is_bounded_for_long_text_without_spaces():
    text = (
        np.random.default_rng(0)
        .integers(0x4E00, 0x4E03, 3_000_000, np.uint32)
        .tobytes()
        .decode("utf-32-le")
    )
    tracemalloc.start()
    try:
        CharacterNgrams()(pa.array([text]))
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()
