import numpy as np
import pytest

from cohortmill.operators.clustering import segments, ward
from cohortmill.operators.clustering.centres import Centres
from cohortmill.operators.clustering.model import FeatureSpace, Segmentation
from cohortmill.operators.impute import Imputer
from cohortmill.operators.scale import Scaler
from tests import brute_force
from tests.made_up import make_separated_clusters
from tests.support import to_pandas_df, collect_sorted_rows, to_spark_df, values

CENTRES_1D = Centres.numbered(["x"], [0, 1, 5, 7, 20])


def test_segment_hierarchy_returns_merge_table_for_1d_centres(table):
    merges_df = segments.segment_hierarchy(
        table([(0.1,), (6.5,), (8.0,), (None,)], "x double"), CENTRES_1D
    )
    assert collect_sorted_rows(merges_df) == [
        (0, 0, 1, 1, 2, 1),
        (1, 2, 3, 2, 2, 2),
        (2, 5, 6, pytest.approx(7.778175), 4, 3),
        (3, 4, 7, pytest.approx(21.187260), 5, 3),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_ward_matches_brute_force(seed):
    centres = np.random.default_rng(seed).normal(size=(25, 3))
    actual = [
        (m.left, m.right, pytest.approx(m.height), m.leaves)
        for m in ward.ward_tree(centres).merges
    ]
    assert actual == brute_force.ward_merges(centres)


def test_ward_breaks_ties_by_lowest_node_id():
    merges = ward.ward_tree(np.array([[3.0], [2.0], [1.0], [0.0]])).merges
    assert [(merge.left, merge.right) for merge in merges] == [(0, 1), (2, 3), (4, 5)]


def test_ward_rejects_more_than_max_leaves():
    with pytest.raises(ValueError, match="k-means first"):
        ward.ward_tree(np.zeros((ward.MAX_LEAVES + 1, 1)))


def test_merge_centres_is_unweighted_and_numbers_segments_by_size():
    assert segments.merge_centres(CENTRES_1D, 3).of_centre.tolist() == [0, 0, 1, 1, 2]
    assert segments.merge_centres(
        CENTRES_1D, 3, np.array([1000, 1000, 1, 1, 5])
    ).of_centre.tolist() == [0, 0, 2, 2, 1]
    assert segments.merge_centres(
        CENTRES_1D, 3, np.array([0, 1, 0, 2, 0])
    ).of_centre.tolist() == [1, 0]


def test_two_stage_segments_recover_true_clusters_largest_first(spark):
    df = to_spark_df(spark, make_separated_clusters([100, 300, 200]))
    model = segments.two_stage_segments(df, ["x", "y"], k=12, n_init=3)
    labelled_pdf = to_pandas_df(model.members.label(df))
    assert (
        labelled_pdf.segment.tolist()
        == labelled_pdf.truth.map({1: 0, 2: 1, 0: 2}).tolist()
    )
    assert values(model.hierarchy(spark), "n_rows")[-1] == 600


def test_segmentation_imputes_scales_and_labels_after_round_trip(spark, table):
    feature_space = FeatureSpace(
        Imputer({"x": "mean"}, {"x": 21.0}), Scaler({"x": 10.0}, {"x": 2.0})
    )
    model = Segmentation.from_table(
        Segmentation(feature_space, segments.merge_centres(CENTRES_1D, 3)).to_table(
            spark
        )
    )
    df = table([(1, 10.0), (2, None), (3, 99.0)], "id int, x double")
    assert collect_sorted_rows(model.score(df)) == [
        (1, 0, 0, 0),
        (2, 5.5, 2, 1),
        (3, 44.5, 4, 2),
    ]
    assert collect_sorted_rows(model.label(df)) == [
        (1, 10, 0),
        (2, None, 1),
        (3, 99, 2),
    ]
    with pytest.raises(ValueError, match="lacks these columns: x"):
        model.score(df.drop("x"))
