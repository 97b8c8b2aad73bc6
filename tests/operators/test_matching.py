from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cohortmill.operators.matching import solve_assignment, match_labels


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 6).flatmap(
        lambda n: arrays(
            np.int64, (n, n), elements=st.integers(0, 9), fill=st.nothing()
        )
    )
)
def test_solve_assignment_maximises_total_gain(gains):
    def total_gain(columns) -> int:
        return sum(gains[row, column] for row, column in enumerate(columns))

    assignment = solve_assignment(gains)
    assert sorted(assignment) == list(range(len(gains)))
    assert total_gain(assignment) == max(
        map(total_gain, permutations(range(len(gains))))
    )


def test_match_labels_prefers_total_overlap_to_greedy_match(table):
    rows = [(0, 0)] * 5 + [(1, 0)] * 4 + [(0, 1)] * 4 + [(None, 2), (2, None)] * 9
    assert match_labels(table(rows, "old int, new int"), "old", "new", 4).tolist() == [
        1,
        0,
        2,
        3,
    ]


def test_match_labels_rejects_out_of_range_label(table):
    with pytest.raises(ValueError, match="from 0 to 2"):
        match_labels(table([(-1, 0)], "old int, new int"), "old", "new", 3)
