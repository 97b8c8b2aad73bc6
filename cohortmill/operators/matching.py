"""Label matching between clusterings, to keep cluster IDs stable across refits."""

import numpy as np
from pyspark.sql import DataFrame


def match_labels(
    df: DataFrame, old_col: str, new_col: str, n_labels: int
) -> np.ndarray:
    """Return a one-to-one mapping from new to old labels that maximises the number of rows keeping their old label.

    Labels in both columns must be in `[0, n_labels)`. Rows where either is null are ignored.
    """
    overlap = np.zeros((n_labels, n_labels), np.int64)
    labelled_df = df.dropna(subset=[old_col, new_col])
    for new_label, old_label, n_rows in (
        labelled_df.groupBy(new_col, old_col).count().limit(overlap.size + 1).collect()
    ):
        if not (
            0 <= min(new_label, old_label) and max(new_label, old_label) < n_labels
        ):
            raise ValueError(
                f"Expected labels from 0 to {n_labels - 1}, but found {old_label} and {new_label}."
            )
        overlap[new_label, old_label] = n_rows
    # Break ties in favour of the mapping that leaves the most labels unchanged.
    return solve_assignment(
        (n_labels + 1) * overlap + np.eye(n_labels, dtype=np.int64)
    ).astype(np.int32)


def solve_assignment(weights: np.ndarray) -> np.ndarray:
    """Assign a distinct column to each row of a square integer matrix, maximising the total weight (Kuhn, 1955).

    Hungarian algorithm: add each row along its shortest augmenting path. Potentials keep reduced costs non-negative.
    """
    costs = weights.max(initial=0) - weights
    n = len(weights)
    potentials = np.zeros(n, np.int64)
    assigned_rows = np.full(n, -1)
    for row in range(n):
        distances = costs[row] + potentials
        predecessors = np.full(n, -1)
        is_visited = np.zeros(n, bool)
        while True:
            unvisited_columns = np.flatnonzero(~is_visited)
            column = unvisited_columns[distances[unvisited_columns].argmin()]
            is_visited[column] = True
            if assigned_rows[column] < 0:
                break
            adjusted_costs = costs[assigned_rows[column]] + potentials
            new_distances = distances[column] + adjusted_costs - adjusted_costs[column]
            is_shorter = ~is_visited & (new_distances < distances)
            distances[is_shorter], predecessors[is_shorter] = (
                new_distances[is_shorter],
                column,
            )
        potentials[is_visited] += distances[column] - distances[is_visited]
        while predecessors[column] >= 0:
            assigned_rows[column], column = (
                assigned_rows[predecessors[column]],
                predecessors[column],
            )
        assigned_rows[column] = row
    return np.argsort(assigned_rows)
