"""Test report and streaming jobs on five synthetic donors against hand-calculated results."""

from datetime import date, datetime
from math import sqrt

import pytest

from tests import made_up
from tests.support import collect_sorted_rows, run_jobs

JOBS = """
    invalid_value_report missing_by_list cell_profiles programme_sizes
    stream_missing_by_day stream_sigma_alerts stream_clean_updates stream_column_moments
""".split()


def update(
    update_id: int, donor_id: int | None, change_day: int | None, **overrides
) -> dict:
    """Build an update made on the given day of March 2020 and received on 9 March."""
    timestamps = {
        "changed_at": change_day and datetime(2020, 3, change_day),
        "received_at": datetime(2020, 3, 9),
    }
    return made_up.make_valid_record(
        update_id=update_id, donor_id=donor_id, **timestamps, **overrides
    )


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    # Income has mean 3 and stddev sqrt(8 / 5) after imputation. The last gift has mean 10 and sample stddev 2.
    columns = ("donor_id", "list_id", "income", "lastgift", "gender", "dob")
    donors = [
        (1, 7, 1.0, 8.0, "M", "1950-01-01"),
        (2, 7, None, 8.0, "m", "1960-02-30"),
        (3, 7, 5.0, 10.0, "M", " "),
        (4, None, float("nan"), 12.0, "m", "1970-01-01"),
        (5, None, 3.0, 12.0, "M", "1990-01-01"),
    ]
    outlier = update(10, 1, 5, lastgift=21.0, income=None, gender=" ", dob="soon")
    late = update(11, 1, 2, lastgift=99.0)
    undated = update(12, 6, None, lastgift=3.0, gender="J")
    null_key_update = update(13, None, 5, lastgift=19.5)
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("by_hand"),
        donors=[
            made_up.make_valid_record(**dict(zip(columns, donor))) for donor in donors
        ],
        donor_updates=[
            outlier,
            null_key_update,
            late,
            undated,
            outlier,
            null_key_update,
        ],
        donor_cells=[
            {"donor_id": donor, "cell_id": cell}
            for donor, cell in {1: 1, 2: 1, 3: 2, 4: 9, 8: 3}.items()
        ],
        mail_cells=[{"cell_id": cell, "programme": "general"} for cell in (1, 2, 3)],
    )
    return {
        name: run.result()
        for (name, _), run in run_jobs(
            spark, [(name, data_dir) for name in JOBS]
        ).items()
    }


def rows(run, **filters) -> list[tuple]:
    matching_rows = [
        tuple(row.values())
        for row in run.rows.to_pylist()
        if filters.items() <= row.items()
    ]
    return sorted(matching_rows, key=str)


def test_cell_profiles_are_standardised_over_all_donors(runs):
    stddev = sqrt(8 / 5)
    expected = [
        (1, "income", 2, -1 / stddev, 2),
        (2, "income", 1, 2 / stddev, 5),
        (9, "income", 1, 0, 3),
    ]
    assert rows(runs["cell_profiles"], feature="income") == list(
        map(pytest.approx, expected)
    )


def test_donors_in_unknown_cells_have_null_programme(runs):
    assert rows(runs["programme_sizes"]) == [("general", 3, 2, 0.6), (None, 2, 1, 0.4)]


def test_updates_are_deduplicated_and_counted_by_change_day(runs):
    expected = [(2, 1, 0, False), (5, 2, 1, True), (9, 1, 0, False)]
    actual = rows(runs["stream_missing_by_day"], column_name="income")
    assert actual == [
        (date(2020, 3, day), "income", *counts) for day, *counts in expected
    ]


def test_alerts_only_on_gifts_above_upper_limit(runs):
    expected = [(10, "lastgift", 1, 21, 20), (11, "lastgift", 1, 99, 20)]
    assert rows(runs["stream_sigma_alerts"]) == list(map(pytest.approx, expected))


def test_updates_are_imputed_from_master_and_null_donor_ids_are_quarantined_once(runs):
    cleaned, workspace = runs["stream_clean_updates"]
    actual = (
        cleaned.select(["update_id", "income", "age", "male", "other"])
        .sort_by("update_id")
        .to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == [
        (10, 3, 50, 1, 0),
        (11, 0.1, 60, 0, 1),
        (12, 0.1, 60, 0, 1),
    ]
    quarantine_df = workspace.spark.read.parquet(workspace.run_path("quarantine"))
    assert collect_sorted_rows(quarantine_df.select("update_id", "lastgift")) == [
        (13, 19.5)
    ]


def test_moments_use_latest_record_per_donor(runs):
    # The current gifts are 21, 8, 10, 12, 12 and 3.
    expected = ("lastgift", 6, 11, sqrt(176 / 5), sqrt(176 / 6))
    assert rows(runs["stream_column_moments"], column_name="lastgift") == [
        pytest.approx(expected)
    ]
