"""Apply the master table's cleaning steps to streaming updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortmill.jobs import job
from cohortmill.operators.columns import select_features
from cohortmill.operators.impute import Imputer
from cohortmill.plans.cleaning import fit_donor_imputer, parse, impute_and_encode
from cohortmill.plans.settings import (
    DERIVED_FROM,
    FILL_STRATEGIES,
    FLAG_FILLS,
    PREPARED_COLUMNS,
)
from cohortmill.runtime import run_in_parallel
from cohortmill.sources.feed import replay_updates
from cohortmill.sources.tables import DONOR_ID, UPDATE_ID, read_table, table_path
from cohortmill.sources.workspace import Workspace
from cohortmill.streaming.running import (
    finish,
    load_or_fit_model,
    deduplicate_updates,
    read_appended,
    start_appending,
)


def start_cleaning(
    updates: DataFrame,
    imputer: Imputer,
    workspace: Workspace,
    interval: str | None = None,
    horizon: str | None = None,
) -> list[StreamingQuery]:
    """Start queries that append prepared features to `cleaned` and updates with a null donor ID to `quarantine`."""
    cols = [UPDATE_ID, DONOR_ID, *PREPARED_COLUMNS]
    raw_features = select_features(
        updates, ["received_at", *(DERIVED_FROM.get(name, name) for name in cols)]
    )
    valid_updates = deduplicate_updates(
        raw_features.filter("donor_id IS NOT NULL"), horizon
    )
    invalid_updates = deduplicate_updates(updates.filter("donor_id IS NULL"), horizon)
    cleaned = impute_and_encode(parse(valid_updates, cols), imputer, cols)
    return [
        start_appending(cleaned, workspace, "cleaned", interval),
        start_appending(invalid_updates, workspace, "quarantine", interval),
    ]


@job
def stream_clean_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_model: bool = False,
    horizon: str | None = None,
) -> DataFrame:
    """Transform incoming records into prepared features, using an imputer fitted once on the master table.

    Returns the `cleaned` table, with one row per distinct update. Also writes `fill_values` and `quarantine`.
    Fails if the master table has changed, unless `keep_model` is set. For `horizon`, see `deduplicate_updates`.
    """
    workspace = Workspace(spark, out_dir)

    def fit_imputer() -> DataFrame:
        parsed = parse(
            read_table(spark, data_dir, "donors"), [*FILL_STRATEGIES, *FLAG_FILLS]
        )
        return fit_donor_imputer(parsed).to_table(spark).coalesce(1)

    fill_values, updates = run_in_parallel(
        spark,
        lambda: load_or_fit_model(
            workspace,
            "fill_values",
            [table_path(data_dir, "donors")],
            fit_imputer,
            keep_model,
        ),
        lambda: replay_updates(data_dir, workspace),
    )
    finish(
        *start_cleaning(
            updates, Imputer.from_table(fill_values), workspace, horizon=horizon
        )
    )
    return read_appended(workspace, "cleaned")
