"""Labelled training examples for text classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.frames import column, sanitise_text
from cohortmill.operators.joins import lookup
from cohortmill.runtime import materialise

MAX_EXAMPLES = 500_000
_SAMPLING_RANGE = 1 << 40


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `(text, label)` for documents labelled 0 or 1 in `labels`, ignoring other labels and null ids.

    If there are more than `max_examples` labels, about that many are sampled by id hash.
    This keeps the labels small enough to broadcast, so no text is shuffled. An id
    with both labels resolves to 1, and duplicate documents each produce an example.
    """
    raw_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    )
    valid_labels = raw_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    deduped_labels = materialise(
        valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    )
    fraction = min(1.0, max_examples / max(deduped_labels.count(), 1))
    sampled_labels = deduped_labels.filter(
        F.pmod(F.xxhash64("id"), F.lit(_SAMPLING_RANGE)) < fraction * _SAMPLING_RANGE
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    return lookup(texts, sampled_labels, ["id"], "inner").select(
        sanitise_text("text").alias("text"), "label"
    )
