"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the previous stage's output. The classifiers are trained on the
labelled documents in `sf_dir`, so stages can also be applied to other datasets.

Every stage selects only DOCUMENT_COLUMNS to avoid column name collisions. Texts of any length are
processed in full, one long text at a time, and empty input produces empty output.
"""

import argparse
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm import queries
from cohortmill.llm.jaccard_join import drop_near_duplicates
from cohortmill.llm.substring_dedup import remove_duplicate_spans
from cohortmill.session import build_session
from cohortmill.sources.tables import read_table, table_path
from cohortmill.sources.workspace import Workspace

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty text, nulls in other columns are ignored, and duplicate rows get the same result.
    """
    scored_df = queries.quality_model(spark, sf_dir).transform(_prepare_documents(docs))
    return scored_df.filter(F.col("score") >= queries.DECISION_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects.

    Null text is scored as empty text, nulls in other columns are ignored, and duplicate rows get the same result.
    """
    scored_df = queries.toxicity_model(spark, sf_dir).transform(
        _prepare_documents(docs)
    )
    return scored_df.filter(F.col("score") < queries.DECISION_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the first document in each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other, so only one is kept. Rows with a null ID are always kept.
    """
    return drop_near_duplicates(_prepare_documents(docs), threshold=0.8, n=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-word span that appears in an earlier document, and drop documents left empty as a result.

    Null or empty texts and rows with a null ID are unchanged. Rows that share an ID are not compared with each other.
    """
    cleaned_df = remove_duplicate_spans(_prepare_documents(docs), window=50)
    retained_df = cleaned_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.withColumn(
        "n_chars", F.expr("if(n_removed > 0, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence.

    Null or empty text becomes a single EOS token. Every row is packed, even if its ID is null or duplicated.
    """
    return queries.build_packing_plan(_prepare_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet for the next stage to read.

    An interrupted run resumes after its last completed stage if given the same `out_dir`, tables and tokenizer.
    """
    tokenizer_hash = hashlib.sha256(
        Path(
            queries.resolve_tokenizer_path(None, queries.PACKING_TOKENIZER)
        ).read_bytes()
    ).hexdigest()
    input_paths = [table_path(sf_dir, name) for name in ("documents", "labels")]
    workspace = Workspace.for_run(spark, out_dir, input_paths, tokenizer_hash)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.stage(name, lambda: stage(spark, docs, sf_dir))
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return queries.prepare_text_scan(docs.select(*DOCUMENT_COLUMNS))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="folder for each stage's table; give the same one to resume"
    )
    args, spark = parser.parse_args(), build_session()
    run(spark, args.data_dir, args.out_dir)
    print(Workspace(spark, args.out_dir).location(STAGES[-1][0]))


if __name__ == "__main__":
    main()
