"""Jobs that run the corpus operators with production settings on a directory of tables."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm.alignment import SUPPORT_COLUMNS, align_tokens, with_link_support
from cohortmill.llm.digests import compute_id_digests
from cohortmill.llm.examples import sample_labelled_texts
from cohortmill.llm.frames import sanitise_text
from cohortmill.llm.jaccard_join import jaccard_join
from cohortmill.llm.licenses import scan_licenses
from cohortmill.llm.packing import PackingRules, pack_pieces
from cohortmill.llm.pieces import encode_pieces
from cohortmill.llm.prefix_trie import build_trie
from cohortmill.llm.quality_classifier import QualityModel, fit_quality_model
from cohortmill.llm.quality_rules import evaluate_documents
from cohortmill.llm.sharding import assign_shards
from cohortmill.llm.substring_dedup import remove_duplicate_spans
from cohortmill.llm.tokens import tokenise_into_pieces
from cohortmill.llm.top_k import exact_top_k
from cohortmill.llm.toxicity import ToxicityModel, fit_toxicity_model
from cohortmill.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from cohortmill.runtime import repartition_small_scan
from cohortmill.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
N_SHARDS = 24
# Storage overhead per document, in addition to its text.
ID_BYTES = 8
DECISION_THRESHOLD = 0.5
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Maps each label to (number of folds, fold held out from training).
HELD_OUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0)}

# Spark's default Arrow batch of 10,000 rows contains far more full documents than are processed at once.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of the token ids and decoded text."""
    model_path = resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL)
    return encode_pieces(
        read_documents(spark, data_dir), model_path, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(ends, -1) - try_element_at(begins, 1), 0)) AS n_bytes_spanned",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL allow/block rules to each page, and block aliases of blocked pages."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag those in the held-out fold."""
    return _select_predictions(
        quality_model(spark, data_dir).transform(read_documents(spark, data_dir)),
        "quality",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding self-matches.

    Embeddings are quantised in steps of 1/256.
    """
    quantised = F.expr(
        "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL))"
    )
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantised
    )
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's statistics against the quality thresholds for its language and source."""
    verdicts = evaluate_documents(
        read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word span that appears in an earlier document, and return a digest of the remaining words."""
    deduplicated = remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text"), window=50
    )
    normalised_text = F.trim(
        F.regexp_replace(sanitise_text("text"), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document, with the location and wording differences of each match."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "findings"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out fold."""
    return _select_predictions(
        toxicity_model(spark, data_dir).transform(read_documents(spark, data_dir)),
        "toxic",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count at a word 5-gram Jaccard threshold of 0.8."""
    return jaccard_join(read_documents(spark, data_dir), threshold=0.8, n=5)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return the position and checksum of each piece."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a sequence. Token ids are reduced to a checksum to avoid shuffling them."""
    rules = PackingRules()
    pieces = tokenise_into_pieces(
        docs,
        resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER),
        rules.max_tokens,
        END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), rules
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align byte-level and SentencePiece tokens per document, and report support for pairs with the same end offset."""
    paths = [
        resolve_tokenizer_path(tokenizer_dir, name)
        for name in (BYTE_TOKENIZER, PIECE_MODEL)
    ]
    size_cols = {"n_a": "ids_a", "n_b": "ids_b", "n_groups": "group_ends"}
    output_cols = [*size_cols.values(), "notation", "linked_ids"]
    alignments = align_tokens(
        read_documents(spark, data_dir), *paths, "same_end", output_cols
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size({array_col})) AS {name}"
            for name, array_col in size_cols.items()
        ),
        "if(notation = '', '', sha2(notation, 256)) AS groups_sha256",
        "linked_ids",
    )
    return with_link_support(alignments).select(
        "doc_id", *size_cols, *SUPPORT_COLUMNS, "groups_sha256"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced to within one row, and return each document's size and checksum."""
    content_sql = "coalesce(binary(text), X'')"
    manifest = read_documents(spark, data_dir).selectExpr(
        "doc_id",
        f"octet_length({content_sql}) + {ID_BYTES}L AS size",
        f"crc32({content_sql}) AS text_crc32",
    )
    return assign_shards(manifest, N_SHARDS).selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def summarise_shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return statistics for each prefix trie node, with a digest of the ids of conversations that end there."""
    trie = build_trie(turns, conversations)
    nodes_with_digests = trie.nodes.join(
        compute_id_digests(trie.ends, "node", "conv_id"), "node", "left"
    )
    summary_cols = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    return nodes_with_digests.selectExpr(
        *summary_cols, "coalesce(sha256, sha2('', 256)) AS ends_sha256"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality_model(_load_training_examples(spark, data_dir, "quality"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity_model(_load_training_examples(spark, data_dir, "toxic"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_text_scan(read_table(spark, data_dir, "documents"))


def prepare_text_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, and cap Arrow batch bytes unless the session already sets a limit."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return repartition_small_scan(df)


def build_definition_sql(name: str) -> str:
    """Load the reference DuckDB SQL for a job or one of its steps. It expects views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def resolve_tokenizer_path(directory: str | None, name: str) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_held_out(label: str) -> Column:
    n_folds, fold = HELD_OUT_FOLDS[label]
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _load_training_examples(
    spark: SparkSession, data_dir: str, label: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(label))
    return sample_labelled_texts(read_documents(spark, data_dir), labels, label)


def _select_predictions(scored: DataFrame, label: str) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
