"""A self-join of documents on the Jaccard similarity of their word n-grams."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.llm import candidate_blocks, cliques
from cohortmill.llm.components import connected_components
from cohortmill.llm.frames import (
    column,
    map_text_batches,
    stored,
    sanitise_text,
    with_group_aggregates,
)
from cohortmill.llm.minhash import Banding, signatures, verify_tile
from cohortmill.runtime import materialise, shuffle_partitions


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 192,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
    block_words: int = candidate_blocks.BLOCK_WORDS,
) -> DataFrame:
    """Cluster near-duplicate documents and return `(id_col, class_id, n_links)` for each document.

    Two documents are linked if the Jaccard similarity of their n-gram sets is at least `threshold`.
    `n_links` counts a document's links, and `class_id` is the smallest id in its connected component.
    Candidate pairs share a MinHash band; a pair exactly at the threshold becomes a candidate with
    probability `recall`, and more similar pairs with higher probability. Every link is verified exactly.

    Exact duplicates are compared once. No text is skipped, however large its LSH bucket: texts are verified one
    block pair at a time, and tasks emit only counts and spanning edges. Before that, `cliques` resolves in linear
    time the near duplicates that are provably all linked, and the templated pages that provably are not. Only the
    remainder of a hot bucket, whose pairs fall on both sides of the threshold, has quadratic cost.
    With `count_links=False`, `n_links` is omitted and comparisons within a large cluster are skipped.

    A text of fewer than `n` words is a single n-gram, so it matches only its exact duplicates; null and
    empty texts are duplicates of one another. Ids must be integers. Rows with a null id are dropped,
    and rows sharing an id are treated as one document, using one of their texts. Very long texts are
    not truncated and need tens of bytes of memory per input byte. Empty input produces empty output.
    """
    texts = docs.select(
        column(id_col).cast("bigint"), _text_version(text_col), column(text_col)
    )
    texts = texts.toDF("id", "version", "text").filter("id IS NOT NULL")
    minhashes = _compute_signatures(
        texts, n, Banding.for_recall(threshold, recall, max_hashes), seed
    )
    members = with_group_aggregates(
        minhashes, ["wording"], "id", original=F.min("id"), copies=F.count("*")
    )
    members = materialise(members.select("id", "original", "copies"))
    canonical_docs = minhashes.join(members.filter("id = original"), "id")

    candidates = candidate_blocks.assign_candidate_blocks(canonical_docs, block_words)
    to_verify = texts.join(
        canonical_docs.join(candidates, "id", "left_semi").hint("shuffle_hash"),
        ["id", "version"],
    )
    to_verify = stored(
        to_verify.select("id", "copies", "bands", sanitise_text("text").alias("text"))
    )
    verify = partial(_verified, to_verify, n=n, threshold=threshold)
    if candidates.filter("is_crowded").count() == 0:
        edges = verify(candidate_blocks.find_partner_blocks(candidates))
    else:
        hot_bucket_texts = to_verify.join(
            candidates.filter("is_crowded").select("id", "block").hint("shuffle_hash"),
            "id",
        )
        independent = cliques.find_independent_sets(hot_bucket_texts, n, threshold)
        if count_links:
            resolved = cliques.find_cliques(
                hot_bucket_texts.join(independent, "id", "left_anti"), n, threshold
            )
        else:
            replicas = candidate_blocks.replicate_hot_bucket_texts(
                candidates.join(independent, "id", "left_anti")
            )
            resolved = connected_components(
                verify(replicas).select("id", "root")
            ).select("node", F.lit(0), "component")
        resolved = resolved.toDF("id", "links", "root")
        regrouped = candidate_blocks.with_resolved_clusters(
            candidates, resolved.drop("links").union(independent), block_words
        )
        # Clusters too small to be marked as settled go through normal verification and must not be counted twice.
        resolved_edges = resolved.join(regrouped.filter("settled"), "id", "left_semi")
        edges = verify(candidate_blocks.find_partner_blocks(regrouped)).union(
            resolved_edges
        )

    degrees = edges.groupBy("id").agg(F.sum("links").alias("links"))
    clusters = materialise(
        connected_components(edges.select("id", "root"))
        .toDF("id", "component")
        .join(degrees, "id")
    )
    # Propagate each canonical document's result to its exact duplicates. The key may be heavily skewed.
    result = members.join(clusters, "id", "left")
    result = with_group_aggregates(
        result, ["original"], "id", class_id=F.min("component"), partners=F.max("links")
    )
    n_links = (
        [(F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links")]
        if count_links
        else []
    )
    return result.select(
        F.col("id").alias(id_col),
        F.coalesce("class_id", "original").alias("class_id"),
        *n_links
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep one row per `jaccard_join` cluster, the one with the smallest id. All rows with a null id are kept."""
    clusters = jaccard_join(
        docs, id_col=id_col, text_col=text_col, count_links=False, **options
    ).toDF("id", "class_id")
    rows = docs.select(
        column(id_col).cast("bigint"), _text_version(text_col), F.struct("*")
    ).toDF("id", "version", "row")
    representatives = rows.join(
        clusters.filter("id = class_id").hint("shuffle_hash"), "id", "left_semi"
    )
    ranked = representatives.withColumn(
        "place", F.row_number().over(Window.partitionBy("id").orderBy("version"))
    )
    return (
        ranked.filter("place = 1")
        .select("row.*")
        .union(docs.filter(column(id_col).isNull()))
    )


def _text_version(text_col: str) -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(column(text_col))


def _compute_signatures(
    texts: DataFrame, n: int, banding: Banding, seed: int
) -> DataFrame:
    """Return one row per id with the MinHash signature of its text."""
    signature_fn = partial(signatures, n=n, banding=banding, seed=seed)
    signature = map_text_batches(
        lambda: signature_fn, "wording binary, size bigint, bands array<bigint>", "text"
    )
    minhashes = texts.select("id", "version", signature.alias("signature"))
    deduped = minhashes.groupBy("id").agg(
        F.min(F.struct("version", "signature")).alias("first")
    )
    return stored(deduped.select("id", "first.version", "first.signature.*"))


def _verified(
    texts: DataFrame, placed: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Replicate each text to one tile per (block, partner block) pair, then verify each tile."""
    replicas = texts.join(placed.hint("shuffle_hash"), "id").withColumn(
        "partner", F.explode("partners")
    )
    keyed = replicas.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    tiles = keyed.drop("partner", "partners").repartition(
        shuffle_partitions(texts.sparkSession), "low", "high"
    )
    schema = "id bigint, links bigint, root bigint"
    return materialise(
        tiles.groupBy("low", "high").applyInArrow(
            lambda tile: verify_tile(tile, n, threshold), schema
        )
    )
