"""Blocking of texts that share MinHash bands, so candidate pairs can be verified without being materialised.

Texts are bucketed by `home`, the minimum id they share a band with. Most candidate pairs then fall
within one block, and each text is shuffled once instead of once per band. A hot bucket, one too large for
a single block, is split. Each task verifies a tile: one block, or one block against another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.frames import with_group_aggregates
from cohortmill.runtime import materialise

# Target block size in words. Each text counts as at least MIN_WORDS, which bounds the number of texts per block.
BLOCK_WORDS = 1 << 17
MIN_WORDS = 256
# A band is hot if its texts could fill more than this fraction of a block.
HOT_BUCKET_FRACTION = 1 / 4


def assign_candidate_blocks(signatures_df: DataFrame, block_words: int) -> DataFrame:
    """Return the texts that share a band with another text, with their `shared` bands, `block` and `is_crowded` flag."""
    bands_df = signatures_df.select("id", F.explode("bands").alias("band"))
    is_hot = F.count("*") > HOT_BUCKET_FRACTION * block_words / MIN_WORDS
    shared_bands_df = with_group_aggregates(
        bands_df, ["band"], "id", F.count("*") > 1, first=F.min("id"), is_crowded=is_hot
    )
    buckets_df = shared_bands_df.groupBy("id").agg(
        F.min("first").alias("home"),
        F.collect_list("band").alias("shared"),
        F.max("is_crowded").alias("is_crowded"),
    )
    sized_df = materialise(buckets_df.join(signatures_df.select("id", "size"), "id"))
    candidates_df = with_group_aggregates(
        sized_df, ["home"], "id", n_parts=_num_splits(block_words)
    )
    return materialise(
        _assign_blocks_by_hash(candidates_df.withColumn("settled", F.lit(False)))
    )


def replicate_hot_bucket_texts(candidates_df: DataFrame) -> DataFrame:
    """Replicate each text in a hot bucket to two independently salted blocks of that bucket.

    Links found within those blocks connect nearly all of a large cluster.
    """
    blocks = [
        F.xxhash64(
            "home", F.lit(salt), F.pmod(F.xxhash64("id", F.lit(salt)), "n_parts")
        )
        for salt in (1, 2)
    ]
    replicated_df = candidates_df.filter("n_parts > 1").select(
        "id", F.explode(F.array(*blocks)).alias("block")
    )
    return replicated_df.withColumn("partners", F.array("block"))


def with_resolved_clusters(
    candidates_df: DataFrame, clusters_df: DataFrame, block_words: int
) -> DataFrame:
    """Move each cluster or clique larger than a block to dedicated blocks, which need not be compared with each other."""
    members_df = candidates_df.select("id", "size").join(
        clusters_df.toDF("id", "known"), "id"
    )
    n_parts = _num_splits(block_words)
    oversized_df = with_group_aggregates(
        members_df, ["known"], "id", having=n_parts > 1, known_parts=n_parts
    ).drop("size")
    updates = {
        "settled": F.col("known").isNotNull(),
        "home": F.coalesce("known", "home"),
        "n_parts": F.coalesce("known_parts", "n_parts"),
    }
    return materialise(
        _assign_blocks_by_hash(
            candidates_df.join(oversized_df, "id", "left")
            .withColumns(updates)
            .select(*candidates_df.columns)
        )
    )


def find_partner_blocks(candidates_df: DataFrame) -> DataFrame:
    """Return `(id, block, partners)`: the blocks containing each text's candidates outside its own resolved cluster."""
    is_resolved = F.col("settled")
    group_key = F.when(is_resolved, F.col("home")).otherwise(F.col("block"))
    cross_group_df = with_group_aggregates(
        candidates_df.withColumn("band", F.explode("shared")),
        ["band"],
        "id",
        having=F.min(group_key) < F.max(group_key),
        blocks=F.collect_set(F.when(~is_resolved, F.col("block"))),
        classes=F.collect_set(F.when(is_resolved, F.struct("home", "n_parts"))),
    )
    union_aggs = (
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in ("blocks", "classes")
    )

    def get_cluster_blocks(cluster: Column) -> Column:
        parts = F.sequence(F.lit(0), cluster["n_parts"] - 1)
        return F.transform(
            parts, lambda part: _block(cluster["home"], F.lit(True), part)
        )

    other_clusters = F.filter(
        "classes", lambda cluster: ~is_resolved | (cluster["home"] != F.col("home"))
    )
    partners = F.concat(
        "blocks", F.flatten(F.transform(other_clusters, get_cluster_blocks))
    )
    default_partners = F.when(~is_resolved, F.array("block"))
    joined_df = candidates_df.join(
        cross_group_df.groupBy("id").agg(*union_aggs), "id", "left"
    )
    return joined_df.select(
        "id", "block", F.coalesce(partners, default_partners).alias("partners")
    )


def _num_splits(block_words: int) -> Column:
    return F.ceil(F.sum(F.greatest("size", F.lit(MIN_WORDS))) / block_words)


def _block(bucket: Column, is_resolved: Column, part: Column) -> Column:
    return F.xxhash64(bucket, is_resolved, part)


def _assign_blocks_by_hash(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "block",
        _block(F.col("home"), F.col("settled"), F.pmod(F.xxhash64("id"), "n_parts")),
    )
