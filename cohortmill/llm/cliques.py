"""Find sets of texts whose pairs are all above or all below a Jaccard threshold, without pairwise comparison.

Each text's full n-gram set is compared with its hot bucket once. The bounds hold for every pair, so no link is missed.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.arrays import to_list_array
from cohortmill.llm.frames import map_text_batches, with_group_aggregates
from cohortmill.llm.minhash import ngram_hashes
from cohortmill.runtime import materialise, shuffle_partitions

# Texts within this margin of a bound fall back to pairwise comparison, which may round differently.
_MARGIN = 1e-9


def find_independent_sets(texts_df: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return `(id, root)` for texts with no links among them, such as pages from one template.

    `root` is their minimum id. N-grams unique to a text add to every union and to no intersection. If two texts each
    have more than (1 - threshold) / (2 * threshold) unique n-grams per non-unique one, they fall below the threshold.
    """
    hashes = map_text_batches(
        lambda: lambda batch: to_list_array(*ngram_hashes(batch, n)),
        "array<bigint>",
        "text",
    )
    ngrams_df = texts_df.select("id", hashes.alias("grams")).select(
        "id", F.size("grams").alias("size"), F.explode("grams")
    )
    doc_freq_df = ngrams_df.groupBy("col").agg(
        F.count("*").alias("n"), F.min("id").alias("id"), F.min("size").alias("size")
    )
    unique_counts_df = doc_freq_df.filter("n = 1").groupBy("id", "size").count()
    min_unique = (F.col("size") - F.col("count")) * (
        (1 - threshold) / (2 * threshold) + _MARGIN
    )
    independent_df = materialise(
        unique_counts_df.filter(F.col("count") > min_unique).select("id")
    )
    return independent_df.withColumn(
        "root", F.lit(independent_df.agg(F.min("id")).first()[0]).cast("bigint")
    )


def find_cliques(texts_df: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return `(id, links, root)` for texts that are linked to every other text with the same `root`.

    `links` is the number of documents that those other texts represent.

    `texts_df` needs a `block` of bounded size and a `copies` count. A block's consensus is the set of n-grams found
    in a majority of its texts, and all blocks of a hot bucket of near-duplicates have the same one. The intersection
    of two texts is at least the consensus minus what either lacks, and their union is at most the consensus plus
    what either adds. They are therefore linked if each deviates little from the consensus.
    """

    def filter_near_consensus(block: pa.Table) -> pa.Table:
        block = block.take(np.unique(block["id"].to_numpy(), return_index=True)[1])
        ngrams, offsets = ngram_hashes(block["text"].combine_chunks(), n)
        values, inverse, counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        is_majority = 2 * counts > len(block)
        consensus = values[is_majority]
        overlap = np.add.reduceat(is_majority[inverse], offsets[:-1], dtype=np.int64)
        deviation = len(consensus) - overlap + threshold * (np.diff(offsets) - overlap)
        members = block.select(["id", "copies"]).filter(
            deviation < len(consensus) * ((1 - threshold) / 2 - _MARGIN)
        )
        return members.append_column(
            "consensus", pa.repeat(xxhash.xxh3_128_digest(consensus), len(members))
        )

    blocks_df = texts_df.select("id", "copies", "text", "block").repartition(
        shuffle_partitions(texts_df.sparkSession), "block"
    )
    members_df = materialise(
        blocks_df.groupBy("block").applyInArrow(
            filter_near_consensus, "id long, copies long, consensus binary"
        )
    )
    cliques_df = with_group_aggregates(
        members_df, ["consensus"], "id", root=F.min("id"), total=F.sum("copies")
    )
    return materialise(cliques_df.selectExpr("id", "total - copies AS links", "root"))
