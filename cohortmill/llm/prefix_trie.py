"""Prefix trie over conversation turns, used to measure the tokens that prefix sharing would save."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.llm.frames import column, stored, with_group_aggregates
from cohortmill.llm.tree_contraction import subtree_totals
from cohortmill.operators.joins import lookup
from cohortmill.operators.ordering import with_running_totals
from cohortmill.runtime import materialise

# If any conversation has more turns than this, use range partitioning so that a conversation can span several tasks.
TURNS_PER_TASK = 100_000
# A prefix is identified by the sum of its turns' 128-bit hashes, summed in 32-bit parts to avoid overflow.
_HASH_PARTS = range(4)


class TurnColumns(NamedTuple):
    """Column names of the input turns table."""

    conv_id: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


class Trie(NamedTuple):
    """The trie nodes and each conversation's terminal node, as `(conv_id, node)`."""

    nodes: DataFrame
    ends: DataFrame


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = count_words,
    names: TurnColumns = TurnColumns(),
    turns_per_task: int = TURNS_PER_TASK,
) -> Trie:
    """Build a trie with one node per distinct prefix of turns, compared by role and text. The root is the empty prefix.

        node, parent                128-bit prefix keys; the root's parent is null
        conv_id, parent_conv_id     minimum id among the conversations that start with each prefix
        depth, n_tokens             number of turns, and `count_tokens` of the last turn's text
        n_convs, n_children         number of conversations with the prefix, and number of child nodes
        n_leaves, saved_tokens      subtree totals: leaf count, and sum of `(n_convs - 1) * n_tokens`

    `conversations` may supply additional ids; those without turns belong only to the root. Turns are ordered
    as in `number_turns`, and no other column is read. With no conversations the trie is empty. Texts of any
    length are reduced map-side to a digest and a token count. Conversation counts are partially aggregated
    before the shuffle, and the number of steps grows only logarithmically with conversation length.
    """
    prefixes = _with_prefix_keys(turns, count_tokens, names, turns_per_task)
    id_dfs = [
        df.select(column(names.conv_id).alias("conv_id"))
        for df in (turns, conversations or turns)
    ]
    root_cols = {
        "depth": F.lit(0),
        "n_tokens": F.lit(0),
        "node": _prefix_key([F.lit(0) for _ in _HASH_PARTS]),
    }
    roots = id_dfs[0].union(id_dfs[1]).dropna().distinct().withColumns(root_cols)
    prefixes = stored(prefixes.unionByName(roots, allowMissingColumns=True))

    node_stats = prefixes.groupBy("node", "parent", "depth", "n_tokens").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    child_counts = node_stats.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = stored(
        node_stats.join(child_counts, "node", "left").fillna(0, "n_children")
    )

    metrics = {
        "n_leaves": F.col("n_children") == 0,
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_tokens"),
    }
    with_totals = _with_parent_min_member(nodes).join(
        subtree_totals(nodes.withColumns(metrics), list(metrics)), "node"
    )
    output_cols = [
        "node",
        "parent",
        "conv_id",
        "parent_conv_id",
        "depth",
        "n_tokens",
        "n_convs",
        "n_children",
        *metrics,
    ]
    return Trie(
        with_totals.select(*output_cols),
        prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")),
    )


def number_turns(
    turns: DataFrame,
    names: TurnColumns = TurnColumns(),
    turns_per_task: int = TURNS_PER_TASK,
) -> DataFrame:
    """Return `(conv_id, depth, role, text)`, numbering each conversation's turns from 1 in turn order, nulls first.

    A null role or text becomes an empty string. Ties on turn number are broken by role and then
    text, and duplicate rows count as separate turns. Rows with a null conversation id are dropped.
    """
    keyed, add_running_totals = _order_turns(turns, names, turns_per_task)
    return add_running_totals(keyed, {"depth": "one"}).select(
        "conv_id", "depth", "role", "text"
    )


def _order_turns(
    turns: DataFrame, names: TurnColumns, turns_per_task: int
) -> tuple[DataFrame, Callable]:
    """Return the turns with their sort keys, and a function that adds running totals within each conversation."""
    content = [
        F.coalesce(column(name).cast("string"), F.lit(""))
        for name in (names.role, names.text)
    ]
    rows = (
        turns.select(column(names.conv_id), column(names.turn), *content)
        .toDF(*TurnColumns())
        .dropna(subset="conv_id")
    )
    turn_counts = rows.groupBy("conv_id", "turn").agg(F.count("*").alias("n_tied"))
    conv_stats = turn_counts.groupBy("conv_id").agg(
        F.sum("n_tied").alias("n_turns"), F.max("n_tied").alias("n_tied")
    )
    has_long_conv, has_ties = conv_stats.agg(
        F.max("n_turns") > turns_per_task, F.max("n_tied") > 1
    ).first()

    # Only rows that share a turn number need role and text as a tiebreaker.
    tiebreaker = (
        F.when(F.col("n_tied") > 1, F.struct("role", "text")) if has_ties else F.lit(0)
    )
    if has_ties:
        rows = lookup(
            rows, materialise(turn_counts.filter("n_tied > 1")), ["conv_id", "turn"]
        )

    def add_running_totals(
        df: DataFrame,
        totals: Mapping[str, str],
        order_by: Sequence[str] = ("turn", "tie"),
    ) -> DataFrame:
        if has_long_conv:
            with_row_ids = stored(
                df.withColumn("serial", F.monotonically_increasing_id())
            )
            return with_running_totals(
                with_row_ids, [*order_by, "serial"], totals, ["conv_id"]
            )
        window = (
            Window.partitionBy("conv_id")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: F.sum(source).over(window) for name, source in totals.items()}
        )

    return (
        rows.select(*TurnColumns(), tiebreaker.alias("tie"), F.lit(1).alias("one")),
        add_running_totals,
    )


def _with_prefix_keys(
    turns: DataFrame,
    count_tokens: Callable[[Column], Column],
    names: TurnColumns,
    turns_per_task: int,
) -> DataFrame:
    """Return each turn with its prefix key (`node`) and the previous one (`parent`). Turn hashes include the depth."""
    keyed, add_running_totals = _order_turns(turns, names, turns_per_task)
    digest = F.sha2(
        F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256
    )
    summary_cols = {
        "digest": F.unhex(digest),
        "n_tokens": count_tokens(F.col("text")).cast("bigint"),
    }
    numbered = add_running_totals(
        keyed.withColumns(summary_cols).drop("role", "text"), {"depth": "one"}
    )
    turn_hash = F.sha2(
        F.concat("digest", F.col("depth").cast("string").cast("binary")), 256
    )
    hashed = numbered.select(
        "conv_id", "depth", "n_tokens", turn_hash.alias("hash")
    ).selectExpr(
        "* EXCEPT (hash)",
        *(
            f"bigint(conv(substr(hash, {1 + 8 * i}, 8), 16, 10)) AS part{i}"
            for i in _HASH_PARTS
        ),
    )
    prefix_sums = add_running_totals(
        hashed, {f"sum{i}": f"part{i}" for i in _HASH_PARTS}, ["depth"]
    )
    node = _prefix_key([F.col(f"sum{i}") for i in _HASH_PARTS])
    parent = _prefix_key([F.col(f"sum{i}") - F.col(f"part{i}") for i in _HASH_PARTS])
    return prefix_sums.select(
        "conv_id", "depth", "n_tokens", node.alias("node"), parent.alias("parent")
    )


def _prefix_key(sums: Sequence[Column]) -> Column:
    return F.unhex(
        F.substring(
            F.sha2(F.concat_ws(",", *(part.cast("string") for part in sums)), 256),
            1,
            32,
        )
    )


def _with_parent_min_member(nodes: DataFrame) -> DataFrame:
    """Add `parent_conv_id`, the minimum `conv_id` over the parent and its children. Handles any fan-out."""
    exploded = nodes.select(
        "*", F.posexplode(F.array("parent", "node")).alias("is_head", "family")
    )
    keyed = exploded.withColumn("family", F.coalesce("family", "node"))
    with_min = with_group_aggregates(
        keyed, ["family"], "node", least=F.min("conv_id")
    ).filter("is_head = 0")
    return with_min.select(
        *nodes.columns,
        F.when(F.col("parent").isNotNull(), F.col("least")).alias("parent_conv_id"),
    )
