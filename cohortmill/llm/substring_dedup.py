"""Removing passages that an earlier document already holds, found by relative Lempel-Ziv parsing."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.llm.arrays import to_struct_array, iter_text_slices
from cohortmill.llm.block_index import KEY_COLUMNS, BlockIndex
from cohortmill.llm.frames import column, with_group_aggregates
from cohortmill.llm.lempel_ziv import ReferenceBlock
from cohortmill.llm.words import split_words
from cohortmill.runtime import shuffle_partitions

OUTPUT_COLUMNS = ("n_words", "n_removed", "spans")
# A block that more passages or more words than this are parsed against is sent to several tasks.
PASSAGES_PER_TASK = 1000
WORDS_PER_TASK = 250_000

_SPAN_SCHEMA = "start int, stop int, source_id bigint, source_start int"
_EXCERPT_SCHEMA = (
    "tile struct<id: bigint, version: int, block: int, part: bigint>, is_reference boolean,"
    " id bigint, version int, start int, words binary"
)
_ROWS_PER_BATCH = 512


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_words: int = 1024,
) -> DataFrame:
    """Cut from each text every word in a run of `window` words that a document with a smaller id holds too.

    Adds `n_words` (before the cut), `n_removed` and `spans`: the long factors as ranges
    of words, each with the document and word that it was copied from. Spans may overlap.
    Runs are judged on the input, word for word, and the rest of a text keeps its layout.

    A null text stays null. Ids are integers. Rows with the same id do not count
    against each other, and a row with a null id neither loses words nor costs another any. A very long text
    is indexed whole, in some tens of bytes of memory for each of its own. An empty table stays empty.
    """
    if min(window, block_words) < 1:
        raise ValueError("The window and the blocks must hold at least one word.")
    carried = docs.drop(*OUTPUT_COLUMNS)
    text = F.make_valid_utf8(column(text_col).cast("string"))
    others = F.struct(*(column(name) for name in carried.columns if name != text_col))
    rows = carried.select(
        column(id_col).cast("bigint"), F.hash(column(text_col)), text, others
    )
    rows = rows.toDF(*KEY_COLUMNS, "text", "others")
    # Three steps join the texts by their key. All take every column, so they share one shuffle.
    texts = rows.where("id IS NOT NULL")

    factors = _compute_factors(texts, BlockIndex(window, block_words))
    span = F.struct("start", "stop", "source_id", "source_start")
    spans = factors.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    marked = texts.join(spans.hint("shuffle_hash"), KEY_COLUMNS, "left")
    marked = marked.unionByName(rows.where("id IS NULL"), allowMissingColumns=True)
    marked = marked.withColumn("spans", F.coalesce("spans", F.array()))
    cut = marked.withColumn(
        "cut",
        F.arrow_udf(
            _remove_spans_from_batches, "text string, n_words bigint, n_removed bigint"
        )("text", "spans"),
    )
    kept = [
        (F.col("cut.text") if name == text_col else F.col("others")[name]).alias(name)
        for name in carried.columns
    ]
    return cut.select(*kept, "cut.n_words", "cut.n_removed", "spans")


def _compute_factors(texts: DataFrame, index: BlockIndex) -> DataFrame:
    """Bring each reference block together with the passages routed to it, and parse those."""
    n_tasks = shuffle_partitions(texts.sparkSession)
    load = F.greatest(
        F.count("*") / PASSAGES_PER_TASK,
        F.sum(F.col("stop") - F.col("start")) / WORDS_PER_TASK,
    )
    routes = with_group_aggregates(
        index.routes(texts),
        ["source"],
        "id",
        n_parts=F.least(F.ceil(load), F.lit(n_tasks)),
    )
    tile = F.col("source").withField(
        "part", F.pmod(F.xxhash64("start", "id"), "n_parts")
    )
    first_word = F.col("source.block") * index.block_words
    block_end = first_word + (index.block_words + index.window - 1)
    passage = F.struct(
        *KEY_COLUMNS, "start", "stop", F.lit(False).alias("is_reference")
    )
    block = F.struct(
        *(F.col("source")[name].alias(name) for name in KEY_COLUMNS),
        first_word.alias("start"),
        block_end.alias("stop"),
        F.lit(True).alias("is_reference"),
    )
    requests = routes.select(tile.alias("tile"), F.inline(F.array(passage, block)))
    request = F.struct("tile", "is_reference", "start", "stop")
    wanted = requests.groupBy(*KEY_COLUMNS).agg(F.collect_set(request).alias("wanted"))
    excerpts = _map_rows(
        texts.join(wanted.hint("shuffle_hash"), KEY_COLUMNS),
        _extract_excerpts,
        _EXCERPT_SCHEMA,
    )
    ordered = excerpts.repartition(n_tasks, "tile").sortWithinPartitions(
        "tile", F.desc("is_reference")
    )
    parse = partial(_factorise_tiles, window=index.window)
    return _map_rows(
        ordered.drop("tile"), parse, f"id bigint, version int, {_SPAN_SCHEMA}"
    )


def _map_rows(df: DataFrame, function, schema: str) -> DataFrame:
    """`mapInArrow` for a function that yields rows, which leave in batches of bounded size."""
    struct = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(struct))

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(function(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(in_batches, struct)


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row, text in zip(
            batch.select([*KEY_COLUMNS, "wanted"]).to_pylist(), batch["text"]
        ):
            words = text.as_buffer().to_pybytes().split()
            for part in row["wanted"]:
                excerpt = b" ".join(words[part["start"] : part["stop"]])
                yield part["tile"], part["is_reference"], row["id"], row[
                    "version"
                ], part["start"], excerpt


def _factorise_tiles(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """The rows of a tile follow its reference block, so only one block is held at a time."""
    for batch in batches:
        for row, excerpt in zip(
            batch.drop_columns("words").to_pylist(), batch["words"]
        ):
            words = excerpt.as_py().split()
            if row["is_reference"]:
                block, source = ReferenceBlock(words), row
                continue
            for factor in block.long_factors(words, window):
                start = row["start"] + factor.start
                origin = source["start"] + factor.source
                yield row["id"], row["version"], start, start + factor.length, source[
                    "id"
                ], origin


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for all_texts, all_spans in batches:
        for part in iter_text_slices(all_texts):
            texts = all_texts[part].cast(pa.binary()).to_pylist()
            n_removed = np.zeros(len(texts), np.int64)
            for i, spans in enumerate(all_spans[part].to_pylist()):
                if spans:
                    texts[i], n_removed[i] = _remove_spans(texts[i], spans)
            n_words = np.diff(split_words(all_texts[part]).bounds)
            yield to_struct_array(
                text=pa.array(texts, pa.string()), n_words=n_words, n_removed=n_removed
            )


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The text without the words of the spans and the white space after each, and the number of those words."""
    data = np.frombuffer(text, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts = np.flatnonzero(~is_space & np.append(True, is_space[:-1]))
    kept = np.ones(len(starts), bool)
    for span in spans:
        kept[span["start"] : span["stop"]] = False
    kept_bytes = np.repeat(
        np.append(True, kept), np.diff(starts, prepend=0, append=len(data))
    )
    return data[kept_bytes].tobytes(), len(kept) - np.count_nonzero(kept)
