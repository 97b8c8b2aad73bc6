"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.sql import quoted
from cohortmill.llm.arrays import iter_text_slices
from cohortmill.llm.memory import release_memory
from cohortmill.operators.joins import lookup
from cohortmill.sources.workspace import Workspace

# The salts used by a group are tracked in a bitmask that must fit in one long.
N_SALTS = 64


def column(name: str) -> Column:
    return F.col(quoted(name))


def sanitise_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def map_text_batches(
    make_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    text_col: str,
) -> Column:
    """Apply an Arrow UDF to size-bounded batches of whole texts. Each task calls `make_fn` to build its function."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        batch_fn = make_fn()
        yield from (
            batch_fn(texts[text_slice])
            for texts in batches
            for text_slice in iter_text_slices(texts)
        )
        # Free memory, since this worker may now sit idle while others are still busy.
        del batch_fn
        release_memory()

    # Marking the UDF nondeterministic stops the optimiser from copying it into a filter and evaluating it twice.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitise_text(text_col)
    )


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_work{i}") not in existing_names)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column."""
    name = unused_column_name(df)
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def with_lookup(
    df: DataFrame, name: str, table: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join `table` on `keys`, adding its non-key columns as the struct `name` (null for unmatched rows).

    The table is broadcast if its measured size is small enough; otherwise the join splits hot keys.
    """
    left = df.select(
        F.struct("*").alias("row"), *(expr.alias(key) for key, expr in keys.items())
    )
    right = table.select(
        *keys,
        F.struct(*(column(c) for c in table.columns if c not in keys)).alias("found"),
    )
    return lookup(left, right, list(keys)).select("row.*", F.col("found").alias(name))


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to the shared workspace and read it back. For large tables this is smaller than a checkpoint."""
    return Workspace(df.sparkSession).write("table", df)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy the aggregate condition `having`.

    Unlike a window, this never needs a whole group in one partition. Partial aggregation runs
    before the shuffle, and rows are salted by `salt_by` for the join back, which
    adaptive query execution can split further. A group's aggregates are replicated
    only for the salts its rows use. Rows with a null key are dropped.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(N_SALTS)).cast("int")
    )
    groups = salted.groupBy(*keys).agg(
        F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
        (F.lit(True) if having is None else having).alias("wanted"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    used_salts = F.expr(
        f"explode(filter(sequence(0, {N_SALTS - 1}), salt -> getbit(salts, salt) = 1)) AS salt"
    )
    return salted.join(
        groups.filter("wanted").select(*keys, *aggregates, used_salts), [*keys, "salt"]
    ).drop("salt")
