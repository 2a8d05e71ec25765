"""Running vectorised Python over text columns, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.llm import arrays
from erario.operators.projection import unique_column_name
from erario.operators.skew import lookup_join
from erario.sources.workspace import ship_package

# Small enough that the arrays made from a portion stay in the processor's cache.
CHUNK_BYTES = 1 << 19
# What a row counts for besides its text, so that a portion of empty texts is bounded too.
ROW_BYTES = 64
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def configure_session(spark: SparkSession) -> None:
    """Send the library to the executors, and keep Arrow batches small unless the session says.

    Spark's default lets a batch of long texts reach 64 MB, of which every task holds several copies
    outside the heap. Plans run after their operator has returned, so the setting stays.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_text(name: str = "text") -> Column:
    """A text column with null as the empty text, and U+FFFD for bytes that are not UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def document_key() -> Column:
    """Tells documents apart even where ids are null or repeated. Repeated rows share a key."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"))


def iter_chunks(
    texts: pa.Array, *others: pa.Array, n_bytes: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Cut a column of texts, and columns beside it, into portions of about ``n_bytes``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    for rows in arrays.chunk_slices(sizes, n_bytes):
        yield [column[rows] for column in (texts, *others)]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema in DDL."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    """The columns under the names and types of a layout."""
    typed = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, layout, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed, schema=layout)


def with_computed(
    rows: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Add the columns that ``compute`` makes of portions of the inputs, the first being a text."""
    layout = ddl_to_arrow_schema(schema)

    def run(*columns):
        parts = (
            to_record_batch(compute(*part), layout) for part in iter_chunks(*columns)
        )
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    run.__name__ = compute.__name__
    configure_session(rows.sparkSession)
    # Without the mark, a filter on the results would be pushed down and compute them twice.
    computed = F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()
    result = unique_column_name(rows, "result")
    fields = {name: F.col(result)[name] for name in layout.names}
    return rows.withColumn(result, computed(*inputs)).withColumns(fields).drop(result)


def flat_map_chunks(
    inputs: DataFrame, produce: Callable[..., Columns], schema: str
) -> DataFrame:
    """The rows that ``produce`` makes of portions of the inputs, whose first column is a text."""
    layout = ddl_to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for part in iter_chunks(*batch.columns):
                yield to_record_batch(produce(*part), layout)

    run.__name__ = produce.__name__
    return map_batches(inputs, run, schema)


def map_batches(
    rows: DataFrame, run: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that needs this library on the executors."""
    configure_session(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def join_lookup(rows: DataFrame, key: Column, table: DataFrame, name: str) -> DataFrame:
    """Add as ``name`` what a table of unique keys and values holds for each row's key, or null.

    The table is broadcast if its measured size allows that. Otherwise hot keys are salted.
    """
    on = unique_column_name(rows, "key")
    keyed = rows.withColumn(on, key).drop(name)
    return lookup_join(keyed, table.toDF(on, name), [on]).drop(on)


def to_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """A column of lists of structs."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
