"""Helpers shared by the text operators: reading documents, Arrow mapping, let-bindings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root
from tarmac.sources.tables import table_path

#: Texts are handed to Python functions in slices of about this many characters, so a task
#: holds the working memory of one slice however long its partition is.
SLICE_CHARS = 4_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One corpus table of a data folder, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def ids_and_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns the operators need, under fixed names; a null text counts as empty."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into slices of bounded text size; each comes with its texts as a list."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        start = size = 0
        for row, length in enumerate(lengths):
            if size and size + (length or 0) > SLICE_CHARS:
                part = batch.slice(start, row - start)
                yield part, part.column(column).to_pylist()
                start, size = row, 0
            size += length or 0
        if start < batch.num_rows:
            part = batch.slice(start)
            yield part, part.column(column).to_pylist()


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it in lambdas."""
    return F.transform(F.array(value), body)[0]
