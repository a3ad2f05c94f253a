"""Reading the text tables and walking over texts inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts of one Arrow batch are handled in runs of at most this many bytes (or one text).
RUN_BYTES = 8 << 20


def read_texts(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the two columns that most operators read, so that no other column can clash."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))


def remainder_of_id(modulus: int) -> Column:
    """crc32 of the document id as text, modulo ``modulus``: a fixed split into folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; missing texts are empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def runs(batch: pa.RecordBatch, column: str = "text", most: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of bounded text, so that arrays over its characters stay small."""
    sizes = [len(value or b"") for value in batch.column(column).cast(pa.binary()).to_pylist()]
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)
