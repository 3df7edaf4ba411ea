"""Helpers shared by the text operators: reading documents and walking over them in bounded batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.session import scratch_dir
from playlake.sources.tables import read_table

# The characters that the line and word operators treat as white space.
ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BATCH_CHARS = 1_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written as a table of its own in the shared folder and read again: computed once, safe from lost executors.

    Parquet is written and read in groups of rows. Where a single row takes megabytes, ``rows_at_once`` limits how many
    of them a task holds.
    """
    path = scratch_dir(df.sparkSession, name)
    write = df.write.option("compression", "zstd")
    if rows_at_once:
        write = write.option("parquet.block.row.count.limit", rows_at_once)
    write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with new texts, the character count following where the table carries one."""
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows of about ``most`` bytes of text (one row at least)."""
    for batch in batches:
        start, size = 0, 0
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        for row, n in enumerate(sizes):
            if row > start and size + (n or 0) > most:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += n or 0
        if batch.num_rows > start:
            yield batch.slice(start)


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Walk numeric batches sorted by their first column; yield the other columns of each key that has
    more than one row, holding one key at a time."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        key = columns[0]
        if not len(key):
            continue
        cuts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                yield [c[a:b] for c in columns[1:]]
        rest = [c[cuts[-1]:] for c in columns]
    if rest is not None and len(rest[0]) > 1:
        yield rest[1:]
