"""Helpers shared by the training-data operators: saved intermediates, hashed draws, name clashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.session import new_work_dir
from chatlens.sources.tables import table_path

# A word is a run of anything but ASCII white space (tab to carriage return, and space).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_ROWS = 2000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: executors that are lost later cost a re-read, not a
    recomputation, and several consumers share one computation.  Readers also
    see the true size of the table, so small ones are broadcast without a hint.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same frame, after bounding the Arrow batches in which its session hands rows to Python.

    Texts run from a word to megabytes, so the default of 10,000 rows a batch
    would cost each worker, and the executor beside it, hundreds of megabytes.
    """
    conf = texts.sparkSession.conf
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return texts


def read(spark, base_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, name))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def unit_draw(*cols: Column, seed: int) -> Column:
    """A reproducible uniform draw in the open interval (0, 1), from a hash of ``cols``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12).cast("double")
    return (bits + 0.5) / F.lit(float(2 ** 52))


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns that an operator is about to add, in whatever case they are spelled."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
