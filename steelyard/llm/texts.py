"""Small helpers that the text operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.session import run_folder

_SAFE_SPACE = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" \s")
#: Bytes of rows that a Python task gets at a time while a table is written. Spark counts only rows by default, so long texts take any memory.
BATCH_BYTES = 8 << 20
#: Settings while a table is written. Its shuffle files go when it is done, not when the driver next collects garbage.
WRITING = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES), "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

#: Folders written so far by the innermost function that removes its tables.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in WRITING}
    try:
        for key, value in WRITING.items():
            conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    if _passing.get() is not None:
        _passing.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_as(name: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Write the table that a function returns, and remove those that it wrote on the way.

    So a long job holds the tables of one step at a time on disk.
    """
    def wrap(make: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(make)
        def run(*args, **kwargs) -> DataFrame:
            outer = _passing.set(own := [])
            try:
                table = make(*args, **kwargs)
            finally:
                _passing.reset(outer)
            result = written(table, name)
            for path in own:
                folder = result.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(result.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
            return result
        return run
    return wrap


def chunks(text: str) -> list[str]:
    """Split a text before every space that a visible character follows.

    Byte-level BPE never joins letters across such a space, so the chunks can
    be encoded one by one and repeat far more often than whole texts.
    """
    parts = _SAFE_SPACE.split(text) if _SPACE_RUN.search(text) else text.split(" ")
    return [parts[0], *[" " + p for p in parts[1:]]]


def slices(batches: Iterator[pd.DataFrame], rows: int = 512) -> Iterator[pd.DataFrame]:
    """Cut batches into slices with whole texts, null texts as empty ones."""
    for batch in batches:
        batch["text"] = [t if isinstance(t, str) else "" for t in batch["text"]]
        for i in range(0, len(batch), rows):
            yield batch.iloc[i:i + rows].reset_index(drop=True)


def held_out(key: str, folds: int, fold: int) -> F.Column:
    """True for the rows of one fold, by the CRC-32 of the key's text; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
