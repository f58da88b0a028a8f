"""What the text jobs share: reading tables, running code over Arrow batches, word rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import session
from shopflow.sources import tables

#: Rows handled at a time inside a task; bounds memory whatever the Arrow batch size is.
ROWS_AT_A_TIME = 1000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: one row per text, keyed by ``doc_id``."""
    return tables.read_table(spark, tables_dir, "documents")


def over_batches(df: DataFrame, work: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]],
                 schema: str) -> DataFrame:
    """Run ``work`` in every partition on dicts of column lists; it yields dicts of columns for ``schema``.

    Batches are cut to ``ROWS_AT_A_TIME`` rows, so a task never holds more texts than that.
    """
    session.ship_package(df.sparkSession)
    out = arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[dict[str, list]]:
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                    yield batch.slice(at, ROWS_AT_A_TIME).to_pydict()

        for columns in work(parts()):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow form of a schema written as DDL."""
    return pa.schema([(f.name, _arrow_type(f.dataType.simpleString())) for f in _parse(spark, schema)])


def _parse(spark: SparkSession, schema: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(schema)


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
          "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}


def _arrow_type(name: str) -> pa.DataType:
    return _ARROW[name]


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once as Parquet to the shared folder; compressed, where a checkpoint is not."""
    path = f"{session.run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of a document, ``crc32`` of its id as text modulo ``folds``; fold 1 is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def per_text(spark: SparkSession, work: Callable[[str | None], object], kind: str) -> Callable[[str], Column]:
    """A column function that applies ``work`` to each text, so that a job can keep all columns of its rows."""
    session.ship_package(spark)

    def run(column: pd.Series) -> pd.Series:
        return pd.Series([work(t) for t in column], dtype=object)

    return F.pandas_udf(run, kind)
