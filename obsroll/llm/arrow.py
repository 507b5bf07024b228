"""Add columns to a DataFrame from Arrow batches of its own rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows per Arrow batch. Texts can be long, so batches stay small.
BATCH_ROWS = 2000

Maker = Callable[[list[pa.Array]], list[list | pa.Array]]


def add_columns(
    df: DataFrame, inputs: list[str], outputs: str, start: Callable[[], Maker], drop: str | None = None
) -> DataFrame:
    """``df`` with the columns of the DDL text ``outputs``, computed per batch.

    ``start`` runs once in each task and returns the function that turns the
    ``inputs`` arrays of a batch into one array or list per output column.
    Input columns with an output's name are replaced; all others stay, except
    ``drop``, which need not be sent back then.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    added = _parse_datatype_string(outputs)
    gone = {*added.names, drop}
    kept = [f for f in df.schema.fields if f.name not in gone]
    names = [f.name for f in kept]
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            made = make([batch.column(i) for i in inputs])
            made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + made, names=names + added.names)

    return df.mapInArrow(run, StructType(kept + added.fields))


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_pylist()
