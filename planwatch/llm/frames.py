"""Running numpy code over whole text columns, and cutting lineage on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from planwatch.llm.words import text_slices
from planwatch.session import new_run_dir

# Takes the UTF-8 bytes of some whole texts end to end and each text's offset; returns new columns.
TextFunction = Callable[[np.ndarray, np.ndarray], list]


def annotate(docs: DataFrame, setup: Callable[[], TextFunction], fields: str,
             keep: list[str] | None = None) -> DataFrame:
    """Add the columns of ``fields`` (DDL), computed from the ``text`` column, to every row.

    ``setup`` runs once per task and returns the function that computes the columns. ``keep``
    names the input columns to return (default: all). An input column named like a new one is
    replaced. A null text counts as empty.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                old = [rows.column(rows.schema.get_field_index(c)) for c in kept]
                columns = old + list(compute(data, offsets))
                yield pa.RecordBatch.from_arrays(
                    [_typed(c, f.type) for c, f in zip(columns, arrow, strict=True)], names=arrow.names)

    source = docs.select(*(f"`{c}`" for c in kept + ["text"] * ("text" not in kept)))
    return source.mapInArrow(run, schema)


def _typed(column, kind: pa.DataType) -> pa.Array:
    if isinstance(column, pa.Array):
        return column if column.type == kind else column.cast(kind)
    return pa.array(column, type=kind)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and continue from what was written.

    Later steps read the rows instead of computing them again, also after an executor is lost.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{label}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
