"""Arrow batches of text: run a Python function over whole texts inside Spark tasks.

Texts are handed over as UTF-8 bytes, which need no decoding: ``bytes.split()``
cuts at the ASCII white space 0x20 and 0x09-0x0D, and ``bytes.lower()`` changes
the letters A-Z alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT = "__text"


def column(name: str):
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_bytes(array: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8; a null is an empty text."""
    return [x or b"" for x in array.cast(pa.binary()).to_pylist()]


def map_texts(
    df: DataFrame,
    text_col: str,
    result: str,
    start: Callable[[], Callable[[list[bytes]], Sequence]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per row of ``df``: the columns ``keep``, then those of ``result`` (DDL).

    ``start`` is called once in each task and returns the function that turns
    a list of texts into the lists or arrays of the result columns.  A kept
    column that is named like a result column gives way to it.
    """
    made = StructType.fromDDL(result)
    kept = [c for c in keep if c not in made.names]
    schema = StructType([df.schema[c] for c in kept] + made.fields)
    arrow = to_arrow_schema(schema)
    types = [arrow.field(len(kept) + i).type for i in range(len(made))]
    where = kept.index(text_col) if text_col in kept else len(kept)
    read = [column(c) for c in kept] + [column(text_col).alias(TEXT)] * (where == len(kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            columns = [pa.array(x, type=t) for x, t in zip(function(as_bytes(batch.column(where))), types)]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(kept)] + columns, names=schema.names)

    return df.select(*read).mapInArrow(run, schema)
