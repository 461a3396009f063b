"""Adding results to rows of any shape without shuffling them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ferrule.llm import arrays


def annotate(docs: DataFrame, result: str, find: Callable[[pa.RecordBatch, arrays.Texts], dict]) -> DataFrame:
    """``docs`` as a struct column ``doc``, beside the columns that ``find`` makes of its
    text. The struct keeps the caller's columns apart from new ones of the same name.
    ``result`` is the schema of the new columns; ``find`` gives each as one array."""
    made = StructType.fromDDL(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in arrays.slices(batches, "text"):
            found = find(batch, texts)
            columns = [found[f.name] if isinstance(found[f.name], pa.Array) else pa.array(found[f.name], to_arrow_type(f.dataType)) for f in made]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], names=["doc", *made.names])

    rows = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["doc"], *made]))


def remainder(name: str, of: int):
    """The CRC-32 of an id's decimal text, modulo ``of``: a fixed split into folds."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % of
