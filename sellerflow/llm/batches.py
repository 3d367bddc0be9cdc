"""Running a function over a column batch by batch, and tables kept between steps."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sellerflow.session import new_run_folder


# Rows handed to a function at a time, so that a batch of long texts is not held several times over.
ROWS_AT_ONCE = 512


def save(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` below the shared folder and read them back.

    Later steps then start from files every executor can reach: lineage is cut, a lost
    executor costs only its own tasks, and Spark knows the sizes it joins.
    """
    path = new_run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def some_rows(rows: DataFrame, column: str, size: int, count: int) -> DataFrame:
    """``size`` of the ``count`` rows, the same ones each time, in an order that scatters ``column``.

    Only about twice as many rows are sorted, so collecting the sample costs the same at any size.
    """
    scattered = F.xxhash64(column, F.lit(1))
    few = rows.where(scattered <= min(2**63 - 1, 2**65 * size // max(count, 1) - 2**63))
    return few.orderBy(scattered, column).limit(size)


@lru_cache(maxsize=1)
def resident(make: Callable, *args):
    """``make(*args)``, held by a worker process until another is asked for.

    Spark uses worker processes again from step to step, so what one step has remembered would
    otherwise stay in memory through all later ones. ``resident.cache_clear()`` lets go of it.
    """
    return make(*args)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ROWS_AT_ONCE."""
    return (batch.slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, ROWS_AT_ONCE))


def map_column(
    rows: DataFrame,
    column: str,
    compute: Callable[[list], Sequence[Iterable]],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    default: str | None = "",
) -> DataFrame:
    """One output row per input row: the ``keep`` columns, then what ``compute`` returns.

    ``compute`` gets the values of ``column`` in a batch and returns one sequence per field
    of ``schema``. Only the named columns are read, so further columns of the input, whatever
    their names, do no harm. A null value counts as ``default`` unless that is None.
    """
    value = F.col(column) if default is None else F.coalesce(F.col(column), F.lit(default))
    source = rows.select(*keep, value.alias("_value"))
    out = StructType([source.schema[k] for k in keep] + StructType.fromDDL(schema).fields)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [field.type for field in arrow][len(keep):]
        for part in slices(batches):
            made = compute(part.column(len(keep)).to_pylist())
            columns = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *columns], schema=arrow)

    return source.mapInArrow(run, out)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file in ``folder`` (by default the one TOKENIZER_DIR names).

    It is read once on the driver and travels with the tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
