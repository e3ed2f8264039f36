"""Helpers for running this package's Python code on executors over size-limited batches of text."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

import doorward
from doorward.llm.arrays import bounded_slices
from doorward.session import new_run_dir

# Processing a slice uses about 40 bytes of memory per byte of text.
SLICE_BYTES = 2**19

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_code(spark: SparkSession) -> None:
    """Distribute the package to the executors so that they can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(doorward.__file__).parent
    is_zip_import = not package_dir.is_dir()
    if sc in _shipped_contexts or is_zip_import:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_run_dir(spark, 'code')}/doorward-{uuid.uuid4().hex}.zip"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path
    )
    stream.write(buffer.getvalue())
    stream.close()
    sc.addPyFile(path)
    _shipped_contexts.add(sc)


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release unused Arrow memory on exit. Workers are reused across tasks and would otherwise stay at peak usage."""
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()


def text_slices(texts: pa.Array) -> list[pa.Array]:
    """Split the array into slices of about ``SLICE_BYTES``, keeping each text intact."""
    return [
        texts[batch_slice]
        for batch_slice in bounded_slices(
            pc.binary_length(texts).to_numpy() + 1, SLICE_BYTES
        )
    ]


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps an array of non-null texts to one value per text."""
    ship_code(spark)

    @F.arrow_udf(from_arrow_type(result_type))
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        with releasing_memory():
            return pa.chunked_array(
                [func(batch) for batch in text_slices(texts)], result_type
            ).combine_chunks()

    return apply_in_batches
