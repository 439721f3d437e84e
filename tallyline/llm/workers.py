"""Helpers for running this package's kernels in Spark's Python workers."""

import io
import os
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tallyline
from tallyline.llm.kernels.arrays import slice_texts
from tallyline.sources import files
from tallyline.sources.workspace import get_shared_dir

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this library to the workers so they can import it without having it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(tallyline.__file__).parent
        # If the library was imported from an archive, the workers already have that archive.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = files.join_path(
                get_shared_dir(spark), f"tallyline-{uuid.uuid4().hex}.zip"
            )
            files.write_bytes(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], dict], schema_ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF mapping non-null texts to structs. ``kernel`` computes the fields per small slice of texts."""
    ship_package(spark)
    return_type = StructType.fromDDL(schema_ddl)
    schema = pa.schema(to_arrow_type(return_type))

    def apply_kernel(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(kernel(texts[part])).select(schema.names).cast(schema)
            for part in slice_texts(texts)
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    def apply_and_release(texts: pa.Array) -> pa.Array:
        # Arrow's allocator would otherwise retain several batches' worth of freed memory in every worker.
        pa.default_memory_pool().release_unused()
        results = apply_kernel(texts)
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(apply_and_release, return_type)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file as text. A bare file name is resolved against the TOKENIZER_DIR environment variable."""
    if "/" not in path:
        path = files.join_path(os.environ[TOKENIZER_DIR_VARIABLE], path)
    return (
        files.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
