"""Read per-file schemas from Parquet footers and cast columns to the library's types.

Spark assumes one schema for all the files it reads together, and merging schemas fails when a
column is an integer in one file and a double in another. The footers are therefore read first.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from railpulse.feeds import TIMESTAMP, DOUBLE, STRING

FILE_COLUMNS_TYPE = "array<struct<name: string, dtype: string>>"

# pandas writes all-null columns with this dtype; they have no data to read.
NULL_DTYPE = "null"

_INTEGER_TYPES = {
    **dict.fromkeys(("int8", "int16", "int32", "uint8", "uint16"), IntegerType()),
    **dict.fromkeys(("int64", "uint32"), LongType()),
    "uint64": DecimalType(20, 0),
}
# Maps each target type to its compatible source dtypes and the Spark type to read each as.
_COMPATIBLE_READ_TYPES = {
    STRING: {"string": STRING, **_INTEGER_TYPES},
    DOUBLE: {
        "double": DOUBLE,
        "float": FloatType(),
        "string": STRING,
        **_INTEGER_TYPES,
    },
    TIMESTAMP: {
        "timestamp_ms": TIMESTAMP,
        "timestamp_us": TIMESTAMP,
        "timestamp_ns": LongType(),
    },
}


def with_footer_metadata(files_df: DataFrame) -> DataFrame:
    """Add `file_columns` and `records` by reading the footer of each `path` on the executors."""

    # These functions are nested so that executors need not have this package installed.
    def normalize_dtype(arrow_type: pa.DataType) -> str:
        if pa.types.is_dictionary(arrow_type):
            return normalize_dtype(arrow_type.value_type)
        if pa.types.is_timestamp(arrow_type):
            return f"timestamp_{arrow_type.unit}"
        return str(arrow_type).removeprefix("large_").removesuffix("_view")

    def read_footer(uri: str, fs_cache: dict) -> dict:
        scheme, host, path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*)", uri
        ).groups("")
        fs_uri = f"{'s3' if scheme == 's3a' else scheme}://{host}/"
        if fs_uri not in fs_cache:
            fs_cache[fs_uri] = FileSystem.from_uri(fs_uri)
        fs, root = fs_cache[fs_uri]
        with fs.open_input_file(root.rstrip("/") + path) as stream:
            try:
                parquet_file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
            except pa.ArrowInvalid as error:
                raise ValueError(f"{uri} is not a Parquet file") from error
        columns = [
            {"name": c.name, "dtype": normalize_dtype(c.type)}
            for c in parquet_file.schema_arrow
        ]
        return {"file_columns": columns, "records": parquet_file.metadata.num_rows}

    footer_type = StructType.fromDDL(
        f"file_columns {FILE_COLUMNS_TYPE}, records bigint"
    )

    @arrow_udf(footer_type)
    def read_footers(uris: pa.Array) -> pa.Array:
        fs_cache: dict = {}
        footers = [read_footer(uri, fs_cache) for uri in uris.to_pylist()]
        return pa.array(footers, to_arrow_type(footer_type))

    return files_df.withColumn("_footer", read_footers("path")).select(
        *files_df.columns, "_footer.*"
    )


def resolve_read_type(target_field: StructField, dtype: str) -> DataType | None:
    """Return the Spark type to read `dtype` as, or None if incompatible with `target_field`."""
    decimal_match = re.fullmatch(r"decimal\d+\((\d+), (\d+)\)", dtype)
    if decimal_match and target_field.dataType == DOUBLE:
        return DecimalType(*map(int, decimal_match.groups()))
    return _COMPATIBLE_READ_TYPES[target_field.dataType].get(dtype)


def build_cast_sql(target_field: StructField, dtype: str) -> str:
    """Build SQL that casts a column to its target type. Naive timestamps are treated as UTC."""
    source_expr = quoted_name = f"`{target_field.name}`"
    if dtype == NULL_DTYPE:
        source_expr = "NULL"
    elif dtype == "timestamp_ns":
        source_expr = (
            f"timestamp_micros(({quoted_name} - pmod({quoted_name}, 1000)) div 1000)"
        )
    return f"CAST({source_expr} AS {target_field.dataType.simpleString()}) AS {quoted_name}"
