"""Headed CSV folders: the batch dumps' bronze load, and a lossless CSV writer.

Both sides use RFC 4180 quoting (``"`` doubled inside quoted fields), keep
leading and trailing spaces, and write NULL as an empty unquoted field and
the empty string as ``""``. Reading is multi-line aware, so quoted fields
may hold line breaks.

Reads take a declared schema (no type-inference pass over the data) and
match columns by each file's own header, so files of one folder may list
their columns in different orders or have different ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: Read-side marker for a quoted empty field, turned back into ``""`` after parsing
#: (the CSV reader would otherwise treat it like an empty unquoted field, i.e. NULL).
_EMPTY_MARK = "\u0000"

WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""'}
READ_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": _EMPTY_MARK, "mode": "PERMISSIVE", "enforceSchema": "false"}

#: Header lines read at the same time, each by a small job of its own.
_HEADERS_AT_ONCE = 16


def write_csv_folder(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 0) -> None:
    """Write ``df`` as a folder of headed CSV files that :func:`read_csv_folder` reads back exactly.

    ``rows_per_file`` bounds the files (0: one per task). Files that may hold
    line breaks are read whole by one task each, so keep them moderate.
    """
    df.write.options(**WRITE_OPTIONS).option("maxRecordsPerFile", rows_per_file).mode(mode).csv(path)


def header_layouts(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of a folder, grouped by equal header lines.

    Reads the first line of each file, not the data. Empty files have no
    header and are left out.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = sorted(r["path"] for r in listing.where("length > 0").select("path").collect())
    layouts: dict[str, list[str]] = {}
    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        for file, first in zip(files, pool.map(lambda file: spark.read.text(file).first(), files)):
            if first is not None:
                layouts.setdefault(first["value"], []).append(file)
    return list(layouts.values())


def _read_layout(spark: SparkSession, files: list[str], schema: T.StructType, multi_line: bool) -> DataFrame:
    """Files with one header, typed by name; other columns follow as text."""
    names = spark.read.options(**_COMMON).csv(files[0]).columns
    declared = {f.name: f for f in schema.fields}
    file_schema = T.StructType([declared.get(n, T.StructField(n, T.StringType(), True)) for n in names])
    df = spark.read.options(**READ_OPTIONS).option("multiLine", multi_line).schema(file_schema).csv(files)

    def column(field: T.StructField):
        if field.name not in names:
            return F.lit(None).cast(field.dataType).alias(field.name)
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            col = F.when(col == F.lit(_EMPTY_MARK), F.lit("")).otherwise(col)
        return col.alias(field.name)

    extra = [f for f in file_schema.fields if f.name not in declared]
    return df.select(*[column(f) for f in [*schema.fields, *extra]])


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Load a folder of headed CSV files into rows typed by ``schema``, matched by each file's header.

    Columns missing from a file are NULL; columns not in ``schema`` are
    passed through as text after the declared ones. Pass ``multi_line=False``
    when no field holds a line break: large files are then split over tasks.
    """
    parts = [_read_layout(spark, files, schema, multi_line) for files in header_layouts(spark, path)]
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
