"""Reading input tables and storing result tables.

Input folders hold one Parquet dataset per table (``<dir>/<name>.parquet``).
Stored tables are Parquet datasets registered in the session catalog with a
comment and properties (for example ``quality = silver``).

Writes never overwrite data in place. Each write goes to a new version
folder under the table's root; only after the write job has committed is
the catalog entry pointed at it. A failed write therefore leaves the
previous content readable, and readers always see one complete version.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crease.session import work_dir

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table back by the path of its data."""
    return spark.read.format(fmt).load(path)


def _quote_ident(name: str) -> str:
    if not all(_IDENT.match(part) for part in name.split(".")):
        raise ValueError(f"not a plain table name: {name!r}")
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_string(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def new_version_path(root: str) -> str:
    """A fresh version folder below a table root; names sort by creation time."""
    return f"{root.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version folder under ``root`` and return its path."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def _fits(spark: SparkSession, name: str, path: str) -> bool:
    """Whether the catalog entry describes the data in ``path`` and has no partitions."""
    described = [(f.name, f.dataType) for f in spark.table(name).schema]
    stored = [(f.name, f.dataType) for f in spark.read.parquet(path).schema]
    return described == stored and not any(c.isPartition for c in spark.catalog.listColumns(name))


def _create_entry(
    spark: SparkSession, name: str, path: str, comment: str | None, properties: Mapping[str, str]
) -> None:
    clauses = [f"CREATE TABLE {_quote_ident(name)} USING parquet LOCATION {_sql_string(path)}"]
    if comment is not None:
        clauses.append(f"COMMENT {_sql_string(comment)}")
    if properties:
        clauses.append("TBLPROPERTIES (" + ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items()) + ")")
    spark.sql(" ".join(clauses))
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {_quote_ident(name)} RECOVER PARTITIONS")


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {_quote_ident(name)} RENAME TO {_quote_ident(new_name)}")


def _replace_entry(spark: SparkSession, name: str, path: str, comment: str | None, properties: Mapping[str, str]) -> None:
    """Put a new entry in the place of ``name``. If that fails, the old one is there again."""
    mark = uuid.uuid4().hex[:8]
    new, old = f"{name}__new_{mark}", f"{name}__old_{mark}"
    _create_entry(spark, new, path, comment, properties)
    try:
        _rename(spark, name, old)
        try:
            _rename(spark, new, name)
        except Exception:
            _rename(spark, old, name)
            raise
    except Exception:
        spark.sql(f"DROP TABLE {_quote_ident(new)}")
        raise
    spark.sql(f"DROP TABLE {_quote_ident(old)}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Point the catalog entry ``name`` at the data in ``path``, with comment and properties.

    Creates the (external) table on first use; afterwards only its location,
    comment and properties change. Columns and partitions don't follow a
    change of location, so if they differ, a complete new entry is made
    under another name and takes the old one's place. Data files stay.
    """
    ident = _quote_ident(name)
    props = {k: v for k, v in (properties or {}).items() if k != "comment"}
    if not spark.catalog.tableExists(name):
        _create_entry(spark, name, path, comment, props)
        return
    if not _fits(spark, name, path):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table with other columns; it would lose its data")
        _replace_entry(spark, name, path, comment, props)
        return
    spark.sql(f"ALTER TABLE {ident} SET LOCATION {_sql_string(path)}")
    if comment is not None:
        props["comment"] = comment
    if props:
        spark.sql(
            f"ALTER TABLE {ident} SET TBLPROPERTIES ("
            + ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in props.items())
            + ")"
        )
    spark.catalog.refreshTable(name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new folder below the shared checkpoint folder and read back.

    Later steps start from the stored rows, so a lost executor repeats little work.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame,
    name: str,
    root: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Store ``df`` as table ``name`` (data under ``root``), replacing earlier content.

    Returns the path of the version just written. The previous version stays
    in place until the new one has been committed.
    """
    path = write_version(df, root, partition_by)
    register_table(df.sparkSession, name, path, comment, properties)
    return path


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Properties stored with a catalog table."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote_ident(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description
