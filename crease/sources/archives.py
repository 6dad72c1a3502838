"""ZIP dumps to raw CSV records, and CSV records to typed bronze rows.

Archives arrive as a binary-file listing (``path, modification_time,
length, content``, the layout of Spark's ``binaryFile`` source). A ZIP
cannot be split, so one archive is the unit of work: ``mapInPandas`` opens
each archive inside the task that holds it and streams every ``.csv``
member as raw records, emitted in bounded chunks. Parallelism comes from
spreading archives over tasks by their path.

Records follow CSV quoting: a quoted field may hold commas and line breaks,
so one record may span several lines. Each member's first record is its
header; it is carried on every record row so that members with different
column orders can be parsed by name later.

Unreadable archives and member names that would escape the archive folder
(an absolute name or a ``..`` part) produce an *issue* row instead of
records; :func:`archive_issues` lists them.

Records become typed rows in one pass of column expressions, whatever the
number of header layouts.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Output of :func:`unpack_archives`.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("issue", T.StringType()),
    ]
)

RECORD_COLUMNS = ("path", "member", "record_no", "record")

#: Rows emitted per pandas chunk; bounds task memory for very large members.
CHUNK_ROWS = 20_000

BOM = "\ufeff"

#: A field and the comma before it: quoted text (quotes doubled inside), or text without a comma.
_FIELD = r',(?:"(?:[^"]++|"")*+"|[^,]*)'


def unsafe_member_name(name: str) -> bool:
    """True for names that are absolute or contain a ``..`` part."""
    if name.startswith("/") or name.startswith("\\"):
        return True
    parts = name.replace("\\", "/").split("/")
    return ".." in parts


def split_records(lines: Iterator[str]) -> Iterator[str]:
    """Group physical lines (each ending in ``\\n`` or at end of input) into CSV records.

    A record ends at a line break outside quotes. The line end (``\\n``,
    with a ``\\r`` just before it) is removed; breaks inside quoted fields
    are kept as they are. Quote state is tracked by counting ``"`` per line,
    which is exact for RFC 4180 quoting (escaped quotes come in pairs).
    """
    parts: list[str] = []
    open_quote = False
    for line in lines:
        parts.append(line)
        if line.count('"') % 2:
            open_quote = not open_quote
        if open_quote:
            continue
        record = "".join(parts)
        parts = []
        if record.endswith("\n"):
            record = record[:-1]
            if record.endswith("\r"):
                record = record[:-1]
        yield record
    if parts:
        yield "".join(parts)


def member_records(raw: io.BufferedIOBase) -> Iterator[tuple[str | None, int, str]]:
    """``(header, record_no, record)`` for each data record of one CSV member.

    Lines split only on ``\\n``; text is decoded as UTF-8 (undecodable bytes
    replaced). The header's byte-order mark is removed. Empty records at the
    end of the member give no rows.
    """
    text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n")
    header = None
    number = 0
    pending_empty = 0
    for record in split_records(iter(text)):
        if header is None:
            header = record[1:] if record.startswith(BOM) else record
            continue
        if record == "":
            pending_empty += 1
            continue
        for _ in range(pending_empty):
            number += 1
            yield header, number, ""
        pending_empty = 0
        number += 1
        yield header, number, record


def _issue(path: str, member: str | None, text: str) -> dict:
    return {"path": path, "member": member, "record_no": None, "record": None, "header": None, "issue": text}


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[f.name for f in RECORD_SCHEMA.fields])


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows: list[dict] = []
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
            except (zipfile.BadZipFile, OSError, ValueError) as err:
                yield _frame([_issue(path, None, f"unreadable archive: {err}")])
                continue
            with archive:
                for info in archive.infolist():
                    name = info.filename
                    if info.is_dir() or not name.endswith(".csv"):
                        continue
                    if unsafe_member_name(name):
                        rows.append(_issue(path, name, "member name outside the archive folder"))
                        continue
                    try:
                        with archive.open(info) as raw:
                            for header, number, record in member_records(raw):
                                rows.append(
                                    {
                                        "path": path,
                                        "member": name,
                                        "record_no": number,
                                        "record": record,
                                        "header": header,
                                        "issue": None,
                                    }
                                )
                                if len(rows) >= CHUNK_ROWS:
                                    yield _frame(rows)
                                    rows = []
                    except (zipfile.BadZipFile, OSError, EOFError, RuntimeError, ValueError) as err:
                        rows.append(_issue(path, name, f"unreadable member: {err}"))
            if rows:
                yield _frame(rows)


def unpack_archives(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every CSV record of every archive, plus issue rows (see :data:`RECORD_SCHEMA`).

    ``archives`` needs ``path`` and ``content`` columns. Archives are spread by
    path (one shuffle of their bytes), over ``partitions`` tasks if given;
    otherwise Spark chooses by size.
    """
    source = archives.select("path", "content")
    source = source.repartition(partitions, "path") if partitions else source.repartition("path")
    return source.mapInPandas(_unpack_batches, RECORD_SCHEMA)


def archive_records(unpacked: DataFrame) -> DataFrame:
    """Record rows only: ``path, member, record_no, record``."""
    return unpacked.where(F.col("issue").isNull()).select(*RECORD_COLUMNS)


def archive_issues(unpacked: DataFrame) -> DataFrame:
    """Archives that did not open and members that were refused, with the reason."""
    return unpacked.where(F.col("issue").isNotNull()).select("path", "member", "issue")


def member_base_name(member: Column) -> Column:
    """Last path part of a member name."""
    return F.element_at(F.split(member, "/"), -1)


def csv_fields(record: Column) -> Column:
    """The fields of a CSV record as an array of text; empty ones are NULL.

    Quoted fields may hold commas, line breaks and doubled quotes.
    """
    with_commas = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(0))

    def value(field: Column) -> Column:
        text = F.substring(field, F.lit(2), F.length(field))
        unquoted = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(text.startswith('"'), unquoted).otherwise(text), F.lit(""))

    return F.transform(with_commas, value)


def parse_records(records: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows from raw records, matching columns by each record's own header.

    ``records`` holds ``record`` and ``header`` columns. All layouts are parsed in
    one pass: a column's position is looked up in the header. Unparsable values
    and columns that a header lacks are NULL, unknown columns are left out.
    Empty records (blank lines) are skipped, as CSV readers do. Columns named
    in ``keep`` come first.
    """
    fields = records.where(F.col("record") != F.lit("")).select(*keep, csv_fields(F.col("record")).alias("_f"), csv_fields(F.col("header")).alias("_h"))

    def column(field: T.StructField) -> Column:
        text = F.get("_f", F.array_position("_h", F.lit(field.name)).cast("int") - 1)
        return (text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)).alias(field.name)

    return fields.select(*keep, *[column(f) for f in schema.fields])
