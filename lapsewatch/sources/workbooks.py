"""Read invoice workbooks into DataFrames.

`UploadFolder` lists and decodes files on the executors, `decode` decodes a DataFrame of file
bytes, and `parse` converts cells to typed columns. The other functions derive views from those
rows. Decoding is expensive, so jobs that need several views materialize the parsed rows first.
"""

import math
import posixpath
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    inline,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewatch.functions.dates import iso_timestamp, serial_timestamp
from lapsewatch.functions.numerals import decimal_number, parse_integer
from lapsewatch.schemas import HEADERS
from lapsewatch.session import get_parallelism
from lapsewatch.sources import store, xlsx
from lapsewatch.sources.files import FileSystemClient

cloudpickle.register_pickle_by_value(store)
cloudpickle.register_pickle_by_value(xlsx)

# Missing-value markers used by spreadsheet exports, matched against the entire cell text.
MISSING_MARKERS = frozenset(
    [
        "",
        "NA",
        "N/A",
        "n/a",
        "NULL",
        "null",
        "None",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "<NA>",
        "#NA",
    ]
    + ["#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
)
LINEAGE_COLUMNS = ("file_path", "sheet_row", "dt")
_REQUIRED_HEADERS_SQL = f"array({', '.join(map(repr, HEADERS))})"
_IS_INVOICE_LINE_SQL = " AND ".join(
    ["sheet_row > 1", *(f"array_contains(headers, '{h}')" for h in HEADERS)]
)
_TYPED_COLUMNS = ("quantity", "invoice_date", "unit_price")


def _extract_partition_date(path: Column) -> Column:
    return regexp_extract(path, r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast(
        "date"
    )


def _decode_files(
    files_df: DataFrame, load_bytes: Callable, missing_markers: Collection[str]
) -> DataFrame:
    """Repartition files evenly and decode them. Decoding costs far more than the shuffle."""
    decode_batches = partial(
        xlsx.decode_files, missing_markers=frozenset(missing_markers)
    )
    repartitioned_df = files_df.repartition(
        get_parallelism(files_df.sparkSession), "file_path"
    )
    return repartitioned_df.mapInArrow(
        lambda batches: decode_batches(load_bytes(batches)),
        from_arrow_schema(xlsx.SHEET_ROWS),
    )


def decode(
    files_df: DataFrame, missing_markers: Collection[str] = MISSING_MARKERS
) -> DataFrame:
    """Return the non-blank rows of each file's first sheet. Corrupt files never fail the job."""
    return _decode_files(
        files_df.select("file_path", "dt", "file_bytes"), iter, missing_markers
    )


class UploadFolder:
    """A directory of uploads of any name or size, listed and read on the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._base = self._files.qualified(path)

    def listed_for_each(
        self, trigger_df: DataFrame, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one `listing` per row of a batch or streaming DataFrame."""
        filesystem, base = store.split_location(self._base)
        entries = [
            struct(
                lit(store.split_location(self._files.qualified(path))[1]),
                lit(self._files.is_file(path)),
            )
            for path in ([self._base] if paths is None else paths)
        ]
        schema = from_arrow_schema(store.ENTRIES)
        parallelism = get_parallelism(self._spark)
        expand = partial(store.expand_folders, store=filesystem)
        # One task expands directories until there are enough to list the rest in parallel.
        roots_df = trigger_df.select(
            inline(array(*entries).cast(f"array<{schema.simpleString()}>"))
        )
        expanded_df = roots_df.mapInArrow(
            partial(expand, max_pending=parallelism), schema
        )
        repartitioned_df = expanded_df.repartition(parallelism, "path")
        files_df = repartitioned_df.mapInArrow(
            partial(expand, max_pending=math.inf), schema
        )
        file_path = expr(f"substring(path, {len(base.rstrip('/')) + 2})")
        partition_date = coalesce(
            _extract_partition_date(file_path), _extract_partition_date(lit(f"{base}/"))
        )
        return files_df.select(file_path.alias("file_path"), partition_date.alias("dt"))

    def listing(self, paths: Sequence[str] | None = None) -> DataFrame:
        """List all files in the directory, or only those under `paths`, with their relative
        `file_path` and partition date `dt`."""
        return self.listed_for_each(self._spark.range(1, numPartitions=1), paths)

    def decode(
        self, listing_df: DataFrame, missing_markers: Collection[str] = MISSING_MARKERS
    ) -> DataFrame:
        """Decode the files in a `listing`. Each file is read by the task that decodes it."""
        load_bytes = partial(store.read_files, base=self._base)
        return _decode_files(
            listing_df.select("file_path", "dt"), load_bytes, missing_markers
        )


def read_sheet_rows(
    spark: SparkSession, base: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Decode the file at `base` or all files under it, optionally limited to `folders`."""
    if FileSystemClient(spark).is_file(base):
        base, folders = posixpath.dirname(base) or ".", [base]
    upload_folder = UploadFolder(spark, base)
    return upload_folder.decode(upload_folder.listing(folders))


def audit(sheet_rows_df: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, dimensions and any rejection `reason`."""
    missing_headers_sql = f"array_except({_REQUIRED_HEADERS_SQL}, headers)"
    extra_headers_sql = f"filter(headers, header -> NOT array_contains({_REQUIRED_HEADERS_SQL}, header))"
    return sheet_rows_df.where("sheet_row = 1").selectExpr(
        "file_path",
        "dt",
        f"""CASE WHEN error IS NOT NULL THEN 'unreadable'
                 WHEN size({missing_headers_sql}) > 0 THEN 'missing_columns'
                 ELSE 'ok' END AS status""",
        "n_sheets",
        "array_size(headers) AS n_columns",
        "n_rows",
        f"array_join({missing_headers_sql}, ',') AS missing_columns",
        f"array_join({extra_headers_sql}, ',') AS extra_columns",
        "coalesce(error, 'lacks headers ' || nullif(missing_columns, '')) AS reason",
    )


def rejected_files(sheet_rows_df: DataFrame) -> DataFrame:
    """Return files that are unreadable or lack required columns, with the rejection reason."""
    return (
        audit(sheet_rows_df)
        .where("status != 'ok'")
        .select("file_path", "status", "reason", "dt")
    )


def cell_type_census(sheet_rows_df: DataFrame) -> DataFrame:
    """Return the count and share of each cell type per column across all readable files."""
    cells_df = sheet_rows_df.selectExpr(
        "inline(arrays_zip(headers, kinds)) AS (column_name, cell_type)"
    )
    counts_df = cells_df.groupBy("column_name", "cell_type").agg(count("*").alias("n"))
    column_total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts_df.withColumn("share", col("n") / column_total)


def _with_invoice_cell_columns(sheet_rows_df: DataFrame) -> DataFrame:
    select_exprs = []
    for header, name in HEADERS.items():
        index_sql = f"int(array_position(headers, '{header}')) - 1"
        select_exprs += [
            f"get(texts, {index_sql}) AS {name}",
            f"get(kinds, {index_sql}) AS {name}_kind",
        ]
    return sheet_rows_df.selectExpr("*", *select_exprs)


def extract_invoice_cells(sheet_rows_df: DataFrame) -> DataFrame:
    """Return lines from valid files with each invoice column as text, plus its `<column>_kind`.

    If a header is duplicated, the leftmost column is used.
    """
    return _with_invoice_cell_columns(sheet_rows_df.where(_IS_INVOICE_LINE_SQL))


def build_typed_columns() -> dict[str, Column]:
    """Build typed quantity, date and price columns for `extract_invoice_cells`; null if invalid."""
    invoice_date = col("invoice_date")
    serial_date = when(col("invoice_date_kind") != "text", decimal_number(invoice_date))
    typed_columns = (
        parse_integer(col("quantity")),
        coalesce(
            serial_timestamp(serial_date, col("from_1904")), iso_timestamp(invoice_date)
        ),
        decimal_number(col("unit_price")),
    )
    return dict(zip(_TYPED_COLUMNS, typed_columns))


def parse(sheet_rows_df: DataFrame) -> DataFrame:
    """Parse invoice cells into typed columns, preserving each file's metadata row.

    Materialize this result: `audit`, `extract_invoice_lines` and `unreadable_cells` all read it.
    """
    cells_df = _with_invoice_cell_columns(
        sheet_rows_df.where(f"sheet_row = 1 OR {_IS_INVOICE_LINE_SQL}")
    )
    text_columns = {f"{name}_text": col(name) for name in _TYPED_COLUMNS}
    extra_cells_sql = f"""map_from_entries(filter(arrays_zip(headers, texts), (cell, index) ->
        NOT array_contains({_REQUIRED_HEADERS_SQL}, cell.headers)
        AND array_position(headers, cell.headers) = index + 1))"""
    return cells_df.withColumns({**build_typed_columns(), **text_columns}).selectExpr(
        *LINEAGE_COLUMNS,
        *("error", "n_sheets", "n_rows", "if(sheet_row = 1, headers, NULL) AS headers"),
        *HEADERS.values(),
        f"if(size(headers) > {len(HEADERS)}, {extra_cells_sql}, map()) AS extra_cells",
        *(
            f"if({name} IS NULL, {name}_text, NULL) AS unreadable_{name}"
            for name in _TYPED_COLUMNS
        ),
    )


def extract_invoice_lines(parsed_df: DataFrame) -> DataFrame:
    """Return typed raw lines with lineage columns and an `extra_cells` map of other columns."""
    return parsed_df.where("sheet_row > 1").selectExpr(
        *LINEAGE_COLUMNS, *HEADERS.values(), "extra_cells"
    )


def unreadable_cells(parsed_df: DataFrame) -> DataFrame:
    """Return unparseable date and number cells, which are null in `extract_invoice_lines`."""
    unreadable_exprs = (f"unreadable_{name} AS {name}" for name in _TYPED_COLUMNS)
    cells_df = parsed_df.selectExpr(*LINEAGE_COLUMNS, *unreadable_exprs)
    unpivoted_df = cells_df.unpivot(
        list(LINEAGE_COLUMNS), list(_TYPED_COLUMNS), "column_name", "cell_text"
    )
    return unpivoted_df.where("cell_text IS NOT NULL")


def explode_extra_cells(lines_df: DataFrame) -> DataFrame:
    """Explode `extra_cells` into one row per entry, as `column_name` and `column_value`.

    Lines from workbooks without extra columns appear once, with an empty `column_name`.
    """
    exploded_df = lines_df.select(
        "*", explode_outer("extra_cells").alias("column_name", "column_value")
    )
    return exploded_df.drop("extra_cells").fillna({"column_name": ""})
