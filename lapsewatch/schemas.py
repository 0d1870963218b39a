"""Schemas and schema validation for the tables shared between jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.errors import SchemaError

Columns = Mapping[str, str]

# Maps invoice workbook headers to standard column names.
HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

WORKBOOKS = {"file_path": "string", "dt": "date", "file_bytes": "binary"}

INVOICE_LINE = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "string",
    "country": "string",
}
RAW_LINES = {**INVOICE_LINE, "dt": "date"}
PROCESSED_LINES = {
    **INVOICE_LINE,
    "customer_id": "bigint",
    "line_amount": "double",
    "dt": "date",
}
# Lines from workbooks also include their source file and row, and extra columns keyed by header.
UPLOADED_LINES = {
    **PROCESSED_LINES,
    "file_path": "string",
    "sheet_row": "int",
    "extra_cells": "map<string,string>",
}

SNAPSHOT = {
    "customer_id": "bigint",
    "last_purchase_date": "date",
    "frequency_180d": "bigint",
    "monetary_180d": "double",
    "days_active_180d": "bigint",
    "recency_days": "bigint",
    "aov_180d": "double",
    "churn_60d": "int",
    "reference_date": "date",
    "lookback_days": "int",
    "horizon_days": "int",
}
LABEL = "churn_60d"
# Customer columns available as of the reference date.
UNLABELLED = {
    name: data_type
    for name, data_type in SNAPSHOT.items()
    if name not in (LABEL, "lookback_days", "horizon_days")
}

POLICY_TERMS = {
    "policy_name": "string",
    "value_segment": "string",
    "unit_cost": "double",
    "uplift": "double",
}

CAMPAIGN_CONTACTS = {
    "customer_id": "bigint",
    "policy_name": "string",
    "contact_date": "date",
    "in_control_group": "boolean",
}

_INTEGERS = {"tinyint", "smallint", "int", "bigint"}
_TIMES = {"date", "timestamp", "timestamp_ntz", "string"}
_CASTABLE_FROM = {
    "string": _INTEGERS | {"string"},
    "int": _INTEGERS,
    "bigint": _INTEGERS,
    "double": _INTEGERS | {"float", "double", "decimal"},
    "date": _TIMES,
    "timestamp_ntz": _TIMES,
}


def to_ddl(columns: Columns) -> str:
    """Format `columns` as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename any workbook headers, such as `CustomerID`, to the standard column names."""
    renames = {header: name for header, name in HEADERS.items() if header in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise a single `SchemaError` listing all missing columns, if there are any."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise SchemaError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, columns: Columns, table_name: str) -> DataFrame:
    """Validate the declared columns and cast compatible types. Other columns pass through."""
    require_columns(df, columns, table_name)
    actual_types = dict(df.dtypes)
    casts = {
        name: expected
        for name, expected in columns.items()
        if actual_types[name] != expected
    }
    type_errors = [
        f"{name} is {actual_types[name]}, not {expected}"
        for name, expected in casts.items()
        if actual_types[name].partition("(")[0] not in _CASTABLE_FROM.get(expected, ())
    ]
    if type_errors:
        raise SchemaError(
            f"{table_name} has columns of the wrong type: {'; '.join(type_errors)}"
        )
    if not casts:
        return df
    return df.withColumns(
        {name: col(name).cast(expected) for name, expected in casts.items()}
    )
