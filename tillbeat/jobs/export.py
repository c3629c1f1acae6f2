"""Export a table as comma-delimited text that round-trips losslessly."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, xxhash64
from pyspark.sql.types import StructType

from tillbeat.functions.text import quoted_field
from tillbeat.sources.layouts import STRING, build_schema
from tillbeat.sources.scratch import new_scratch_path
from tillbeat.sources.store import Store, Table
from tillbeat.sources.tables import read_table

EXPORT = Table("export", build_schema(text_line=STRING), format="text")


class ExportMismatchError(RuntimeError):
    """Raised when the rows read back from an export don't match the source rows."""


def text_line(schema: StructType) -> Column:
    """Serialize a row as one CSV record, without the line terminator."""
    return concat_ws(",", *[quoted_field(col(name)) for name in schema.names]).alias(
        "text_line"
    )


def read_export(
    spark: SparkSession, folders: list[str], schema: StructType
) -> DataFrame:
    """Read exported files with Spark's CSV reader, distinguishing nulls from empty strings."""
    # By default the reader parses a quoted empty string as null; a unique nullValue sentinel prevents that.
    options = {"nullValue": uuid.uuid4().hex, "multiLine": True, "lineSep": "\n"}
    # Without charToEscapeQuoteEscaping, it also treats a NUL before a quote as an escape character.
    return spark.read.csv(
        folders, schema, escape='"', charToEscapeQuoteEscaping='"', **options
    )


def _checksum(rows: DataFrame) -> DataFrame:
    """Compute an order-independent checksum (row count and sum of row hashes) without shuffling the rows."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return rows.agg(count("*"), F.sum(row_hash.cast("decimal(19,0)")))


def export_rows(rows: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the export in ``output_dir`` only if the new files match ``rows``, and return the rows read back."""
    store = Store(rows.sparkSession, output_dir)
    store.replace(EXPORT, rows.select(text_line(rows.schema)))
    decoded_rows = read_export(store.spark, store.folders(EXPORT), rows.schema)
    expected_checksum, actual_checksum = (
        _checksum(rows).union(_checksum(decoded_rows)).collect()
    )
    if expected_checksum != actual_checksum:
        raise ExportMismatchError(
            f"the files written to {output_dir} don't read back to the exported rows"
        )
    store.commit(counts={"rows": expected_checksum[0]})
    return decoded_rows


def run_customer_export(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Export the customers as UTF-8 text files without headers, and return each customer's CSV record."""
    decoded_rows = export_rows(
        read_table(spark, data_dir, "retail_customers"), output_dir
    )
    return decoded_rows.select("customer_id", text_line(decoded_rows.schema))


def export_customers_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer table as comma-delimited records that round-trip losslessly."""
    return run_customer_export(
        spark, data_dir, new_scratch_path(spark, "customer-export")
    )
