"""Raw input deliveries paired with their parsers, and the quarantine table for malformed lines."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from tillbeat.concurrency import run_concurrently
from tillbeat.sources import layouts
from tillbeat.sources.delimited import PlainLineParser, QuotedLineParser, LineParser
from tillbeat.sources.scratch import materialize
from tillbeat.sources.store import Store, Table
from tillbeat.sources.textfiles import SPLIT_KEY, TextFiles, compute_line_offsets

QUARANTINE = Table("quarantine", layouts.REJECTED_LINES)

# (field name, label) pairs that identify the header line of a crime file.
DATE_HEADER = ("crime_date", "Date")
TYPE_HEADER = ("primary_type", "Primary Type")

PLAIN_CUSTOMERS_PARSER = PlainLineParser(layouts.CUSTOMERS)
PLAIN_ORDERS_PARSER = PlainLineParser(layouts.ORDERS)
PLAIN_ORDER_ITEMS_PARSER = PlainLineParser(layouts.ORDER_ITEMS)
PLAIN_PRODUCTS_PARSER = PlainLineParser(layouts.PRODUCTS)
PLAIN_CATEGORIES_PARSER = PlainLineParser(layouts.CATEGORIES)
PLAIN_DEPARTMENTS_PARSER = PlainLineParser(layouts.DEPARTMENTS)
QUOTED_CUSTOMERS_PARSER = QuotedLineParser(layouts.CUSTOMERS)
QUOTED_CRIMES_PARSER = QuotedLineParser(layouts.CRIMES, header=DATE_HEADER)


class MalformedLineError(ValueError):
    """Raised in strict mode when a line doesn't match its schema."""


class ParsedDelivery(NamedTuple):
    """A delivery's records and rejects, reusable without rescanning the source text."""

    records: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class Delivery:
    """Raw lines of one record type, from a line table or text ``files``. Rejects are quarantined under ``source``."""

    source: str
    lines: DataFrame
    reading: LineParser
    files: TextFiles | None = None

    @classmethod
    def of_files(cls, source: str, files: TextFiles, reading: LineParser) -> "Delivery":
        return cls(source, files.lines, reading, files)

    def rejects(self) -> DataFrame:
        """The malformed lines, as rows of the quarantine."""
        return self.tally().rejects if self.files else self._explained(self.lines)

    def sift(self, *columns: Column | str) -> ParsedDelivery:
        """Parse in a single scan, materializing each record's ``columns`` (default: all) and each full malformed line."""
        parsed_df = materialize(self._judged(columns or self.reading.layout.names))
        return ParsedDelivery(
            self._records(parsed_df),
            self._rejects(parsed_df.withColumn("lines", lit(1))),
        )

    def tally(self, *columns: Column | str) -> ParsedDelivery:
        """Parse like ``sift``, but group the records by ``columns``, with each group's row count in ``lines``."""
        parsed_df = self._judged(columns)
        position_aggs = [F.min("place").alias("place")] if self.files else []
        counts = materialize(
            parsed_df.groupBy(*parsed_df.drop("place").columns).agg(
                count("*").alias("lines"), *position_aggs
            )
        )
        return ParsedDelivery(self._records(counts), self._rejects(counts))

    def _judged(self, columns: Sequence[Column | str]) -> DataFrame:
        malformed = when(col("is_malformed"), struct(self.lines.columns)).alias(
            "malformed"
        )
        position_cols = [*SPLIT_KEY, "place"] if self.files else []
        return self.reading.parsed(self.lines).select(
            *columns, "is_record", malformed, *position_cols
        )

    def _records(self, parsed_df: DataFrame) -> DataFrame:
        return parsed_df.filter("is_record").drop(
            "is_record", "malformed", *SPLIT_KEY, "place"
        )

    def _rejects(self, parsed_df: DataFrame) -> DataFrame:
        lines = parsed_df.filter("NOT is_record AND malformed IS NOT NULL").select(
            "malformed.*"
        )
        if self.files:
            lines_with_offsets = lines.join(compute_line_offsets(parsed_df), SPLIT_KEY)
            lines = self.files.named(lines_with_offsets).withColumn(
                "line_no", expr("place + shift")
            )
        return self._explained(lines)

    def _explained(self, lines: DataFrame) -> DataFrame:
        return (
            self.reading.rejects(lines)
            .withColumn("source_table", lit(self.source))
            .to(QUARANTINE.schema)
        )


def customer_files(
    spark: SparkSession, folder: str, reading: LineParser = PLAIN_CUSTOMERS_PARSER
) -> Delivery:
    """Read a folder of customer text files as a delivery."""
    return Delivery.of_files("customer_text", TextFiles.read(spark, folder), reading)


def order_files(
    spark: SparkSession, folder: str, reading: LineParser = PLAIN_ORDERS_PARSER
) -> Delivery:
    """Read a folder of order text files as a delivery."""
    return Delivery.of_files("order_text", TextFiles.read(spark, folder), reading)


def item_files(spark: SparkSession, folder: str) -> Delivery:
    """Read a folder of order item text files as a delivery."""
    return Delivery.of_files(
        "order_item_text", TextFiles.read(spark, folder), PLAIN_ORDER_ITEMS_PARSER
    )


def read_crime_delivery(
    spark: SparkSession, folder: str, reading: LineParser = QUOTED_CRIMES_PARSER
) -> Delivery:
    """Read a folder of crime text files as a delivery."""
    return Delivery.of_files("crime_text", TextFiles.read(spark, folder), reading)


def register_delivery_views(deliveries: Mapping[str, Delivery]) -> dict[str, DataFrame]:
    """Parse each delivery once, register its records as a temp view, and return the rejects keyed by view name.

    The views are backed by scratch tables, so they are valid only while those tables exist.
    """

    def register_view(name: str, delivery: Delivery) -> DataFrame:
        records, rejects = delivery.sift()
        records.createOrReplaceTempView(name)
        return rejects

    spark = next(iter(deliveries.values())).lines.sparkSession
    return dict(
        zip(
            deliveries,
            run_concurrently(
                spark, *[partial(register_view, *entry) for entry in deliveries.items()]
            ),
        )
    )


def write_quarantine(store: Store, *rejects: DataFrame, strict: bool = False) -> None:
    """Overwrite the store's quarantine table with ``rejects``; if ``strict``, raise on the first rejected line."""
    lines = reduce(DataFrame.unionByName, rejects)
    if strict:
        if reject := lines.orderBy(
            "source_table", "file_name", "line_no", "line_id"
        ).first():
            location = (
                f"file {reject.file_name}, line {reject.line_no or reject.line_id}"
            )
            error = (
                f"{reject.reason} in {reject.bad_column}"
                if reject.bad_column
                else reject.reason
            )
            raise MalformedLineError(
                f"{reject.source_table}, {location}: {error}: {reject.raw_line!r}"
            )
        lines = lines.limit(0)
    store.replace(QUARANTINE, _compact_rejects(lines))


def write_with_quarantine(
    output_dir: str, table: Table, df: DataFrame, *rejects: DataFrame, strict: bool
) -> Store:
    """Write a table and its quarantine, and return the store for the caller to commit."""
    store = Store(df.sparkSession, output_dir)
    if strict:
        write_quarantine(store, *rejects, strict=True)
        store.replace(table, df)
    else:
        run_concurrently(
            store.spark,
            lambda: write_quarantine(store, *rejects),
            lambda: store.replace(table, df),
        )
    return store


def append_to_quarantine(store: Store, rejects: DataFrame) -> None:
    """Append rejects to the quarantine table. They must come from lines the store hasn't already ingested."""
    store.append(QUARANTINE, _compact_rejects(rejects))


def _compact_rejects(rejects: DataFrame) -> DataFrame:
    """Rebalance the rejects to avoid small files, since each task produces only a few."""
    return rejects.hint("rebalance")
