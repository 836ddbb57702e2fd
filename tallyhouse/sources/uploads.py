"""Parse uploaded CSV files, stored one file per row, using the `column_maps` registry.

Feeds and headers are defined only by the registry, so a new platform just needs new registry rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import read_field
from tallyhouse.functions.csv_text import (
    parse_record,
    has_unclosed_quote,
    split_cells,
    split_records,
)
from tallyhouse.operators.skew import fits_broadcast
from tallyhouse.sources.feeds import (
    LEDGER,
    LEDGER_FIELDS,
    ORDER_CURRENCY,
    REQUIRED_LEDGER_FIELDS,
    REQUIRED_LINE_FIELDS,
)

OK = "ok"
UNKNOWN_FEED = "unknown_feed"
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_COLUMN = "missing_column"

_LINE_VALUE_FIELDS = (
    "order_id",
    "sku",
    "item_total",
    "shipping",
    "tax",
    "total",
    "platform_fee",
)
_RECORDS_PER_CHUNK = 4_096


def is_ledger_file() -> Column:
    return F.col("feed") == LEDGER.name


def is_accepted() -> Column:
    return F.col("verdict") == OK


def is_well_formed() -> Column:
    return F.col("verdict").isin(OK, MISSING_COLUMN)


def validate_files(files: DataFrame, column_maps: DataFrame) -> DataFrame:
    """Validate each file and add the columns needed to load it.

    Adds `verdict`, `missing_fields`, `record_count`, `records` (header first), `headers`, `fields`
    (the standard field of each header, or null) and `header_fields` (the feed's registry entry).
    """
    entries = F.collect_set(F.struct("raw_header", "standard_field"))
    registry = column_maps.groupBy("feed").agg(
        F.map_from_entries(entries).alias("header_fields")
    )
    if fits_broadcast(column_maps):
        registry = F.broadcast(registry)
    records = F.col("records")
    headers = F.col("headers")
    required_fields = F.when(
        is_ledger_file(), F.lit(sorted(REQUIRED_LEDGER_FIELDS))
    ).otherwise(F.lit(sorted(REQUIRED_LINE_FIELDS)))
    missing_fields = F.array_except(required_fields, "fields")
    has_extra_cells = F.exists(
        records, lambda record: F.size(split_cells(record)) > F.size(headers)
    )
    validation_status = (
        F.when(F.col("header_fields").isNull(), UNKNOWN_FEED)
        .when(F.size(records) == 0, EMPTY)
        .when(has_unclosed_quote(records) | has_extra_cells, MALFORMED)
        .when(F.size(missing_fields) > 0, MISSING_COLUMN)
        .otherwise(OK)
    )
    return (
        files.join(registry, "feed", "left")
        .withColumn("records", split_records(F.col("content")))
        .withColumn("headers", parse_record(F.get(records, 0)))
        .withColumn(
            "fields",
            F.transform(headers, lambda h: F.try_element_at("header_fields", h)),
        )
        # The generator blocks predicate pushdown, so filtering on `verdict` does not reparse files.
        .withColumn("verdict", F.explode(F.array(validation_status)))
        .withColumns(
            {
                "missing_fields": F.when(
                    F.col("verdict") == MISSING_COLUMN,
                    F.array_join(missing_fields, ","),
                ),
                "record_count": F.when(is_well_formed(), F.size(records) - 1).cast(
                    "bigint"
                ),
            }
        )
    )


def select_load_columns(validated_df: DataFrame) -> DataFrame:
    """Prune validated files for storage, keeping validation results and `read_records` inputs."""
    return validated_df.drop("content", "headers", "header_fields").withColumn(
        "records", F.when(is_accepted(), F.col("records"))
    )


def read_uploaded_lines(validated_df: DataFrame) -> DataFrame:
    """Read standardized order lines from the accepted platform files."""
    return read_records(
        validated_df.filter(~is_ledger_file()), [*_LINE_VALUE_FIELDS, "created_at"]
    ).select(
        "file_id",
        "record_no",
        "upload_id",
        F.col("feed").alias("platform"),
        *_LINE_VALUE_FIELDS,
        F.lit(ORDER_CURRENCY).alias("currency"),
        "created_at",
    )


def read_uploaded_ledger(validated_df: DataFrame) -> DataFrame:
    """Read standardized ledger rows from the accepted ledger files."""
    return read_records(validated_df.filter(is_ledger_file()), LEDGER_FIELDS).drop(
        "feed"
    )


def read_records(validated_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode the accepted files into one row per record, with `fields` as typed columns.

    Each field comes from the leftmost column mapped to it, or is null (even for amounts) if the
    file has none. Records are repartitioned before parsing to spread large files across tasks.
    """
    metadata_columns = ["file_id", "record_no", "upload_id", "feed"]
    field_positions = F.transform(
        F.lit(list(fields)), lambda f: F.array_position("fields", f).cast("int")
    )
    records = (
        validated_df.filter(is_accepted())
        .withColumn("columns", field_positions)
        .select("*", F.posexplode("records").alias("position", "record"))
        .withColumn("record_no", F.col("position").cast("bigint"))
        .filter("record_no > 0")
        .repartition("file_id", F.floor(F.col("record_no") / _RECORDS_PER_CHUNK))
    )
    raw_exprs = [
        f"nullif(get(cells, columns[{i}] - 1), '') AS {f}" for i, f in enumerate(fields)
    ]
    parsed_columns = [
        F.when(F.col("columns")[i] > 0, read_field(f)).alias(f)
        for i, f in enumerate(fields)
    ]
    return (
        records.withColumn("cells", parse_record(F.col("record")))
        .selectExpr(*metadata_columns, "columns", *raw_exprs)
        .select(*metadata_columns, *parsed_columns)
    )
