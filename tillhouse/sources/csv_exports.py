"""Read the shop's CSV exports as raw strings.

Spark's CSV reader rewrites or drops carriage returns and fails on records with too many fields, so
files are parsed with quote-aware regexes instead. Each file is read whole, which limits it to 2 GB.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Export kind -> target raw table.
EXPORT_TABLES = {
    "orders": "shopify_orders",
    "products": "shopify_products",
    "customers": "shopify_customers",
}
# Target raw tables for incremental exports, which contain only new or changed records.
REEXPORT_TABLES = {"orders": "order_reexports", "customers": "customer_reexports"}

_PROVENANCE_COLUMNS = ("malformed_record", "source_file")

# Possessive quantifiers keep the regex engine from recursing, so fields and records can be any length.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:(?<![^,\n]){_QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def read_csv_export(
    spark: SparkSession, input_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Read all CSV files in a directory, mapping values to the string columns `fields` by position.

    Records end at an unquoted LF or CRLF. Each file's header and any empty lines are skipped. An empty
    field is null if unquoted and an empty string if quoted. A record with the wrong field count has
    `is_rejected` set and keeps its raw text in `malformed_record` and its path in `source_file`.
    Quoted line breaks make files unsplittable, so parallelism is limited to the number of files.
    """
    content = F.regexp_replace("value", r"\A﻿", "")
    indexed_records = F.posexplode(
        F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)
    ).alias("number", "record")
    raw_fields = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    records = (
        spark.read.text(input_dir, wholetext=True)
        .select(F.col("_metadata.file_path").alias("source_file"), indexed_records)
        .filter("number > 0")
        .withColumn("values", F.transform(raw_fields, _unquote))
    )
    is_rejected = F.size("values") != len(fields)
    return records.select(
        *(
            F.get("values", position).alias(field)
            for position, field in enumerate(fields)
        ),
        F.when(is_rejected, F.col("record")).alias("malformed_record"),
        "source_file",
        is_rejected.alias("is_rejected"),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).when(field != "", field)


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the well-formed records from `read_csv_export`, with only the exported fields."""
    return records.filter(~F.col("is_rejected")).drop(
        *_PROVENANCE_COLUMNS, "is_rejected"
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the source file and raw text of `read_csv_export` records with the wrong field count."""
    return records.filter(F.col("is_rejected")).select(
        "source_file", "malformed_record"
    )


def unpack_exports(export_files: DataFrame, export_kind: str, output_dir: str) -> None:
    """Write the archived exports of `export_kind` to a new directory, one CSV file per archive row."""
    contents = export_files.filter(F.col("export_kind") == export_kind).select(
        "content"
    )
    contents.write.option("maxRecordsPerFile", 1).text(output_dir, lineSep="\r\n")
