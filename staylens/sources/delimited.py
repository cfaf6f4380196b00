"""CSV readers for the supplier's Latin-1 catalogue and hand-labelled search texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.functions.text import placeholder_to_null
from staylens.plans.ordering import with_global_row_number
from staylens.sources.schemas import TABLE_SCHEMAS
from staylens.sources.tables import read_parquet, write_table

CATALOG_ENCODING = "ISO-8859-1"

# RFC 4180: quotes are escaped by doubling, backslashes are literal and values may span lines.
# Multiline CSV is not splittable, so a large input is read in parallel only if it has multiple files.
CSV_DIALECT = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}

# Supplier column names that differ from the table schema by more than case and underscores.
HEADER_ALIASES = {"map": "mapcoords"}


def _normalize_header(name: str) -> str:
    """Normalize a column name so that variants such as ' HotelCode' and 'hotel_code' match."""
    normalized = name.strip().replace("_", "").lower()
    return HEADER_ALIASES.get(normalized, normalized)


def read_csv(
    spark: SparkSession, path: str, name: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read CSV files into the declared schema of the named table.

    Columns are matched by header name, ignoring padding, case and position. Null placeholders,
    unparseable numbers and missing columns become null. If the key (the schema's first column) is
    missing, it is generated by numbering the rows from 1 in file order.
    """
    target_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    options = CSV_DIALECT | {"encoding": encoding}
    header_schema = spark.read.options(**options).csv(path).schema
    # Validate each file's header so the read fails if column order differs between files.
    raw_df = (
        spark.read.options(**options, enforceSchema=False)
        .schema(header_schema)
        .csv(path)
    )
    raw_df = raw_df.toDF(*map(_normalize_header, header_schema.names))

    def cast_field(field):
        source_col = _normalize_header(field.name)
        text = (
            placeholder_to_null(raw_df[source_col])
            if source_col in raw_df.columns
            else F.lit(None)
        )
        return text.try_cast(field.dataType).alias(field.name)

    key_field, *value_fields = target_schema.fields
    if _normalize_header(key_field.name) in raw_df.columns:
        return raw_df.select(*map(cast_field, target_schema))
    indexed_df = raw_df.select(
        F.input_file_name().alias("_file"),
        F.monotonically_increasing_id().alias("_row"),
        *map(cast_field, value_fields),
    )
    return with_global_row_number(
        indexed_df, ["_file", "_row"], key_field.name, start=1
    ).select(*target_schema.names)


def read_catalog(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the hotel catalogue from a Parquet table or the supplier's raw CSV."""
    if file_format == "csv":
        return read_csv(spark, path, "hotel_catalog", CATALOG_ENCODING)
    return read_parquet(spark, path, "hotel_catalog")


def read_labelled_texts(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the budget classifier's labelled texts from a Parquet table or CSV."""
    reader = read_csv if file_format == "csv" else read_parquet
    return reader(spark, path, "budget_texts")


def ingest_catalog(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Convert the supplier's CSV to a typed Parquet table and return the written table."""
    return write_table(read_catalog(spark, csv_path, "csv"), table_path)
