"""Readers for source files and raw Parquet tables. Every path may be a file, directory or glob."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.functions import json_text
from cardlens.operators.ordered import ordered_table, row_number
from cardlens.sources.folder import HadoopFolder
from cardlens.sources.schemas import RAW_TABLE_SCHEMAS, Feed


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_raw_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a raw table as a file stream, in file arrival order."""
    reader = spark.readStream.schema(RAW_TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = f"{data_dir}/{name}.parquet"
    # Spark can only stream a single file if its path is a glob.
    return reader.parquet(
        path if HadoopFolder(spark, path).exists() else f"{data_dir}/{name}[.]parquet"
    )


def read_json_lines(
    spark: SparkSession, path: str, feed: Feed | None = None
) -> DataFrame:
    """Read JSON Lines with the feed's declared schema. A malformed line yields a row of nulls.

    Without a feed the schema is inferred, which costs an extra pass over the files.
    """
    reader = spark.read.option("allowNonNumericNumbers", False)
    if feed is None:
        return reader.json(path)
    return reader.schema(feed.fields).json(path).toDF(*feed.columns.names)


def read_json_documents(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read files that each contain a single, possibly multiline, JSON array of feed records.

    Any other content, such as a truncated download or an error page, fails the job with the file's
    path, so no table is overwritten with partial data. Each file is loaded whole by one task.
    """
    body = F.ltrim("value", F.lit("\N{BYTE ORDER MARK}"))
    error_msg = F.concat(
        "_metadata.file_path", F.lit(" is not one JSON array of objects")
    )
    items = F.coalesce(
        json_text.parse_object_array(body, feed.fields), F.raise_error(error_msg)
    )
    records = spark.read.text(path, wholetext=True).select(
        F.explode(items).alias("item")
    )
    columns = [json_text.field(F.col("item"), field) for field in feed.fields]
    return records.select(*columns).toDF(*feed.columns.names)


def read_extract(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read JSON Lines files as unparsed ``extract_lines`` rows, numbered in file and line order."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    numbered = ordered_table(lines, ["file_path", "block", "position"]).add(
        line_id=row_number()
    )
    return numbered.rows().select(
        "line_id", F.lit(feed.name).alias("feed"), "file_name", "line_text"
    )


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a small lookup CSV with a header, mapping columns to the schema by position."""
    # An explicit null marker keeps quoted empty strings from being read as null.
    csv_options = {"escape": '"', "multiLine": True, "nullValue": r"\N"}
    return spark.read.csv(path, schema, header=True, mode="FAILFAST", **csv_options)


def read_area_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read the area code lookup CSV (columns: code, region)."""
    return read_lookup_csv(spark, path, RAW_TABLE_SCHEMAS["phone_area_codes"])


def read_state_names(spark: SparkSession, path: str) -> DataFrame:
    """Read the state lookup CSV (columns: name, two-letter code)."""
    table_schema = RAW_TABLE_SCHEMAS["state_names"]
    file_schema = StructType([table_schema["state_name"], table_schema["state_code"]])
    return read_lookup_csv(spark, path, file_schema).select(*table_schema.names)
