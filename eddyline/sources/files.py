"""File sources: text lines, folders, gzip, declared-schema CSV tables and line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from eddyline.functions.parsing import strict_double, strict_integer

READING_CSV_SCHEMA = StructType([
    StructField("id", StringType()), StructField("timestamp", LongType()), StructField("temp", DoubleType())])


def read_text(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line of a file or of every file in a folder.

    The codec follows the file suffix (``.gz`` files are decompressed); a gzip
    file is not splittable, so it is read by one task.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("file_name"), "value")
    return df


def nonempty_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Drop empty lines; lines of only spaces or tabs are kept."""
    return lines.where(F.length(value_col) > 0)


def csv_record_fields(lines: DataFrame, schema: StructType = READING_CSV_SCHEMA) -> DataFrame:
    """Parse headerless CSV records held as text with a declared three-field schema.

    A record needs three or more fields, an integer second field and a finite
    third field, white space around them ignored. An id in double quotes loses
    the quotes; an empty id is null. Other records are left out.
    """
    names = schema.fieldNames()
    record = F.from_csv("value", ", ".join(f"{n} string" for n in names), {"escape": '"'})
    parsed = lines.withColumn("_record", record).select(
        "*", F.nullif(F.col("_record")[names[0]], F.lit("")).alias(names[0]),
        strict_integer(F.col("_record")[names[1]], "bigint").alias(names[1]),
        strict_double(F.col("_record")[names[2]]).alias(names[2])).drop("_record")
    return parsed.where(F.col(names[1]).isNotNull() & F.col(names[2]).isNotNull())


def read_csv_table(spark: SparkSession, path: str, name: str,
                   schema: StructType = READING_CSV_SCHEMA) -> DataFrame:
    """Headerless CSV files read with a declared schema and registered as table ``name``."""
    df = spark.read.schema(schema).option("header", "false").option("mode", "DROPMALFORMED") \
        .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true").csv(path)
    df = df.where(F.col(schema.fieldNames()[1]).isNotNull() & F.col(schema.fieldNames()[2]).isNotNull()
                  & ~F.isnan(schema.fieldNames()[2]))
    df.createOrReplaceTempView(name)
    return spark.table(name)


def line_stream(spark: SparkSession, folder: str, schema: StructType | str | None = None,
                fmt: str = "text", max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of the files landing in ``folder``, with a declared schema.

    New files are picked up as they appear; which files were read is kept in
    the query's checkpoint, so a restart neither loses nor repeats a line.
    """
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)

