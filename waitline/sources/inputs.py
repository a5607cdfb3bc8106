"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from waitline.schemas import INPUT_SCHEMAS
from waitline.settings import KNOWN_MERGERS


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table declared in :data:`waitline.schemas.INPUT_SCHEMAS` from ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that accepts late files. By default, Spark ignores those over a week late."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_input_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using an input table's schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(INPUT_SCHEMAS[table_name])
        .parquet(str(folder))
    )


def get_known_mergers(spark: SparkSession) -> DataFrame:
    """Return the built-in merger mapping as an inline table, so the planner knows its size."""
    values_sql = ", ".join(
        f"('{old_code}', '{successor_code}', DATE '{effective_date}')"
        for old_code, successor_code, effective_date in KNOWN_MERGERS
    )
    return spark.sql(
        f"VALUES {values_sql} AS mergers(old_code, successor_code, effective_date)"
    )
