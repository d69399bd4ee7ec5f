"""Export tables as JSON Lines (one object per line), so that the write stays distributed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labtally.functions.times import epoch_millis
from labtally.sinks.loading import Target

DECIMAL_PLACES = 10


def format_json_values(df: DataFrame) -> DataFrame:
    """Convert timestamps to epoch millis and round doubles to ten places, as consumers expect."""
    converters = {
        "timestamp_ntz": epoch_millis,
        "timestamp": F.unix_millis,
        # JSON cannot represent NaN or infinity, so they become null.
        "double": lambda value: F.when(
            F.abs(value) < float("inf"), F.round(value, DECIMAL_PLACES)
        ),
    }
    return df.withColumns(
        {
            name: converters[data_type](df[index])
            for index, (name, data_type) in enumerate(df.dtypes)
            if data_type in converters
        }
    )


def export_json(table: Target, path: str) -> StructType:
    """Write a stored table to a new directory of JSON files, and return the exported schema."""
    formatted_df = format_json_values(table.read())
    formatted_df.write.json(path, ignoreNullFields=False, lineSep="\n")
    return formatted_df.schema


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read each raw JSON `record` along with its parsed fields. Malformed records fail the read."""
    parsed = F.from_json("record", schema, {"mode": "FAILFAST"})
    records = spark.read.text(path, lineSep="\n").toDF("record")
    return records.withColumn("parsed", parsed).select("record", "parsed.*")
