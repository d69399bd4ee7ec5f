"""Convert run reports to DataFrames so they can be stored and queried like any other table."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def reports_to_df(
    spark: SparkSession, reports: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame with one row per report, keeping only the fields in `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(list(reports), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
