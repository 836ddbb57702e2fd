"""Build the `report_files` table by listing folders of previous reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in a report folder, optionally partitioned by `shop_id=<number>`.

    Only text files are opened; workbooks are listed from their metadata.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    shop_id = F.col("shop_id") if "shop_id" in files_df.columns else F.lit(0)
    metadata_columns = [
        shop_id.cast("bigint").alias("shop_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    ]
    is_text = F.col("path").endswith(".txt")
    text_df = files_df.filter(is_text).select(
        *metadata_columns, F.col("content").cast("string")
    )
    return text_df.unionByName(
        files_df.filter(~is_text).select(*metadata_columns), allowMissingColumns=True
    )
