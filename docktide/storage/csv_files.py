"""Read and write CSV that is compatible with spreadsheets and dashboards and round-trips strings losslessly."""

import posixpath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from docktide.storage import files

# Override Spark's defaults, which escape quotes with a backslash, trim values and use a T separator in timestamps.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV files, each with a header."""
    return rows.write.format("csv").options(**_CSV_OPTIONS)


def replace_csv(rows: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with ``rows`` as CSV. The previous output stays readable until the write completes."""
    with files.publishing(rows.sparkSession, output_dir, replace=True) as staging_dir:
        csv_writer(rows).save(staging_dir)


def replace_csv_file(rows: DataFrame, output_path: str) -> None:
    """Like :func:`replace_csv`, but write a single named file. This runs in one task, so use it for small reports."""
    spark = rows.sparkSession
    output_path = files.qualify_path(spark, output_path)
    with files.staging(spark, posixpath.dirname(output_path)) as staging_dir:
        csv_writer(rows.coalesce(1)).option("maxRecordsPerFile", 0).save(staging_dir)
        (part_file,) = [
            name
            for name in files.children(spark, staging_dir)
            if name.startswith("part-")
        ]
        files.swap(spark, f"{staging_dir}/{part_file}", output_path)


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read CSV files using ``schema``. A header that does not match the schema causes an error."""
    # Unquoted empty fields are always null. A custom nullValue stops quoted empty strings from becoming null too.
    options = {
        "multiLine": True,
        "recursiveFileLookup": True,
        "enforceSchema": False,
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(location)
