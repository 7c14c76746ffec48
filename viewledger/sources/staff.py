"""Read and write the staff list as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.schemas import to_ddl
from viewledger.sources.raw_csv import DIALECT

STAFF_COLUMNS = {"emp_id": "bigint", "dept": "string", "salary": "decimal(12,2)"}


def read_staff_list(spark: SparkSession, path: str, null_marker: str = "") -> DataFrame:
    """Read a staff list with a header. A record that does not match the schema fails the job."""
    options = {
        "header": True,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": null_marker,
    }
    staff = (
        spark.read.schema(to_ddl(STAFF_COLUMNS)).options(**DIALECT, **options).csv(path)
    )
    dept = F.col("dept")
    unescaped = F.when(
        dept.startswith(2 * null_marker), F.substr(dept, F.lit(len(null_marker) + 1))
    ).otherwise(dept)
    return staff.withColumn("dept", unescaped)


def write_staff_list(staff: DataFrame, path: str, null_marker: str = "") -> None:
    """Export a staff list to a new folder.

    A non-empty ``null_marker`` distinguishes empty department names from nulls. If a name starts with the
    marker, the marker is escaped by doubling it.
    """
    options = {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    dept = F.col("dept")
    escaped = F.when(
        dept.startswith(null_marker), F.concat(F.lit(null_marker), dept)
    ).otherwise(dept)
    output_df = staff.withColumn("dept", escaped).select(*STAFF_COLUMNS)
    output_df.write.options(**DIALECT, **options).csv(path, nullValue=null_marker)
