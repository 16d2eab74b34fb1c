"""Read, write and validate the leads extract: CSV with a header, and ranges serialized as `["lower","upper")`."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanloom.functions import ranges
from loanloom.sources.schemas import SCHEMAS

RANGE_COLUMNS = ("effective", "asserted")
VALUE_COLUMNS = tuple(
    name for name in SCHEMAS["leads"].names if name not in RANGE_COLUMNS
)
CORRUPT_RECORD_COLUMN = "unreadable_line"
EXTRACT_SCHEMA = StructType(
    [SCHEMAS["leads"][name] for name in VALUE_COLUMNS]
    + [
        StructField(name, StringType())
        for name in (*RANGE_COLUMNS, CORRUPT_RECORD_COLUMN)
    ]
)

# Multiline CSV files are not splittable, so each is read by a single task. This limit keeps them small.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_extract(leads: DataFrame, path: str) -> None:
    """Write the leads as CSV to a new directory. Nulls become empty fields and empty strings become `""`."""
    serialized_df = leads.withColumns(
        {name: ranges.to_literal(name) for name in RANGE_COLUMNS}
    )
    serialized_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract, leaving ranges as strings. Corrupt records are preserved in `unreadable_line`."""
    # Spark replaces an unquoted empty field with `nullValue`, then reads every string equal to it as null. Using a
    # sentinel that never occurs in the data preserves quoted empty strings.
    options = {
        "multiLine": True,
        "nullValue": uuid4().hex,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return (
        spark.read.schema(EXTRACT_SCHEMA).options(**_CSV_OPTIONS, **options).csv(path)
    )


def validate_rows(extract_df: DataFrame) -> DataFrame:
    """Add the parsed range columns and a `quarantine_reason`, which is null for valid rows."""
    reason = F.when(F.isnotnull(CORRUPT_RECORD_COLUMN), "unreadable_line")
    for name in RANGE_COLUMNS:
        reason = (
            reason.when(F.isnull(name), f"null_{name}")
            .when(F.isnull(f"{name}_range"), f"malformed_{name}")
            .when(ranges.is_empty(f"{name}_range"), f"empty_{name}")
        )
    parsed_df = extract_df.withColumns(
        {f"{name}_range": ranges.from_literal(name) for name in RANGE_COLUMNS}
    )
    return parsed_df.withColumn("quarantine_reason", reason)


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with typed range bounds. A null bound means unbounded."""
    bounds = [
        F.col(f"{name}_range.{bound}").alias(f"{name}_{suffix}")
        for name in RANGE_COLUMNS
        for bound, suffix in (("lower", "from"), ("upper", "to"))
    ]
    return validated_df.filter(F.isnull("quarantine_reason")).select(
        *VALUE_COLUMNS, *bounds
    )


def get_quarantined_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original columns and `quarantine_reason`."""
    return validated_df.filter(F.isnotnull("quarantine_reason")).select(
        *EXTRACT_SCHEMA.names, "quarantine_reason"
    )
