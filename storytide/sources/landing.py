"""Read and write captured responses as JSON Lines, the format that fetchers produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storytide.schemas import TableSpec

# Spark's default JSON timestamp format truncates to milliseconds. Malformed lines fail the read,
# because they would otherwise be parsed as all-null responses.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}


def write_json_lines(df: DataFrame, directory: str, spec: TableSpec) -> None:
    """Append rows to `<directory>/<name>.jsonl`, preserving nulls and microsecond precision."""
    writer = df.select(*spec.columns).write.options(**JSON_OPTIONS).mode("append")
    writer.json(f"{directory}/{spec.name}.jsonl")


def read_json_lines(spark: SparkSession, directory: str, spec: TableSpec) -> DataFrame:
    """Read `<directory>/<name>.jsonl` with its declared schema. Response bodies are not parsed."""
    reader = spark.read.schema(spec.ddl).options(**JSON_OPTIONS)
    return reader.json(f"{directory}/{spec.name}.jsonl")
