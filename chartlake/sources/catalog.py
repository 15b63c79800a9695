"""Register stored tables in the session catalog so they can be queried by name."""

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

from chartlake.sources import files
from chartlake.sources.tables import FolderTable, PartitionedTable


def publish(table: FolderTable, database: str, name: str) -> str:
    """Register or refresh `table` as `database.name` and return its fully qualified name.

    The table is external, so the catalog never manages its files. An existing entry with a
    different location or columns is replaced. New partitions are discovered, limited to the
    selected ones if `table` is a date-filtered view. The table is queryable as soon as this returns.
    """
    spark, table = table.spark, table.as_stored()
    full_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    is_registered = spark.catalog.tableExists(full_name) and _entry_matches_table(
        full_name, table
    )
    if not is_registered:
        _register_table(table, full_name)
    if isinstance(table, PartitionedTable):
        if is_registered and table.chosen_folders:
            _add_selected_partitions(table, full_name)
        else:
            spark.catalog.recoverPartitions(full_name)
    spark.catalog.refreshTable(full_name)
    return full_name


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create `database` at `location` if it does not exist."""
    quoted_location = _location_literal(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {quoted_location}"
    )


def generate_database_name() -> str:
    """Generate a unique database name for a trial run."""
    return f"trial_{uuid.uuid4().hex}"


def _entry_matches_table(full_name: str, table: FolderTable) -> bool:
    """Return whether the catalog entry has the same location and column names as `table`."""
    spark = table.spark
    entry = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {full_name} AS JSON").collect()[0][0]
    )
    if entry["type"] != "EXTERNAL":
        raise ValueError(
            f"The name {full_name} is taken by a view or a table that owns its data."
        )
    locations = {
        files.qualify_path(spark, path)
        for path in (entry["location"], table.data_location())
    }
    columns = {column["name"] for column in entry["columns"]}
    return len(locations) == 1 and columns == set(table.schema.names)


def _register_table(table: FolderTable, full_name: str) -> None:
    location = _location_literal(table.spark, table.data_location())
    clauses = [
        f"({table.schema.toDDL()})",
        f"USING {table.file_format}",
        f"LOCATION {location}",
    ]
    if table.options:
        options = ", ".join(
            f"{key} {_quote_literal(value)}" for key, value in table.options.items()
        )
        clauses.append(f"OPTIONS ({options})")
    if table.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, table.partition_by))})"
        )
    table.spark.sql(f"DROP TABLE IF EXISTS {full_name}")
    table.spark.sql(f"CREATE TABLE {full_name} {' '.join(clauses)}")


def _add_selected_partitions(table: PartitionedTable, full_name: str) -> None:
    def build_partition_clause(path: str) -> str:
        partition_spec = [
            segment.split("=", 1)
            for segment in path.split("/")[-len(table.partition_by) :]
        ]
        assignments = [
            f"{_quote_identifier(name)} = {_quote_literal(unquote(value))}"
            for name, value in partition_spec
        ]
        return f"PARTITION ({', '.join(assignments)}) LOCATION {_quote_literal(path)}"

    if paths := files.list_matching_paths(
        table.spark, table.location, table.chosen_folders
    ):
        table.spark.sql(
            f"ALTER TABLE {full_name} ADD IF NOT EXISTS {' '.join(map(build_partition_clause, paths))}"
        )


def _location_literal(spark: SparkSession, location: str) -> str:
    # Qualify the path, or the catalog would resolve a relative one against its warehouse directory.
    return _quote_literal(files.qualify_path(spark, location))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
