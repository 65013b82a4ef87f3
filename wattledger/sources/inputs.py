"""Read and validate input tables, each a `<name>.parquet` file or folder with a declared schema."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.errors import InputError
from wattledger.schemas import FUEL_CODES, INPUT_SCHEMAS
from wattledger.sources.folders import Folder


def get_input_location(folder: Folder, table_name: str) -> Folder:
    """Return the location of an input table."""
    return folder / f"{table_name}.parquet"


def read_input(folder: Folder, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    path = get_input_location(folder, table_name).existing_path()
    return folder.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def list_available_inputs(folder: Folder) -> list[str]:
    """Return the names of the input tables present in `folder`."""
    return [name for name in INPUT_SCHEMAS if get_input_location(folder, name).exists()]


def check_inputs(folder: Folder, table_names: Iterable[str]) -> None:
    """Validate inputs up front, reporting all missing tables, missing columns and type mismatches.

    Without this check, a column missing from the files would silently be read as null. A table
    with no data files yet passes validation.
    """
    errors = []
    for name in table_names:
        location = get_input_location(folder, name)
        if not location.exists():
            errors.append(f"{name} is missing from {folder.path}")
            continue
        if all(entry.startswith(("_", ".")) for entry in location.names()):
            continue
        actual_types = dict(folder.spark.read.parquet(location.path).dtypes)
        for field in INPUT_SCHEMAS[name]:
            actual = actual_types.get(field.name, "missing")
            expected = field.dataType.simpleString()
            if actual != expected:
                errors.append(f"{name}.{field.name} is {actual} but must be {expected}")
    if errors:
        raise InputError("; ".join(errors))


def check_unique_key(lookup_df: DataFrame, key: str) -> None:
    """Raise `InputError` if a lookup table has duplicate keys, which would fan out a join."""
    duplicate = lookup_df.groupBy(key).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise InputError(
            f"lookup key {key} = {duplicate[key]!r} occurs {duplicate['count']} times"
        )


def build_standard_fuel_types(spark: SparkSession) -> DataFrame:
    """Build a `fuel_types` table from the built-in fuel codes."""
    rows = [
        {"fuel_code": code, "fuel_category": fuel}
        for fuel, codes in FUEL_CODES.items()
        for code in codes
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
