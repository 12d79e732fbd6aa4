"""Helpers for building test tables and comparing results with DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashcycle.models.learners import ModelSize
from cashcycle.sources.schemas import SCHEMAS

# For tests that check a job's outputs rather than model accuracy.
TINY_MODEL_SIZE = ModelSize(scale=0.1, extra_depth=-6)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples in schema order. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame, where `schema` is an input table name or a DDL string."""
    schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pyarrow.parquet.write_table(
            make_arrow_table(SCHEMAS[name], rows), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_stored_rows(folder, name):
    return pyarrow.parquet.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_schema_and_unique_key(df, schema_ddl, key):
    """Assert that the schema matches the DDL and the key is unique. Return a pandas DataFrame."""
    assert df.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
    pandas_df = df.toPandas()
    assert not pandas_df.duplicated(key).any()
    return pandas_df


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function and return a dict mapping each input value to its result."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(df["value"])).collect())


def fetch_sql_records(folder, query):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    result = connection.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_records(actual, expected):
    """Assert that the records match, ignoring row order but not column order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: expected_row[name]
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{actual_row} should have {mismatches}"


def _sort_key(record):
    exact_values = [
        value for value in record.values() if not isinstance(value, float | datetime)
    ]
    return [str(value) for value in exact_values]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def rmse(predicted, actual):
    return math.sqrt(((predicted - actual) ** 2).mean())


def mae(predicted, actual):
    return abs(predicted - actual).mean()
