"""Compare Spark results with reference SQL run in DuckDB."""

from collections import Counter
from functools import partial
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from flagfall.cluster import run_in_parallel
from flagfall.plain_sql import plain_sql, with_trip_layers


def collect_rows(df, *columns) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted_values(df, column) -> list:
    return sorted(row[0] for row in df.select(column).collect())


def select(data_dir: str, statement: str) -> pd.DataFrame:
    """Run a SQL statement in DuckDB with the shared trip layers available."""
    return _run_duckdb_query(data_dir, with_trip_layers(statement)).to_pandas()


def assert_matches_plain_sql(spark, query, *data_dirs: str) -> None:
    def compare_results(data_dir):
        actual = query(spark, data_dir).toArrow()
        expected = _run_duckdb_query(data_dir, plain_sql(query))
        assert [(f.name, f.type) for f in actual.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        pd.testing.assert_frame_equal(
            _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=1e-7, obj=data_dir
        )

    run_in_parallel(
        spark, [partial(compare_results, data_dir) for data_dir in data_dirs]
    )


def _run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    """Sort by non-float columns first, so floating-point error in sums cannot change the row order."""
    df = table.to_pandas()
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in df if name not in float_columns]
    sorted_index = (
        df.round(dict.fromkeys(float_columns, 5))
        .sort_values(exact_columns + float_columns)
        .index
    )
    return df.loc[sorted_index].reset_index(drop=True)
