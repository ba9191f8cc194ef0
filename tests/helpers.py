"""Test helpers for writing small tables and for reading and comparing results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from habitlens.runtime import session_settings
from habitlens.sources.subscribers import USAGE_COLUMNS

settings = session_settings

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_LINE_COLUMNS = {"file_name": _TEXT, "line_no": _LONG, "raw_line": _TEXT}

COLUMNS = {
    "ratings": {
        "user_id": _LONG,
        "movie_id": _LONG,
        "rating": _DOUBLE,
        "rated_at": _LONG,
    },
    "movies": {"movie_id": _LONG, "title": _TEXT, "genre_flags": pa.list_(_INT)},
    "user_factors": {"user_id": _LONG, "features": pa.list_(pa.float32())},
    "movie_factors": {"movie_id": _LONG, "features": pa.list_(pa.float32())},
    "subscribers": {
        **{
            "subscriber_id": _LONG,
            "district": _TEXT,
            "intl_plan": _TEXT,
            "voice_plan": _TEXT,
        },
        **dict.fromkeys(USAGE_COLUMNS, _DOUBLE),
        "churn": _TEXT,
    },
    "activity_log": {
        "event_id": _LONG,
        "account_id": _LONG,
        "ts": pa.timestamp("us"),
        "item": _TEXT,
    },
    "lineitem": {"l_orderkey": _LONG, "l_partkey": _LONG},
    "part": {"p_partkey": _LONG, "p_brand": _TEXT},
    "rating_lines": _LINE_COLUMNS,
    "subscriber_lines": _LINE_COLUMNS,
    "basket_lines": _LINE_COLUMNS,
    "log_lines": {**_LINE_COLUMNS, "raw_line": pa.binary()},
    "movie_lines": {"line_no": _LONG, "raw_line": pa.binary()},
    "genre_lines": {"line_no": _LONG, "raw_line": _TEXT},
}


def add_parquet_file(data_dir, name, table):
    """Append a Parquet part file to the named table in ``data_dir``."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(data_dir, **tables):
    """Append each list of row tuples to its table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        records = [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]
        add_parquet_file(
            data_dir, name, pa.Table.from_pylist(records, pa.schema(COLUMNS[name]))
        )
    return str(data_dir)


def make_line_rows(file_name, lines):
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def load_vectors(data_dir, entity):
    """Load a factor table as a dictionary of double-precision vectors keyed by id."""
    rows = read(data_dir, f"{entity}_factors").to_pylist()
    return {row[f"{entity}_id"]: np.array(row["features"]) for row in rows}


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _normalise_type(data_type):
    return (
        f"list of {_normalise_type(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ],
        repr(row),
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    if (
        left != right
        and isinstance(left, list | tuple)
        and isinstance(right, list | tuple)
    ):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def assert_dataframes_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and comparing doubles to nine digits."""
    assert [(f.name, _normalise_type(f.type)) for f in actual.schema] == [
        (f.name, _normalise_type(f.type)) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_row_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)
