"""DuckDB views over a folder of tables."""

from __future__ import annotations

import duckdb

TABLES = (
    "cities",
    "machine_events",
    "product_sales",
    "products",
    "machines",
    "points",
    "delimited_lines",
)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
