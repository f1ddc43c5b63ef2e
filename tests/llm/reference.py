"""Runs reference SQL in DuckDB over the tables of a folder or over rows."""

import duckdb


def sql_rows(sql, tables):
    """Sorted rows of a query; ``tables`` maps names to Parquet files or pandas tables."""
    con = duckdb.connect()
    for table, source in tables.items():
        if isinstance(source, str):
            con.execute(f"create view {table} as select * from read_parquet('{source}')")
        else:
            con.register(table, source)
    return ordered(con.execute(sql).fetchall())


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=repr)
