import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["invoice_lines", "csv_lines", "line_changes", "enrollments", "fd_specs"]


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same(df, con, sql):
    got = norm_rows(df.collect())
    want = norm_rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
