"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sightings", "spawnpoints", "gym_snapshots", "incidents", "geofence_areas", "area_catalogue",
          "species_names", "nest_geofences")


def duck(data_dir: str, sql: str, overrides: dict[str, str] | None = None) -> pd.DataFrame:
    """Run ``sql`` over views of the tables in ``data_dir``; ``overrides`` maps a view to other Parquet files."""
    con = duckdb.connect()
    for t in TABLES:
        p = (overrides or {}).get(t) or str(Path(data_dir) / f"{t}.parquet")
        if Path(p).exists():
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object and out[c].map(lambda v: isinstance(v, decimal.Decimal)).any():
            out[c] = out[c].map(lambda v: None if v is None else float(v)).astype("float64")
        if str(out[c].dtype).startswith(("datetime", "date")):
            out[c] = out[c].astype(str)
    return out


def assert_frames_match(got: pd.DataFrame, exp: pd.DataFrame, keys: list[str], rtol: float = 1e-9) -> None:
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    got, exp = _normal(got), _normal(exp)
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in got.columns:
        g, e = got[c], exp[c]
        if pd.api.types.is_numeric_dtype(g) and pd.api.types.is_numeric_dtype(e):
            gv, ev = g.astype("float64").to_numpy(), e.astype("float64").to_numpy()
            ok = np.isclose(gv, ev, rtol=rtol, atol=1e-12, equal_nan=True)
            assert ok.all(), f"column {c}: {list(zip(gv[~ok][:5], ev[~ok][:5]))}"
        else:
            gl = [None if (v is None or (isinstance(v, float) and np.isnan(v))) else str(v) for v in g]
            el = [None if (v is None or (isinstance(v, float) and np.isnan(v))) else str(v) for v in e]
            bad = [(a, b) for a, b in zip(gl, el) if a != b]
            assert not bad, f"column {c}: {bad[:5]}"


def assert_matches_sql(df, data_dir: str, sql: str, keys: list[str], rtol: float = 1e-9,
                       overrides: dict[str, str] | None = None) -> None:
    assert_frames_match(df.toPandas(), duck(data_dir, sql, overrides), keys, rtol)
