"""Key checks against SQL and ingestion counts against pandas."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from loanlens.plans import ingest as J


def test_ingest_counts_match_pandas(spark, sf001):
    got = {r.table_name: r for r in J.ingest_credit_tables_job(spark, sf001).collect()}
    keys = {"application": "SK_ID_CURR", "bureau": "SK_ID_BUREAU", "bureau_balance": None,
            "previous_application": "SK_ID_PREV"}
    for name, key in keys.items():
        raw = pd.read_parquet(f"{sf001}/{name}.parquet")
        table = pq.read_table(f"{sf001}/{name}.parquet")
        nan = sum(pc.sum(pc.is_nan(table[c]).fill_null(False).cast("int64")).as_py() or 0
                  for c in table.column_names if pa.types.is_floating(table[c].type))
        r = got[name]
        assert r.rows == len(raw)
        assert r.nan_values == nan
        assert r.duplicate_rows == int(raw.duplicated().sum())
        assert r.duplicate_keys == (None if key is None else int(raw[key].duplicated().sum()))


def test_repeated_key_leaves_no_output(spark, sf0001, tmp_path):
    for name in ("application", "bureau", "bureau_balance", "previous_application"):
        table = pd.read_parquet(f"{sf0001}/{name}.parquet")
        if name == "previous_application":
            table = pd.concat([table, table.head(1)])
        table.to_parquet(tmp_path / f"{name}.parquet")
    with pytest.raises(ValueError, match="SK_ID_PREV"):
        J.ingest_credit_tables(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
