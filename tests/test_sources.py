"""Tables by file type."""

from __future__ import annotations

from tabforge.plans import cost
from tabforge.session import work_dir


def test_a_pair_stored_as_csv_loads_like_parquet(spark, tables_dir):
    folder = work_dir(spark, "test-csv")
    for name in ("cost_train", "cost_test"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").write.option("header", True).csv(f"{folder}/{name}.csv")
    got, want = cost.train_test_load(spark, folder), cost.train_test_load(spark, tables_dir)
    assert got.schema == want.schema and got.count() == want.count()
    assert sorted(r.data_id for r in got.collect()) == sorted(r.data_id for r in want.collect())
