"""Pages and lookups on the exported sale table."""

from __future__ import annotations

import glob

import pytest

from shoplytics.operators import ranking, sales
from shoplytics.plans import loads
from shoplytics.sources import sinks
from tests.conftest import data_dir, duck

DAY = "2024-03-05"


@pytest.fixture(scope="module")
def stored(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/sale_daycount.parquet")


def test_exported_pages_equal_those_of_the_warehouse(spark, stored, scratch):
    loads.export_sale_day(stored, DAY, scratch, chunk_rows=60)
    exported = sinks.read_serving(spark, scratch, "sales")
    n_files = len(glob.glob(f"{scratch}/dt={DAY}/*.parquet"))
    hits = sales.search_hits(stored, DAY, "red").count()
    assert n_files > 4 and hits > 40
    for page_no, size in ((1, 10), (2, 17), (hits // 10 + 1, 10), (3, hits // 3), (1, hits + 5), (hits, 10)):
        page = sales.exported_page(exported, DAY, "red", page_no, size).orderBy("pos").collect()
        assert page == sales.sale_page(stored, DAY, "red", page_no, size).orderBy("pos").collect()
    middle = sales.exported_page(exported, DAY, "red", hits // 20, 10)
    plan = middle._jdf.queryExecution().executedPlan().toString()
    assert "file_name" in plan and middle.count() == 10
    with pytest.raises(ValueError):
        sales.exported_page(exported, DAY, "red", 0, 10)


def test_far_pages_equal_near_ones(stored, monkeypatch):
    near = sales.sale_page(stored, DAY, "red", 2, 15).orderBy("pos").collect()
    lookup = sales.term_lookup(stored, "sku_tm_id", "1003", 5, 10).orderBy("pos").collect()
    monkeypatch.setattr(ranking, "FIRST_ROWS", 0)
    assert near == sales.sale_page(stored, DAY, "red", 2, 15).orderBy("pos").collect() and len(near) == 15
    assert lookup == sales.term_lookup(stored, "sku_tm_id", "1003", 5, 10).orderBy("pos").collect()


def test_files_have_bloom_filters_for_lookups(spark, stored, scratch):
    loads.export_sale_day(stored, DAY, scratch)
    metadata = f"SELECT DISTINCT path_in_schema FROM parquet_metadata('{scratch}/dt={DAY}/*.parquet') WHERE bloom_filter_offset IS NOT NULL"
    assert {c for (c,) in duck(data_dir("sf0.01")).execute(metadata).fetchall()} == set(sinks.SALE_LOOKUPS)
    exported = sinks.read_serving(spark, scratch, "sales")
    user = exported.first().user_id
    found = sales.term_lookup(exported, "user_id", user, 0, 1000).count()
    assert found == stored.where(f"dt = '{DAY}' and user_id = '{user}'").count() > 0
