"""Test that stored tables use ZSTD compression unless the session configures a codec."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starlens.schemas.table import Table
from tests.comparison import collect_rows
from tests.tables import settings

NUMBERS = Table("numbers", {"id": "bigint"})


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_stored_tables_use_default_or_configured_codec(spark, store, chosen, codec):
    with settings(spark, chosen), store.transaction() as tx:
        tx.append(NUMBERS, spark.range(100))
    files = Path(store.location).rglob("part-*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {codec}
    assert sorted(collect_rows(store.read(NUMBERS))) == [(n,) for n in range(100)]
