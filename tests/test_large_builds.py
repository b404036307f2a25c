"""Check that builds validate foreign keys without shuffling each key and leave no scratch copies."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from starlens.errors import ConstraintError
from starlens.operators import joins
from starlens.operators.constraints import verify
from starlens.plans import warehouse
from starlens.schemas import star
from starlens.schemas.table import Table
from starlens.sources.scratch import scratch_location
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import columns
from tests.work import shuffled

NUM_ROWS = 20_000


def test_foreign_keys_are_verified_without_shuffling_each_key(spark, nothing_is_small):
    parent = Table("parent", {"id": "bigint"}, key=("id",))
    child = Table("child", {"id": "bigint"}, key=("id",), references={"id": parent})
    with shuffled(spark) as metrics:
        verify(child, lambda _: spark.range(NUM_ROWS).selectExpr("id + 1 AS id"))
    assert metrics["rows"] < 1.2 * NUM_ROWS
    with pytest.raises(ConstraintError, match="70 values of id that parent lacks"):
        verify(
            child, {child: spark.range(NUM_ROWS), parent: spark.range(70, NUM_ROWS)}.get
        )


@pytest.mark.parametrize(
    "known", [[0, 63, -1, 2**63 - 1], [None, 1, 64, -64, -(2**63)]]
)
def test_find_missing_values_is_exact_across_bigint_range(spark, known):
    referenced = [None, 0, 0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    missing_df = joins.find_missing_values(
        columns(spark, n=referenced), columns(spark, n=known), "n"
    )
    assert_same_rows(
        collect_rows(missing_df), [(n,) for n in set(referenced) - set(known)]
    )


def test_dimension_rebuild_leaves_no_copy_in_checkpoint_dir(spark, sources, store):
    checkpoint_dir = Path(urlparse(scratch_location(spark, "unused")).path).parents[1]
    files_before = set(checkpoint_dir.rglob("part-*"))
    warehouse.rebuild(sources, store, [star.DIM_PERSON])
    assert (
        store.row_count(star.DIM_PERSON)
        and set(checkpoint_dir.rglob("part-*")) <= files_before
    )
