"""Check that Python workers hold only a few megabytes of task data in memory at a time. All test data is synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pagesift.kernels.batches import slice_by_bytes
from pagesift.operators import near_copies
from pagesift.operators.buckets import with_signature
from pagesift.plans.deduplication import Deduplication
from pagesift.session import ARROW_BATCH_SETTING
from tests import made_up
from tests.support import make_df, session_settings

MEGABYTE = 1 << 20


@pytest.mark.parametrize(
    ("rows", "size", "longest"), [(0, 1, 0), (100, 10, 11), (3, 1000, 1)]
)
def test_slice_by_bytes_adapts_to_row_size_and_preserves_rows(rows, size, longest):
    list_array = pa.array([[i] * size for i in range(rows)], pa.list_(pa.int64()))
    slices = list(slice_by_bytes(list_array, 1000))
    assert pa.concat_arrays(slices) == list_array
    assert max(map(len, slices)) == longest


def test_signatures_are_computed_in_small_batches(spark, no_batch_size):
    with_signature(spark.range(1).select(lit("two words").alias("text_norm")))
    assert spark.conf.get(ARROW_BATCH_SETTING) == "4m"


def test_near_dup_search_bounds_tile_memory(spark, no_batch_size, monkeypatch):
    original_find_matches = near_copies.find_matches

    def find_matches_with_memory_limit(tiles, threshold):
        if tiles.nbytes > 2 * MEGABYTE:
            raise MemoryError(f"{tiles.nbytes} bytes of tiles at once")
        return original_find_matches(tiles, threshold)

    monkeypatch.setattr(near_copies, "find_matches", find_matches_with_memory_limit)
    pages = [
        made_up.page(made_up.words(f"t{i}", 300, start))
        for i in range(1000)
        for start in (0, 1)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            Deduplication(
                make_df(spark, "crawl_docs", made_up.shuffle_and_assign_ids(pages))
            )
            .search.pairs()
            .count()
            == 1000
        )
    assert spark.conf.get(ARROW_BATCH_SETTING) == "4m"
