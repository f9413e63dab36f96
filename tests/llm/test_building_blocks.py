from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import functions as F

from sector_uptake.llm.prefix_sums import with_range_buckets, with_exclusive_prefix_sum
from sector_uptake.llm.tiles import compare_in_tiles
from sector_uptake.sources.frames import create_local_df
from tests.llm.corpus import collect_sorted_rows


def test_compares_each_pair_per_key_once_and_splits_hot_keys_into_small_tiles(spark):
    def cross_join_ids(left, right):
        assert 0 < len(left) < 25 and 0 < len(right) < 25
        return pa.table(
            list(zip(*product(left["id"].to_pylist(), right["id"].to_pylist()))),
            ["one", "other"],
        )

    # Key 0 is a hot key, key 1's single row fills five blocks, and key 9 has no match on the left side.
    rows = (
        [(n, 0, 0.1) for n in range(100)]
        + [(100, 1, 5.0)]
        + [(101 + n, 2 + n % 3, 0.1) for n in range(9)]
    )
    right = create_local_df(
        spark, [*rows, (200, 9, 0.1)], "id long, key long, load double"
    )
    right = right.withColumn("lot", F.xxhash64("id"))
    pairs = compare_in_tiles(
        right.filter("key != 9"), right, cross_join_ids, "one long, other long"
    )
    assert collect_sorted_rows(pairs) == [
        (a[0], b[0]) for a, b in product(rows, rows) if a[1] == b[1]
    ]


def test_prefix_sums_carry_across_range_buckets_within_each_group(spark):
    df = with_range_buckets(
        spark.range(300).selectExpr("id", "nullif(id % 3 = 0, false) as kind"),
        "kind",
        "id",
    )
    prefix_sums = dict(
        collect_sorted_rows(
            with_exclusive_prefix_sum(df, ["kind"], ["id"], F.col("id"), "before"),
            "id",
            "before",
        )
    )
    assert df.filter("kind is null").select("stretch").distinct().count() > 1
    for ids in (range(0, 300, 3), [n for n in range(300) if n % 3]):
        assert [prefix_sums[n] + n for n in ids] == list(accumulate(ids))
