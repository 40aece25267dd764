"""Merging changes into a bucketed snapshot against one merge of everything."""

import glob

from steelyard.operators import quality
from steelyard.plans import batch
from steelyard.sources.buckets import merge_into_buckets, read_buckets
from steelyard.sources.tables import Tables


def content(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_small_change_sets_rewrite_few_buckets(spark, small_dir, scratch):
    costing = Tables(spark, small_dir).job_costing
    late = costing.orderBy("updated_at", "id").limit(3)
    merge_into_buckets(costing.subtract(late), "job_id", scratch, quality.merge_costing, buckets=16)
    before = set(glob.glob(f"{scratch}/bucket=*/version=*/*.parquet"))
    touched = merge_into_buckets(late, "job_id", scratch, quality.merge_costing)
    written = set(glob.glob(f"{scratch}/bucket=*/version=*/*.parquet")) - before
    assert {int(f.split("bucket=")[1].split("/")[0]) for f in written} == set(touched) and 0 < len(touched) <= 3
    assert content(read_buckets(spark, scratch)) == content(quality.merge_costing(costing))
    assert merge_into_buckets(late.limit(0), "job_id", scratch, quality.merge_costing) == []


def test_the_costing_job_repeats_without_change(spark, small_dir, scratch):
    first = content(batch.keyed_upsert(spark, small_dir, scratch))
    assert content(batch.keyed_upsert(spark, small_dir, scratch)) == first == content(quality.merge_costing(Tables(spark, small_dir).job_costing))
