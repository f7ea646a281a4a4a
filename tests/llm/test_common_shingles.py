"""The order of shingles: which are common, and how they are told apart."""

import time

import numpy as np

from croplens.llm import near_duplicates


def test_common_shingles_are_found_quickly_in_a_long_table():
    chooser = np.random.default_rng(3)
    table = np.sort(chooser.integers(0, 1 << 63, near_duplicates.COMMON_SHINGLES, dtype=np.uint64))
    values = np.sort(np.concatenate([table[::5000], chooser.integers(0, 1 << 63, 100, dtype=np.uint64)]))
    expected = np.isin(values, table)
    began = time.process_time()
    for _ in range(1000):
        found = near_duplicates._contained(values, table)
    assert time.process_time() - began < 1
    assert (found == expected).all() and found.any() and not found.all()
    assert not near_duplicates._contained(values, table[:0]).any()


def test_most_frequent_shingles_fill_the_table(spark):
    counts = spark.range(20_000).selectExpr("id as shingle", "if(id < 100, 1000 + id, 5) as n")
    found = [r.shingle for r in near_duplicates._most_frequent(counts, 5_000).collect()]
    assert set(range(100)) <= set(found) and 4_500 < len(found) < 5_500
    assert sorted(r.shingle for r in near_duplicates._most_frequent(counts, 20_000).collect()) == list(range(20_000))
