"""A join whose rows mostly share one key gives what a plain join gives."""

from sarraf.llm.hot_keys import join_by_key


def test_hot_common_and_null_keys(spark):
    keys = [None] * 3 + [0] * 1200 + [1 + i // 2 for i in range(2400)]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key long")
    counts = {k: keys.count(k) for k in set(keys) if k is not None and k % 3 == 0}
    assert len({n * 1000 > len(keys) for n in counts.values()}) == 2  # hot and common keys
    values = spark.createDataFrame([(k, -k, n) for k, n in counts.items()] + [(9999, 0, 1)], "key long, value long, n long")
    joined = join_by_key(rows, values, "key", "n")
    assert joined.columns == ["key", "id", "value"]
    assert sorted(map(tuple, joined.collect())) == sorted((k, i, -k) for i, k in enumerate(keys) if k in counts)


def test_no_rows(spark):
    rows = spark.createDataFrame([], "id long, key long")
    values = spark.createDataFrame([], "key long, value long, n long")
    assert join_by_key(rows, values, "key", "n").isEmpty()
