"""Sparse vectors: their canonical form and their entries as rows."""

from pyspark.sql import functions as F

from pseudolabel.functions import vectors as V

ROWS = "id int, feat_idx array<int>, feat_val array<double>"


def test_canonical_vectors_are_sorted_and_hold_no_zeros(spark):
    # made-up vectors: in order, out of order, with zeros, with a missing value, empty
    rows = [(1, [0, 4], [1.0, 2.0]), (2, [4, 0], [2.0, 1.0]), (3, [0, 3, 4], [1.0, -0.0, 2.0]), (4, [0, 2, 4], [1.0, None, 2.0]), (5, [], [])]
    found = {r.id: (r.feat_idx, r.feat_val) for r in V.with_canonical_vector(spark.createDataFrame(rows, ROWS)).collect()}
    assert found == {**dict.fromkeys(range(1, 5), ([0, 4], [1.0, 2.0])), 5: ([], [])}


def test_entries_become_rows_in_compiled_code(spark):
    rows = spark.createDataFrame([(1, [3, 5], [0.5, 1.5]), (2, [], []), (3, None, None)], ROWS)
    long = V.explode_entries(rows, ["id"])
    assert sorted(map(tuple, long.collect())) == [(1, 3, 0.5), (1, 5, 1.5)]
    outer = V.explode_entries(rows, ["id"], outer=True).where(F.col("feat_index").isNull())
    assert sorted(map(tuple, outer.collect())) == [(2, None, None), (3, None, None)]
    # functions that take a lambda are interpreted entry by entry
    assert "lambda" not in long._jdf.queryExecution().executedPlan().toString()


def test_vectors_are_read_by_position_without_a_map_for_each_position(spark):
    rows = spark.createDataFrame([(1, [0, 3, 6], [1.0, 2.0, 3.0]), (2, [], []), (3, None, None), (4, [2], [5.0])], ROWS)
    idx, val = F.col("feat_idx"), F.col("feat_val")
    listed = V.select_positions(idx, val, F.array(*map(F.lit, [3, 0, 5, 3])))
    found = rows.select("id", V.dense_array(idx, val, 5).alias("dense"), V.entry_indices(listed).alias("at"), V.entry_values(listed).alias("held"))
    assert {row.id: (row.dense, row["at"], row.held) for row in found.collect()} == {
        1: ([1.0, 0.0, 0.0, 2.0, 0.0], [0, 1, 3], [2.0, 1.0, 2.0]), 2: ([0.0] * 5, [], []),
        3: ([0.0] * 5, [], []), 4: ([0.0, 0.0, 5.0, 0.0, 0.0], [], []),
    }
    assert "map_from_arrays" not in found._jdf.queryExecution().optimizedPlan().toString()
