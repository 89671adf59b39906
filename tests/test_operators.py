import pytest
from pyspark.sql import functions as F

from cohortmart.functions import draw_uniform
from cohortmart.operators.dedupe import earliest_per_key, latest_per_key
from cohortmart.operators.expand import expand_steps, expand_weighted, replicate_rows
from cohortmart.operators.integrity import (
    IntegrityError,
    check_foreign_key,
    check_primary_key,
    check_unique,
)
from cohortmart.operators.lookup import lookup_update
from cohortmart.operators.ranking import assign_dense_keys, assign_quota, rank_by_uniform, sample_exact
from cohortmart.operators.schema import ColumnSpec, TableSpec, add_column, conform_schema, drop_column, fill_defaults
from cohortmart.plans.specs import FINAL_SPECS
from cohortmart.plans.warehouse import referencing_closure


def _ranked(df, buckets):
    d = df.withColumn("u", draw_uniform(["id"], "rank"))
    return {r.id: r.position for r in rank_by_uniform(d, "u", ["id"], buckets=buckets).collect()}


def test_rank_is_a_permutation_matching_a_global_sort(spark):
    df = spark.range(5000)
    got = _ranked(df, 16)
    assert sorted(got.values()) == list(range(1, 5001))
    d = df.withColumn("u", draw_uniform(["id"], "rank")).orderBy("u", "id").collect()
    assert all(got[r.id] == i + 1 for i, r in enumerate(d))
    assert _ranked(df.repartition(7), 3) == got


def test_dense_keys_follow_the_order(spark):
    rows = [(u, n) for u in (5, 1, 9, 3) for n in (2, 1, 3)]
    df = spark.createDataFrame(rows, "user_id long, n int").repartition(5)
    keyed = assign_dense_keys(df, ["user_id", "n"], "k", start=10, ranges=4).orderBy("k").collect()
    assert [(r.user_id, r.n) for r in keyed] == sorted(rows)
    assert [r.k for r in keyed] == list(range(10, 22))


@pytest.mark.parametrize("k,flagged", [(0, 0), (3, 3), (9, 5)])
def test_quota_flags_exactly_min_k_n(spark, k, flagged):
    df = spark.range(5).withColumn("u", draw_uniform(["id"], "q"))
    out = assign_quota(df, k, "u", ["id"], out="f")
    assert out.count() == 5
    assert out.where("f").count() == flagged


def test_sample_exact(spark):
    df = spark.range(100).withColumn("u", draw_uniform(["id"], "s"))
    assert sample_exact(df, 10, "u", ["id"]).count() == 10
    assert sample_exact(df, 1000, "u", ["id"]).count() == 100


def test_sample_is_the_start_of_the_global_order(spark):
    rows = [(k, (k * 7919 % 1000) // 2 / 500) for k in range(1000)]  # draws repeat
    df = spark.createDataFrame(rows, "id long, u double")
    order = [i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]))]
    for n in (0, 1, 63, 999, 5000):
        got = {r.position: r.id for r in sample_exact(df, n, "u", ["id"]).collect()}
        assert got == {k + 1: i for k, i in enumerate(order[:n])}


def test_expand_steps_edges(spark):
    df = spark.createDataFrame([(1, None), (2, 0), (3, 2), (4, 20)], "id int, b int")
    counts = {r.id: r.c for r in expand_steps(df, "b", 16).groupBy("id").agg(F.count("*").alias("c")).collect()}
    assert counts == {3: 2, 4: 16}


def test_expand_weighted_and_replicate(spark):
    df = spark.createDataFrame([("a", 2), ("b", None), ("c", 0), ("a", 2)], "city string, w int")
    out = expand_weighted(df, "w", 3)
    assert out.count() == 12
    assert sorted({r.copy for r in out.collect()}) == [1, 2, 3, 4, 5, 6]
    assert replicate_rows(df, 25).count() == 100


def test_expand_weighted_spreads_large_rows(spark, monkeypatch):
    from cohortmart.operators import expand

    monkeypatch.setattr(expand, "CHUNK", 3)
    weights = [("a", 2), ("b", None), ("c", 0), ("a", 2), ("d", 7), (None, 1), ("e", -3)]
    rows = expand.expand_weighted(spark.createDataFrame(weights, "city string, w int"), "w", 4).collect()
    want = [(city, w, copy + 1) for city, w in weights if w for copy in range(4 * w)]
    assert sorted(map(str, (tuple(r) for r in rows))) == sorted(map(str, want))


def test_dense_keys_are_spread_evenly_over_many_ranges(spark):
    df = spark.range(20_000).select((F.col("id") * 7919 % 20_011).alias("k"), F.lit("x").alias("v"))
    keyed = assign_dense_keys(df, ["k"], "n", ranges=40)
    sizes = [r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 4 * 20_000 / 40
    rows = keyed.orderBy("k").collect()
    assert [r.n for r in rows] == [*range(1, 20_001)]


def test_latest_and_earliest_per_key(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, "x"), (2, 5, "x")], "k int, t int, v string")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect()) == [(1, 3, "c"), (2, 5, "x")]
    assert sorted(tuple(r) for r in earliest_per_key(df, ["k"], ["t"]).collect()) == [(1, 1, "a"), (2, 5, "x")]


def test_key_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert {(r.k, r.rows) for r in check_primary_key(df, ["k"]).collect()} == {(1, 2), (None, 2)}
    assert [(r.k, r.rows) for r in check_unique(df, ["k"]).collect()] == [(1, 2)]
    child = spark.createDataFrame([(1,), (9,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in check_foreign_key(child, parent, {"k": "k"}).collect()] == [9]


def test_lookup_update_cases(spark):
    df = spark.createDataFrame([(1, "x", 0), (2, "y", 0), (3, "z", 5), (4, None, 7)], "id int, key string, v int")
    lookup = spark.createDataFrame([("x", 10), ("y", None)], "key string, nv int")
    out = {r.id: r.v for r in lookup_update(df, lookup, {"key": "key"}, {"v": "nv"}).collect()}
    assert out == {1: 10, 2: None, 3: 5, 4: 7}
    repeated = spark.createDataFrame([("x", 1), ("x", 2)], "key string, nv int")
    with pytest.raises(IntegrityError):
        lookup_update(df, repeated, {"key": "key"}, {"v": "nv"}).collect()


SPEC = TableSpec("t", (ColumnSpec("s", "decimal(3,1)"), ColumnSpec("name", "string", 3), ColumnSpec("country", "string", None, "US")))


def test_conform_and_defaults(spark):
    ok = spark.createDataFrame([(6.25, "abc  ")], "s double, name string")
    row = conform_schema(ok, SPEC).first()
    assert (float(row.s), row.name, row.country) == (6.3, "abc", "US")
    with pytest.raises(Exception):
        conform_schema(spark.createDataFrame([(100.0, "a")], "s double, name string"), SPEC).collect()
    with pytest.raises(Exception):
        conform_schema(spark.createDataFrame([(1.0, "abcd")], "s double, name string"), SPEC).collect()
    explicit = spark.createDataFrame([(1.0, "a", None)], "s double, name string, country string")
    assert fill_defaults(explicit, SPEC).first().country is None


def test_schema_changes(spark):
    df = spark.createDataFrame([(1.0, "a")], "s double, name string")
    with pytest.raises(IntegrityError):
        add_column(df, SPEC, ColumnSpec("name", "string"))
    with pytest.raises(IntegrityError):
        drop_column(df, SPEC, "missing")
    added, spec = add_column(df, SPEC, ColumnSpec("extra", "int"))
    assert added.first().extra is None and spec.column_names[-1] == "extra"


def test_truncate_closure():
    assert referencing_closure(FINAL_SPECS, ["dim_users"]) == ["dim_users", "fact_sessions", "fact_program_outcomes"]


def test_checked_writes_keep_old_data_on_failure(spark):
    import uuid

    from cohortmart.operators.schema import ForeignKey, append_rows, create_table, write_table
    from cohortmart.session import shared_dir

    spec = TableSpec("t", (ColumnSpec("id", "bigint"), ColumnSpec("name", "string", 5)), primary_key=("id",))
    path = f"{shared_dir(spark)}/test-table-{uuid.uuid4().hex}"
    assert create_table(spark, spec, path).count() == 0
    with pytest.raises(Exception):
        create_table(spark, spec, path)
    append_rows(spark.createDataFrame([(1, "a")], "id long, name string"), spec, path)
    with pytest.raises(IntegrityError):
        append_rows(spark.createDataFrame([(1, "b")], "id long, name string"), spec, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")]
    child = TableSpec("c", (ColumnSpec("id", "bigint"),), foreign_keys=(ForeignKey("c_t", ("id",), "t", ("id",)),))
    with pytest.raises(IntegrityError):
        write_table(spark.createDataFrame([(2,)], "id long"), child, path + "-child", parents={"t": spark.read.parquet(path)})
