"""The join that spares rows without a partner the shuffle, against a plain one."""

from rowkeeper.llm import membership
from tests.bags import assert_same_bag


def test_equals_a_plain_left_join(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("id % 2000 as id", "concat('t', id) as text").union(spark.sql("select null, 'none'"))
    few = spark.range(0, 2500, 7).selectExpr("id", "array(id, id + 1) as spans")
    want = rows.join(few, "id", "left").collect()
    for bits in (1 << 20, 64):  # a roomy table, and one in which every bit is set
        monkeypatch.setattr(membership, "BITS", bits)
        assert_same_bag(membership.left_join_few(rows, few, "id").collect(), want)
    assert membership.left_join_few(rows, few.limit(0), "id").count() == 3001
