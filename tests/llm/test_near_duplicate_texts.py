"""Only texts that are compared travel between tasks."""

from courtside.llm import ngram_join


def test_unneeded_texts_are_left_where_they_are_read(spark):
    rows = spark.range(4000).selectExpr("nullif(id, 7) as key", "'text' as text")
    wanted = rows.where("key % 80 = 0 or key is null").select(rows["key"].alias("giver"))
    found = [r.key for r in ngram_join._likely(rows, "key", wanted, "giver").collect()]
    assert {None, *range(0, 4000, 80)} <= set(found)
    assert len(found) == len(set(found)) < 1000
