"""The pipeline on a small corpus made up for this test, with documents without ids and clashing columns."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, n_chars int, kept string, spans string"


def test_each_stage_keeps_clean_documents_and_their_columns(spark, tmp_path):
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage, item = text(120), text(25), text(12)
    texts = {
        1: base, 2: base, None: base, 3: base + " " + word(),       # copies, one without an id
        4: text(60), 5: f"{text(30)} {passage} {text(30)}", 6: f"{text(30)} {passage} {text(30)}",
        7: f"{text(40)} {item} {text(40)}", 8: "too short", 9: None, 10: "again and again " * 40}
    rows = [(k, t, len(t or ""), "own", "own") for k, t in texts.items()]
    rows += [(None, text(50), 0, "own", "own"), (None, f"{text(40)} {item.upper()}", 0, "own", "own")]
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, root = spark.createDataFrame(rows, SCHEMA), str(tmp_path)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        [None, None, None, 1, 2, 3, 4, 5, 6, 7], [None, None, None, 4, 5, 6, 7], [None, None, None, 4, 5, 6, 7], [None, None, 4, 5, 6]]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, root))
        assert docs.columns == columns, name
        found = docs.collect()
        assert sorted((r.doc_id for r in found), key=lambda k: k or 0) == ids, name
        assert {(r.kept, r.spans) for r in found} == {("own", "own")}
    left = {r.doc_id: r for r in found}
    assert passage in left[5].text and passage[1:-1] not in left[6].text and left[6].n_chars == len(left[6].text)
    packed = corpus_pipeline.run(spark, root)
    assert sorted({r.doc_id for r in packed.collect()}, key=lambda k: k or 0) == [None, 4, 5, 6]
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), root).count() == 0
