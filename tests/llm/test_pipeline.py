"""The stages keep clean documents, drop what they are for, and encode the rest."""

import random

import corpus_pipeline
from ledgermatch.llm import line_dedup


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n=60: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    passage = text(30)
    clean = {i: text() for i in range(1, 9)}
    boiler = "this line stands in many documents"
    near = clean[1].rsplit(" ", 1)[0] + " changed"
    rows = {**clean, 2: f"{boiler}\n{clean[2]}", 3: f"{clean[3]}\n{boiler}", 20: near, 21: f"{text()} {passage} {text()}",
            22: "too short", 23: None}
    documents = [(i, t, "en", "s", len(t or "")) for i, t in rows.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in got} == set(clean)
    assert all(r["exact"] and r["ids"] for r in got)


def test_near_copies_from_80_percent_on_are_dropped(spark):
    words = [f"w{i}" for i in range(204)]  # 200 shingles; each changed word far from the others costs five
    changed = lambda *places: " ".join("new" if i in places else w for i, w in enumerate(words))
    rows = [(1, changed()), (2, changed(20, 60, 100, 140)), (3, changed(30, 50, 70, 90, 110, 130, 150))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")  # 180 of 220 shared (82 %), and 165 of 235 (70 %)
    assert {r["doc_id"] for r in corpus_pipeline.near_deduplication(spark, docs, "").collect()} == {1, 3}


def test_documents_emptied_by_line_dedup_are_dropped(spark):
    rows = [(1, "a line of its own\nand another one", 0), (2, "and another one\n \nA line of its own", 0), (3, "", 0),
            (4, "a line of its own\nshort", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.line_deduplication(spark, docs, "").collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {1: rows[0][1], 3: "", 4: "short"}


def test_line_dedup_passes_columns_of_any_name(spark):
    names = ["d", "drop", "text_hash", "n_lines", "n_dropped", "others", "row"]
    rows = [(1, "a line of its own", 17, *names), (2, "a line of its own\nshort", 23, *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "n_chars", *names])
    kept = corpus_pipeline.line_deduplication(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], (2, "short", 5, *names)]
    plain = docs.drop("n_lines", "n_dropped")
    counted = line_dedup.drop_repeated_lines(plain, line_dedup.build_index(plain))
    assert {(r["drop"], r["n_lines"], r["n_dropped"]) for r in counted.collect()} == {("drop", 1, 0), ("drop", 2, 1)}
