"""The whole corpus pipeline on a small corpus made up for the test, stage by stage."""

import random

from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, lang string, source string, removed_sentences int"


def _prose(seed, number):
    source = random.Random(seed)
    words = ["".join(source.choices("abcdefghij", k=source.randint(2, 8))) for _ in range(number)]
    return ". ".join(" ".join(words[i:i + 9]) for i in range(0, number, 9)) + "."


def test_each_stage_takes_out_what_it_is_for(spark, scratch):
    texts = {}
    for i in range(240):  # every other one is half junk
        size = 80 + 7 * i % 120
        texts[i] = _prose(i, size) if i % 2 == 0 else _prose(i, size // 2) + " $$$ ###" * (size // 4)
    copied, passage, item = _prose(900, 140), _prose(901, 60), _prose(902, 30)
    texts |= {300: copied, 301: copied + " more", 302: f"{_prose(903, 60)}\n{passage}\n{_prose(904, 60)}",
              303: f"{_prose(905, 80)}\n{passage}\n{_prose(906, 80)}", 304: f"{_prose(907, 60)}\n{item}\n{_prose(908, 60)}",
              305: None, 306: ""}
    folder = f"{scratch}/corpus"
    documents = spark.createDataFrame([(i, text, "en", None, 3) for i, text in texts.items()], COLUMNS)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/after_{name}")
        docs = spark.read.parquet(f"{folder}/after_{name}")
        assert name == "packing" or docs.columns == documents.columns
        after[name] = docs.collect()
    ids = {name: {r["doc_id"] for r in rows} for name, rows in after.items()}

    assert ids["quality"] - {305, 306} == set(range(0, 240, 2)) | {300, 301, 302, 303, 304}
    assert ids["quality"] - ids["near_duplicates"] == {301}
    left = {r["doc_id"]: r["text"] for r in after["repeated_passages"]}
    assert left == {i: texts[i].replace(passage + "\n", "") if i == 303 else texts[i] for i in ids["near_duplicates"]}
    assert ids["repeated_passages"] - ids["benchmark"] == {304}
    assert ids["packing"] == ids["benchmark"]
