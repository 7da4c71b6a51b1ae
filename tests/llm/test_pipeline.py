"""The corpus pipeline on made-up documents.  The insults are invented words."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeionrstlm", k=rng.randint(2, 8)))
    prose = lambda n: "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(n))
    junk = lambda: "\n".join("| 404 >> " + "$$ " * rng.randint(2, 9) for _ in range(5))
    texts = {k: prose(6) if k % 3 else junk() for k in range(300)}
    toxic = {k for k in texts if k % 10 == 1}
    for k in toxic:
        texts[k] += "\nYou blorgface, all of you are blorgface people"
    item = " ".join(word() for _ in range(30))
    clean = {k for k in texts if k % 3 and k not in toxic}
    texts |= {1000: texts[2], 1001: texts[2] + " end", 1002: texts[5] + "\n" + item}
    rows = [(k, t, "xx", "made", len(t), 7) for k, t in texts.items()] + [(2, texts[2], "xx", None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, `row` int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k % 3 > 0), int(k in toxic)) for k in range(300)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), name)
        assert docs.schema == spark.read.parquet(f"{scratch}/documents.parquet").schema, name
    left = docs.collect()
    assert sorted(r["doc_id"] for r in left) == sorted(clean)
    assert all(r["text"] == texts[r["doc_id"]] for r in left)
    name, last = corpus_pipeline.STAGES[-1]
    assert {r["doc_id"] for r in last(spark, docs, scratch).collect()} == clean


def test_short_benchmark_items_drop_nothing(spark, scratch):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "yes"), (2, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes, it is"), (2, f"so {item} yes")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.without_benchmarks(spark, docs, scratch).collect()] == [1]


def test_no_documents(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
