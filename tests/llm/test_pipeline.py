"""The corpus pipeline on real-size documents with made-up ones planted among them."""

from __future__ import annotations

import os

import corpus_pipeline


def test_each_stage_takes_out_what_it_is_for(spark, data_dir, tmp_path):
    source, base = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(f"{base}/benchmark.parquet")
    item = spark.read.parquet(f"{base}/benchmark.parquet").orderBy("item_id").first().text

    def run(rows):
        spark.createDataFrame(rows, docs.schema).write.mode("overwrite").parquet(f"{base}/documents.parquet")
        return {r.doc_id: r for r in corpus_pipeline.run(spark, base).collect()}

    rows = [tuple(r) for r in docs.collect()]
    before = run(rows)
    sound = sorted((r for r in rows if r[0] in before and before[r[0]].decoded == r[1] and r[1].isascii() and len(r[1].split()) > 150), key=lambda r: r[0])
    first, second, third, fourth = [r for r in sound if r[2] == sound[0][2]][:4]

    def planted(key, text):
        return (key, text, first[2], "made-up", len(text))

    # Words in another order are another text, but each passage of 50 bytes or more is cut.
    passage, own, other = second[1][:600], *(" ".join(r[1].split()[::-1]) for r in (third, fourth))
    after = run([
        *rows,
        planted(10**6, "#$% " * 100),
        planted(10**6 + 1, first[1]),
        planted(10**6 + 2, f"{other} {item}"),
        planted(10**6 + 3, f"{own[: len(own) // 2]}\n{passage}"),
    ])
    assert after.keys() - before.keys() == {10**6 + 3}
    assert all(after[i].decoded == r.decoded for i, r in before.items())
    left = after[10**6 + 3].decoded
    assert own[:100] in left and passage not in left and len(left) < len(own) // 2 + 100


def test_kept_ids_are_not_broadcast(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
