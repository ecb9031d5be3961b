"""The corpus pipeline from end to end, over a small folder of documents and some rows added to it."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from scoreline.session import materialize, new_run_folder


def test_decisions_of_every_stage_reach_the_sequences(spark, monkeypatch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    good = docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id").where(F.size(F.split("text", r"\s+")) > 100)
    first = good.orderBy("doc_id").select(*docs.columns).limit(1)
    # Made up for the test: copies of a good document, one of them without doc_id, and rows without a text or words.
    copies = [first.withColumn("doc_id", F.lit(x).cast("long")) for x in (10**9, 10**9 + 1, None)]
    empty = [first.withColumns({"doc_id": F.lit(10**9 + 2 + i).cast("long"), "text": F.lit(x).cast("string")}) for i, x in enumerate((None, "", " \n"))]
    folder = new_run_folder(spark, "pipeline_test")
    for part in (docs, *copies, *empty):
        part.write.mode("append").parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")

    written = []
    monkeypatch.setattr(corpus_pipeline, "materialize", lambda rows: written.append(materialize(rows)) or written[-1])
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert len(written) == len(corpus_pipeline.STAGES)
    assert all(stage.columns == docs.columns for stage in written[:-1])
    judged, cleaned, single, mixed = ([r.doc_id for r in stage.select("doc_id").collect()] for stage in written[:-1])

    wanted = {r.doc_id for r in good.select("doc_id").collect()}
    assert len(wanted & set(judged)) >= 0.95 * len(wanted)
    assert not {10**9 + 2, 10**9 + 3, 10**9 + 4} & set(judged)
    assert set(cleaned) <= set(judged)
    assert {10**9, 10**9 + 1, None} <= set(cleaned)
    assert not {10**9, 10**9 + 1} & set(single) and single.count(None) == 1
    known = [x for x in single if x is not None]
    assert len(known) == len(set(known)) and set(known) < set(cleaned)
    assert set(mixed) <= set(single)

    assert set(packed["doc_id"].dropna()) == {x for x in mixed if x is not None}
    assert packed["length"].sum() == packed.loc[packed["start"] == 0, "doc_tokens"].sum()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
