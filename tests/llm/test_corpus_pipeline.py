import pyarrow as pa

import corpus_pipeline


def test_stages_hand_few_texts_to_python_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    stage = corpus_pipeline.in_small_batches(lambda spark, docs, sf_dir: docs.mapInArrow(sizes, "n long"))
    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    try:
        found = [r["n"] for r in stage(spark, spark.range(0, 5000, 1, 1), "").collect()]
        assert sum(found) == 5000 and max(found) <= 1000
        assert all(hasattr(run, "__wrapped__") for _, run in corpus_pipeline.STAGES)
    finally:
        spark.conf.set(corpus_pipeline.BATCH_ROWS, before)
