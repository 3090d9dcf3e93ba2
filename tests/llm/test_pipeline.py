import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logvigil.llm.corpus import read_corpus_table
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_packing import assert_gapless


def test_all_stages_apply_despite_executor_loss(spark, data, tmp_path, output, losses):
    docs, labels, benchmark = (
        read_corpus_table(spark, data, name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_df = docs.join(labels.where("quality = 1"), "doc_id").where(
        "n_chars BETWEEN 2000 AND 4000"
    )
    # Synthetic documents: reversing the word order gives unseen texts of equally high quality.
    texts = [
        text
        for (text,) in high_quality_df.select("text")
        .distinct()
        .orderBy("text")
        .take(40)[::10]
    ]
    a, b, c, d = (" ".join(reversed(text.split(" "))) for text in texts)
    passage = " ".join(a.split(" ")[:60])
    injected_texts = {
        "original": a,
        "junk": b.upper().replace(" ", "!! "),
        "copy": a,
        "near_copy": f"{a} and so on",
        "quoting": f"{c}\n{passage}",
        "leaking": f"{d}\n{' '.join(b.split()[:30])}",
        "null": None,
    }
    ids = {name: 10_000 + i for i, name in enumerate(injected_texts)}
    rows = [
        (ids[name], text, None, None, None) for name, text in injected_texts.items()
    ]
    docs = with_conflicting_columns(
        docs.union(spark.createDataFrame(rows + rows[:1], docs.schema))
    )
    benchmark_item = spark.createDataFrame(
        [(999, " ".join(b.split()[:30]))], benchmark.schema
    )
    for name, df in dict(
        documents=docs, labels=labels, benchmark=benchmark.union(benchmark_item)
    ).items():
        df.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")

    layout = corpus_pipeline.run(spark, str(tmp_path), output).toPandas()
    assert len(losses) > 20
    remaining_ids = {row.doc_id for row in docs.select("doc_id").collect()}
    expected_removals = [{"junk", "null"}, {"copy", "near_copy"}, set(), {"leaking"}]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_removals):
        stage_df = spark.read.parquet(f"{output}/{name}")
        assert stage_df.dtypes == docs.dtypes
        text_by_id = dict(stage_df.select("doc_id", "text").collect())
        assert text_by_id.keys() <= remaining_ids
        assert {
            name
            for name, doc_id in ids.items()
            if doc_id in remaining_ids - text_by_id.keys()
        } == expected
        remaining_ids = set(text_by_id)
    assert (
        stage_df.count() == len(text_by_id) > 700
        and set(layout.doc_id) == remaining_ids
    )
    assert text_by_id[ids["original"]] == a and text_by_id[ids["quoting"]] == f"{c}\n"
    assert stage_df.where(~F.length("text").eqNullSafe(F.col("n_chars"))).isEmpty()
    assert_gapless(layout, 1024)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tiny_data, name, stage):
    empty_df = spark.read.parquet(f"{tiny_data}/documents.parquet").limit(0)
    assert stage(spark, empty_df, tiny_data).count() == 0
