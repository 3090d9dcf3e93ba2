"""Check that peak task memory is small relative to the executor heap. All texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logvigil.llm import repeats
from logvigil.llm.near_duplicates import near_duplicate_classes
from logvigil.llm.packing import cut_pieces
from logvigil.llm.quality import fit_quality_model
from logvigil.llm.tokens import Encoder, count_tokens
from tests.helpers import physical_plan
from tests.llm.test_tokens import tokenizer_path

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MIB = 2**20
# A memory pool must outlive every buffer allocated from it.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def numbered_texts(spark, num_docs, words_per_doc):
    text = F.repeat(F.format_string("word%05d ", "id"), words_per_doc)
    ids = spark.range(num_docs, numPartitions=2)
    return ids.select((F.col("id") + 1).alias("doc_id"), text.alias("text"))


def fit_by_parity(docs):
    return fit_quality_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality"))


@pytest.mark.parametrize(
    "operator",
    [
        fit_by_parity,
        near_duplicate_classes,
        repeats.mark_repeats,
        count_tokens,
        cut_pieces,
    ],
)
def test_arrow_batch_size_is_bounded_for_long_texts(spark, operator):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    session = spark.newSession()
    operator(numbered_texts(session, 2, 10))
    batches = (
        numbered_texts(session, 2_000, 1_000)
        .mapInArrow(measure_batch_sizes, "bytes long")
        .collect()
    )
    assert sum(batch.bytes for batch in batches) > 19 * MIB
    assert max(batch.bytes for batch in batches) < 5 * MIB


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    cut_pieces(numbered_texts(session, 2, 10))
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


def test_fitting_uses_one_python_worker_per_task(spark, monkeypatch):
    plans, dataframe_cls = [], type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_spy(df, *args):
        plans.append(physical_plan(df))
        return map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    assert fit_by_parity(numbered_texts(spark, 20, 10)).examples == (10, 10)
    (plan,) = plans
    assert "Exchange" in plan[: plan.index("ArrowEvalPython")]


def test_encoding_allocates_little_memory_beyond_cache():
    words = [f"w{i}" for i in range(300_000)]
    texts = pa.array(
        [" ".join(words[start : start + 1_000]) for start in range(0, 300_000, 1_000)]
    )
    encoder = Encoder(tokenizer_path())
    counts = encoder.lengths(texts)
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(COUNTING_POOL)
    try:
        assert (encoder.ids(texts[:5])[1] == counts[:5]).all()
    finally:
        pa.set_memory_pool(original_pool)
    assert 0 < COUNTING_POOL.max_memory() < 4 * MIB


def test_reduce_peak_memory_is_below_twice_shard_size():
    records = np.zeros(2**19, repeats._OCCURRENCE_DTYPE)
    records["key"] = np.random.default_rng(1).integers(2**32, size=len(records))
    records["doc_id"], records["weight"] = np.arange(len(records)), 1

    def group_without_resolving(occurrences):
        grouped = repeats._group_occurrences(occurrences, repeats.DEFAULT_MIN_BYTES)[0]
        return grouped[:0], grouped

    tracemalloc.start()
    try:
        ((_, unresolved),) = repeats._reduce_shard(
            iter([records]), repeats._OCCURRENCE_DTYPE, group_without_resolving
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * records.nbytes
    assert (np.concatenate(unresolved)["key"] == np.sort(records["key"])).all()
