"""Retrain the binary detector as labels arrive, without interrupting the alerts."""

from dataclasses import replace
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.anomalies import BINARY_CLASSES
from logvigil.models.algorithms import RANDOM_FOREST
from logvigil.models.detector import Detector
from logvigil.models.training import TrainingSet
from logvigil.operators.features import binary_examples
from logvigil.sources import files
from logvigil.sources.tables import stream_table
from logvigil.streaming.runs import IMMEDIATE_INTERVAL, RunningJob, StreamRun
from logvigil.streaming.serving import judge_messages


def start_detector_refresh(run: StreamRun, training: str | None = None) -> RunningJob:
    """Start a trainer on the labelled table in ``training``, and a scorer on the messages.

    Whenever the trainer has caught up with new labelled files, it fits a forest on all examples so
    far and saves it as the next version in ``detectors``. The scorer picks up the latest version
    before each micro-batch without restarting, so every request has exactly one row in
    ``verdicts``, which records the ``detector_version`` that scored it.
    """
    registry = f"{run.output}/detectors"
    trainer = _start_trainer(run, training or run.source, registry)
    with trainer.stopped_on_error():
        scorer = _start_scorer(run, registry)
    return RunningJob(trainer.queries + scorer.queries, scorer.result)


def _start_trainer(run: StreamRun, training: str, registry: str) -> RunningJob:
    """Ingest the backlog in batches, then fit once.

    In live mode, each subsequent batch ingests all pending files and retrains.
    """

    def stream_examples(**options) -> DataFrame:
        return binary_examples(
            stream_table(run.spark, training, "labelled_requests", **options)
        )

    backlog = stream_examples(files_per_batch=run.files_per_batch)
    examples = run.table("examples", backlog.schema, rebalance=False)

    def fit_and_save() -> None:
        path = f"{registry}/{examples.version:06d}"
        if examples.partitions and not files.exists(run.spark, path):
            detector = TrainingSet.prepare(examples.read(), BINARY_CLASSES).fit(
                RANDOM_FOREST
            )
            detector.save(run.spark, path)

    def retrain(batch: DataFrame, batch_id: int) -> None:
        examples.append(batch, batch_id)
        fit_and_save()

    backfill_query = replace(run, live=False).each_batch(
        "trainer", backlog, examples.append
    )
    RunningJob([backfill_query], examples.read).finish()
    fit_and_save()
    if not run.live:
        return RunningJob([], examples.read)
    query = run.each_batch(
        "trainer", stream_examples(whole_backlog=True), retrain, IMMEDIATE_INTERVAL
    )
    return RunningJob([query], examples.read)


def _start_scorer(run: StreamRun, registry: str) -> RunningJob:
    load_detector = lru_cache(maxsize=1)(partial(Detector.load, run.spark))

    def score_with_latest(messages: DataFrame) -> DataFrame:
        versions = files.list_names(run.spark, registry)
        if not versions:
            raise ValueError(
                "there are no labelled examples yet to train a first detector on"
            )
        scored = judge_messages(
            messages, load_detector(f"{registry}/{versions[-1]}"), run.strip_protocol
        )
        return scored.withColumn("detector_version", F.lit(int(versions[-1])))

    messages = run.messages()
    predictions = run.table(
        "verdicts", score_with_latest(messages).schema, rebalance=False
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        predictions.append(score_with_latest(batch), batch_id)

    return RunningJob(
        [run.each_batch("scorer", messages, process_batch, IMMEDIATE_INTERVAL)],
        predictions.read,
    )


def stream_detector_refresh(
    spark: SparkSession, source: str, *, training: str | None = None, **settings
) -> DataFrame:
    """Retrain the detector as labelled data arrives, and hot-swap it into the alert stream."""
    return start_detector_refresh(
        StreamRun(spark, source, **settings), training
    ).finish()
