"""Context managers that capture Spark execution metrics for the queries run inside them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _scala_seq_to_list(spark: SparkSession, scala_seq) -> list:
    return list(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq))


def _wait_for_listener_bus(spark: SparkSession):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context


@contextmanager
def broadcast_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each broadcast table."""
    store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []

    def get_next_execution_id() -> int:
        _wait_for_listener_bus(spark)
        return (
            store.executionsList().last().executionId() + 1
            if store.executionsCount()
            else 0
        )

    first_execution_id = get_next_execution_id()
    yield row_counts
    for execution_id in range(first_execution_id, get_next_execution_id()):
        if store.execution(execution_id).isEmpty():
            continue
        metric_pairs = _scala_seq_to_list(
            spark, store.executionMetrics(execution_id).toSeq()
        )
        metric_values = defaultdict(
            lambda: "0", {pair._1(): pair._2() for pair in metric_pairs}
        )
        row_counts += [
            int(metric_values[metric.accumulatorId()].replace(",", ""))
            for node in _scala_seq_to_list(
                spark, store.planGraph(execution_id).allNodes()
            )
            if node.name() == "BroadcastExchange"
            for metric in _scala_seq_to_list(spark, node.metrics())
            if metric.name() == "number of output rows"
        ]


@contextmanager
def task_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle read row count of each task."""
    tracker = spark.sparkContext.statusTracker()
    store = _wait_for_listener_bus(spark).statusStore()
    row_counts = []
    existing_job_ids = set(tracker.getJobIdsForGroup())
    yield row_counts
    _wait_for_listener_bus(spark)
    new_jobs = map(
        tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - existing_job_ids
    )
    row_counts += [
        task.taskMetrics().get().shuffleReadMetrics().recordsRead()
        for stage_id in {stage_id for job in new_jobs for stage_id in job.stageIds}
        for task in _scala_seq_to_list(spark, store.taskList(stage_id, 0, 1 << 20))
    ]


@contextmanager
def scanned_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with input rows per stage, including streaming jobs."""

    def get_jobs_by_id() -> dict:
        return {
            job.jobId(): job for job in _scala_seq_to_list(spark, store.jobsList(None))
        }

    store = _wait_for_listener_bus(spark).statusStore()
    row_counts = []
    existing_jobs = get_jobs_by_id()
    yield row_counts
    _wait_for_listener_bus(spark)
    new_jobs = [
        job for job_id, job in get_jobs_by_id().items() if job_id not in existing_jobs
    ]
    stage_ids = {
        stage_id
        for job in new_jobs
        for stage_id in _scala_seq_to_list(spark, job.stageIds())
    }
    tracker = spark.sparkContext.statusTracker()
    # Spark evicts skipped stages from the status store first, so check that each still exists.
    row_counts += [
        store.lastStageAttempt(n).inputRecords()
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]
