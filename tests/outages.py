"""Fault injection helpers that repeatedly drop shuffle outputs while a query runs."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from threading import Event

# Drop the shuffle outputs for one in every N jobs that read a shuffle.
_JOBS_PER_LOSS = 3


def assert_recovers_from_shuffle_loss(spark, query, data_dir):
    """Assert that the query returns the same rows when shuffle outputs are dropped to simulate executor loss."""
    expected = _rows(query(spark, data_dir))
    finished = Event()
    with ThreadPoolExecutor(1) as pool:
        stage_ids_future = pool.submit(_drop_shuffle_outputs, spark, finished)
        try:
            actual = _rows(query(spark, data_dir))
        finally:
            finished.set()
    stages = map(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids_future.result()
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "No stage had to be run again."
    assert actual == expected and expected


def _rows(df):
    return Counter(map(repr, df.collect()))


def _drop_shuffle_outputs(spark, finished):
    """Periodically drop shuffle outputs until ``finished`` is set, and return the stage IDs of the shuffle jobs seen."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    executor_id = spark_env.executorId()
    seen_job_ids = set()
    stage_ids = set()
    while not finished.wait(0.002):
        for job in map(
            status_tracker.getJobInfo,
            set(status_tracker.getActiveJobsIds()) - seen_job_ids,
        ):
            if job and len(job.stageIds) > 1:
                if len(seen_job_ids) % _JOBS_PER_LOSS == 0:
                    map_output_tracker.removeOutputsOnExecutor(executor_id)
                seen_job_ids.add(job.jobId)
                stage_ids.update(job.stageIds)
    return stage_ids
