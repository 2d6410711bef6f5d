"""How many stages the Spark jobs of a call have, and how many tasks."""

import uuid


def jobs_of(spark, call) -> list:
    """What Spark's status tracker knows of the jobs started by ``call``."""
    sc, group = spark.sparkContext, uuid.uuid4().hex
    sc.setJobGroup(group, "stages of a call")
    try:
        call()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]
    assert jobs
    return jobs


def most_stages(spark, call) -> int:
    """The most stages that any job started by ``call`` has; 1 if none of them shuffles."""
    return max(len(j.stageIds) for j in jobs_of(spark, call))


def most_tasks(spark, call) -> int:
    """The most tasks that any stage started by ``call`` has."""
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(i) for j in jobs_of(spark, call) for i in j.stageIds]
    return max(s.numTasks for s in stages if s is not None)
