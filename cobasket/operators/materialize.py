"""Cut lineage between the levels of an iterative job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cobasket.session import checkpoint_root

ADAPTIVE = "spark.sql.adaptive.enabled"
CONSTRAINTS = "spark.sql.constraintPropagation.enabled"


def _fixed_planning(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, but whose plans are not changed while they run.

    Copies made in it carry no constraints: Spark loses track of the columns
    these name when two copies with a column in common are united.
    """
    other = spark.newSession()
    known = other.conf.getAll
    for name, value in spark.conf.getAll.items():
        if known.get(name) != value and other.conf.isModifiable(name):
            other.conf.set(name, value)
    other.conf.set(ADAPTIVE, "false")
    other.conf.set(CONSTRAINTS, "false")
    return other


def _planned_by(df: DataFrame, spark: SparkSession) -> DataFrame:
    """``df`` as a DataFrame of ``spark``, to be planned with that session's settings."""
    name = f"cobasket_{uuid.uuid4().hex}"
    df.createGlobalTempView(name)
    try:
        return spark.table(f"global_temp.{name}")
    finally:
        df.sparkSession.catalog.dropGlobalTempView(name)


def _kept(df: DataFrame, keep_partitioning: bool, observation: Observation | None = None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    if keep_partitioning:
        df = _planned_by(df, _fixed_planning(spark))
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    out = df.checkpoint(eager=True)
    return _planned_by(out, spark) if keep_partitioning else out


def materialize(df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Compute ``df`` once and keep a reliable copy in the checkpoint folder.

    The eager checkpoint is a single job that computes and writes each
    partition; the copy survives lost executors.  With ``keep_partitioning``
    the planner still knows the copy's hash partitioning afterwards, so later
    aggregations on those keys need no shuffle.  That takes a plan without
    adaptive changes, which a session of its own provides: the settings of the
    caller's session, and jobs running in it, are left alone.
    """
    return _kept(df, keep_partitioning)


def materialize_counted(df: DataFrame, keep_partitioning: bool = False) -> tuple[DataFrame, int]:
    """:func:`materialize` plus the row count, observed by the same job."""
    observation = Observation(f"rows-{uuid.uuid4().hex}")
    out = _kept(df, keep_partitioning, observation)
    return out, int(observation.get["rows"])
