"""The training load day by day, each day on the tables that the day before left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload import settings
from civload.plans.training import SESSION_FIELDS, normalized_training, training_merge
from civload.session import new_work_dir
from civload.sources.tables import read_table, write_snapshot

COUNTS = ["records", "courses_added", "sessions_added", "sessions_matched", "sessions_total"]


def daily_training_loads(spark: SparkSession, root: str, label: str = settings.SOURCE_LABEL, out_dir: str | None = None,
                         courses: DataFrame | None = None, sessions: DataFrame | None = None) -> DataFrame:
    """One load for each date of ``fetched_at``, in order, over that date's answers alone.

    A row tells for each date how many records came and what the load added or matched, also when nothing was
    answered. Each day's tables go to ``<out_dir>/<date>/courses`` and ``.../course_sessions``; to go on later, give
    the last ones as ``courses`` and ``sessions`` with the landing rows of new days under ``root``.
    """
    out_dir = out_dir or new_work_dir(spark, "daily_training")
    courses = courses if courses is not None else read_table(spark, root, "courses")
    sessions = sessions if sessions is not None else read_table(spark, root, "course_sessions")
    landing = read_table(spark, root, "training_responses").withColumn("load_date", F.to_date("fetched_at"))
    # All bodies are parsed once; a day then reads its own part.
    records = normalized_training(spark, root, SESSION_FIELDS, landing, ("load_date",)).select(
        "load_date", "seq", "response_id", "pos", "kursus", "tanggal_mulai", "tanggal_selesai", "tahun", "lokasi", "lama_pelatihan")
    records.write.partitionBy("load_date").parquet(f"{out_dir}/records")
    records = spark.read.schema(records.schema).parquet(f"{out_dir}/records")
    seen = {row["load_date"]: row["n"] for row in records.groupBy("load_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    done = []
    for row in landing.select("load_date").distinct().orderBy("load_date").collect():
        day = row["load_date"]
        courses, sessions, counts = training_merge(
            spark, records.where(F.col("load_date") == F.lit(day)), courses, sessions, label, f"{out_dir}/{day}")
        done.append((day, *[({"records": seen.get(day, 0)} | counts)[name] for name in COUNTS]))
    schema = "load_date date, " + ", ".join(f"{name} bigint" for name in COUNTS)
    return write_snapshot(spark.createDataFrame(done, schema), f"{out_dir}/counts")
