"""The live fetch: offices of the units, employees of the offices, training of the employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.plans.records import listed_offices
from civload.plans.roster import roster_pairs
from civload.session import new_work_dir
from civload.sources.fetch import FetchPolicy
from civload.sources.retry import Service, fetch_until_answered
from civload.sources.tables import table_path, write_snapshot


def fetch_all(spark: SparkSession, units: DataFrame, offices: Service, employees: Service, training: Service,
              out_root: str, partitions: int, policy: FetchPolicy = FetchPolicy(), pages: DataFrame | None = None) -> DataFrame:
    """Land the answers of all three services under ``out_root``, where the loads read them.

    Each stage asks until every request is answered or used up its tries, then the next one asks for what the
    answers list. A stopped run goes on from the landing tables when called again with the same folder. ``pages``
    (kode_kantor, page) names further pages of large offices. ``partitions`` is the number of requests that may
    be under way at once.

    Returns the requests without an answer (service, request, tries, http_status, error, outcome), a table
    written once for each run."""
    path = lambda name: table_path(out_root, name)
    done = {"office": fetch_until_answered(units.select("kode_unit"), offices, path("office_responses"), partitions, policy)}
    listed = listed_offices(spark, out_root).withColumn("page", F.lit(1))
    if pages is not None:
        listed = listed.union(pages.select("kode_kantor", "page").join(listed, "kode_kantor", "left_semi"))
    done["employee"] = fetch_until_answered(listed, employees, path("employee_responses"), partitions, policy)
    pairs = roster_pairs(spark, out_root, drop_blank=True)
    done["training"] = fetch_until_answered(pairs, training, path("training_responses"), partitions, policy)
    request = lambda df: F.to_json(F.struct(*df.columns[:-4]))
    parts = [df.where("outcome <> 'answered'").select(F.lit(name).alias("service"), request(df).alias("request"), *df.columns[-4:])
             for name, df in done.items()]
    return write_snapshot(parts[0].union(parts[1]).union(parts[2]), f"{new_work_dir(spark, 'fetch_all')}/unanswered")
