"""The chained loads: participants of new employees and sessions, and a second run that changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from civload.plans.full_load import full_load, read_loaded
from civload.plans.training import normalized_training


def test_full_load_twice(spark, sf0001, tmp_path):
    first = full_load(spark, sf0001, out_dir=f"{tmp_path}/1")
    tables = read_loaded(spark, f"{tmp_path}/1")
    records = normalized_training(spark, sf0001).where("kursus is not null")
    want = records.join(tables["employees"].select(F.col("kode").alias("nip")).distinct(), "nip").select(
        "nip", "kursus", "tanggal_mulai", "tanggal_selesai", "tahun", F.col("lokasi").alias("tempat"),
        F.col("keterangan").alias("sertifikat_kompetensi")).distinct()
    assert first.count() > 0
    assert first.drop("status", "last_updated").exceptAll(want).count() == want.exceptAll(first.drop("status", "last_updated")).count() == 0
    second = full_load(spark, sf0001, out_dir=f"{tmp_path}/2", stored=tables)
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
    for name, table in read_loaded(spark, f"{tmp_path}/2").items():
        assert table.exceptAll(tables[name]).count() == tables[name].exceptAll(table).count() == 0
