"""The JDBC merge statement carries identifiers only and matches keys as asked."""

from __future__ import annotations

import pytest

from civload.sources.jdbc import merge_statement


def test_merge_statement_updates_and_inserts():
    sql = merge_statement("hr.pegawai", "hr.pegawai_staging", ["kode", "nama", "instansi_id"], ["kode"])
    assert sql.startswith("MERGE INTO hr.pegawai AS t USING hr.pegawai_staging AS s ON (t.kode = s.kode)")
    assert "UPDATE SET nama = s.nama, instansi_id = s.instansi_id" in sql
    assert "INSERT (kode, nama, instansi_id) VALUES (s.kode, s.nama, s.instansi_id)" in sql


def test_null_safe_keys_and_insert_only():
    sql = merge_statement("data_diklat", "stage", ["diklat_id", "tempat", "lama_pelatihan"],
                          ["diklat_id", "tempat"], null_safe_keys=True, update=False)
    assert "t.tempat IS NOT DISTINCT FROM s.tempat" in sql
    assert "WHEN MATCHED" not in sql


def test_values_never_enter_sql_text():
    # A made-up hostile column name: it must be refused, not quoted into the statement.
    with pytest.raises(ValueError):
        merge_statement("t", "s", ["nama; DROP TABLE t"], ["nama; DROP TABLE t"])
