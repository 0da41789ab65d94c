"""Merged rows that the report writers read, from tables made up for the test."""

from __future__ import annotations

from cuadra.plans import analysis_job
from rows import actual, planned


def test_report_input_has_no_folder_for_each_job(spark, tmp_path):
    staff = [{"row_id": n, "job_id": n, "row_no": 1, "estado": "ACTIVO", "cod_cliente": "C", "cod_unid": "U", "cod_servicio": "S"} for n in range(5)]
    actual(spark, staff).write.parquet(f"{tmp_path}/assigned_staff.parquet")
    planned(spark, []).write.parquet(f"{tmp_path}/planned_services.parquet")
    merged = analysis_job._merged_for_reports(spark, str(tmp_path))
    assert sorted(r.job_id for r in merged.collect()) == [0, 1, 2, 3, 4]
    assert not any("job_id=" in file for file in merged.inputFiles())
