"""Jobs over the small tables with nulls, repeated rows and repeated keys run to completion."""

from __future__ import annotations

import pytest

from starling import jobs

JOBS = ["full_refresh", "constraint_gate", "validate_max_length", "vw_operations_summary",
        "vw_dq_checks", "vw_dq_flagged", "dim_school", "fact_enrollment", "preview_staging",
        "staging_profile", "approx_schools_per_year", "attendance_rate_quantiles",
        "duplicate_staging_rows", "org_code_repair", "school_breakdown", "spending_breakdown",
        "enrollment_forecast", "forecast_backtest", "attendance_anomalies", "export_history_diff",
        "flagged_absence_and_spending"]


@pytest.mark.parametrize("name", JOBS)
def test_odd_rows_run(spark, odd, name):
    getattr(jobs, name)(spark, odd).write.format("noop").mode("overwrite").save()
