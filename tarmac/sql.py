"""SQL statements of the reports, for cross-checking the DataFrame jobs in another engine.

Each statement is written against the delivered tables registered as views
under their own names; statements over the flight fact get the fact load
prepended as a ``flights`` common table expression.
"""

from __future__ import annotations

from tarmac.operators import (
    charts,
    dashboard,
    dims,
    evaluation,
    hypothesis,
    modeling,
    profiles,
    quality,
)
from tarmac.operators.fact import FLIGHT_FACT_SQL


def over_flights(body: str) -> str:
    """Prefix a statement over ``flights`` with the fact load from ``flight_records``."""
    text = body.strip()
    if text[:4].upper() == "WITH":
        return f"WITH flights AS ({FLIGHT_FACT_SQL}),\n{text[4:]}"
    return f"WITH flights AS ({FLIGHT_FACT_SQL})\n{text}"


def oracle_queries() -> dict[str, str]:
    fact_based = {
        "carrier_ranking_operated": dashboard.CARRIER_RANKING_OPERATED_SQL,
        "origin_ranking_operated": dashboard.ORIGIN_RANKING_OPERATED_SQL,
        "dashboard_overview": dashboard.DASHBOARD_OVERVIEW_SQL,
        "overall_positive_rate": dashboard.OVERALL_POSITIVE_RATE_SQL,
        "carrier_delay_rate_chart": charts.CARRIER_DELAY_RATE_CHART_SQL,
        "monthly_delay_rate": charts.MONTHLY_DELAY_RATE_SQL,
        "season_cause_crosstab": charts.SEASON_CAUSE_CROSSTAB_SQL,
        "delay_histogram_window": charts.DELAY_HISTOGRAM_WINDOW_SQL,
        "route_punctuality_profile": profiles.ROUTE_PUNCTUALITY_PROFILE_SQL,
        "origin_hour_profile": profiles.ORIGIN_HOUR_PROFILE_SQL,
        "hub_departure_bank_profile": profiles.HUB_DEPARTURE_BANK_PROFILE_SQL,
        "tail_turnaround_buffer": profiles.TAIL_TURNAROUND_BUFFER_SQL,
        "carrier_route_delay_share_ci": profiles.CARRIER_ROUTE_DELAY_SHARE_CI_SQL,
        "airport_punctuality_both_ways": profiles.AIRPORT_PUNCTUALITY_BOTH_WAYS_SQL,
        "cause_mix_by_carrier": profiles.CAUSE_MIX_BY_CARRIER_SQL,
        "day_of_week_profile": profiles.DAY_OF_WEEK_PROFILE_SQL,
        "carrier_monthly_scorecard": profiles.CARRIER_MONTHLY_SCORECARD_SQL,
        "carrier_delay_moments": hypothesis.CARRIER_DELAY_MOMENTS_SQL,
        "contingency_expected_counts": hypothesis.CONTINGENCY_EXPECTED_COUNTS_SQL,
        "label_consistency_check": quality.LABEL_CONSISTENCY_CHECK_SQL,
        "referential_violations": quality.REFERENTIAL_VIOLATIONS_SQL,
        "build_carrier_dim": dims.BUILD_CARRIER_DIM_SQL,
        "build_airport_dim": dims.BUILD_AIRPORT_DIM_SQL,
        "training_table": modeling.TRAINING_TABLE_SQL,
        "load_flight_fact": "SELECT * FROM flights",
    }
    raw_based = {
        "roc_auc_by_model": evaluation.ROC_AUC_BY_MODEL_SQL,
        "model_calibration_bins": evaluation.CALIBRATION_BINS_SQL,
        "confusion_matrix_by_model": evaluation.CONFUSION_MATRIX_BY_MODEL_SQL,
        "record_key_violations": quality.RECORD_KEY_VIOLATIONS_SQL,
        "late_file_report": quality.LATE_FILE_REPORT_SQL,
    }
    out = {name: over_flights(body) for name, body in fact_based.items()}
    out.update(raw_based)
    return out
