"""Every query with reference SQL returns the rows that SQL returns."""

from __future__ import annotations

import pytest
from gridlens.plans import supply as Su
from gridlens.plans import training as Tr
from tests.compare import assert_same_rows, duck




MODEL_CASES = [
    (Tr.train_test_split, Tr.TRAIN_TEST_SPLIT_SQL, 1e-9),
    (Tr.sample_rows, Tr.SAMPLE_ROWS_SQL, 1e-9),
    (Tr.feature_assembly, Tr.FEATURE_ASSEMBLY_SQL, 1e-9),
    (Tr.linear_fit, Tr.LINEAR_FIT_SQL, 1e-6),
    (Tr.linear_score, Tr.LINEAR_SCORE_SQL, 1e-8),
    (Tr.prediction_columns, Tr.PREDICTION_COLUMNS_SQL, 1e-8),
    (Tr.holdout_rmse, Tr.HOLDOUT_RMSE_SQL, 1e-7),
    (Tr.holdout_mae, Tr.HOLDOUT_MAE_SQL, 1e-7),
    (Tr.holdout_r2, Tr.HOLDOUT_R2_SQL, 1e-7),
    (Tr.holdout_metrics_per_meter, Tr.HOLDOUT_METRICS_PER_METER_SQL, 1e-6),
    (Tr.per_meter_linear_models, Tr.PER_METER_LINEAR_MODELS_SQL, 1e-5),
]


@pytest.mark.parametrize("query,sql,rel", MODEL_CASES, ids=[q.__name__ for q, _, _ in MODEL_CASES])
def test_model_queries_match_reference_sql(spark, mid_dir, query, sql, rel):
    assert_same_rows(query(spark, mid_dir), duck(mid_dir), sql, rel)




SUPPLY_CASES = [
    (Su.voltage_excursions_by_day, Su.VOLTAGE_EXCURSIONS_BY_DAY_SQL),
    (Su.daily_energy_per_meter, Su.DAILY_ENERGY_PER_METER_SQL),
    (Su.meter_gaps_by_day, Su.METER_GAPS_BY_DAY_SQL),
    (Su.area_peak_load, Su.AREA_PEAK_LOAD_SQL),
    (Su.submetering_share_by_hour, Su.SUBMETERING_SHARE_BY_HOUR_SQL),
    (Su.delivery_delays_by_meter, Su.DELIVERY_DELAYS_BY_METER_SQL),
]


@pytest.mark.parametrize("query,sql", SUPPLY_CASES, ids=[q.__name__ for q, _ in SUPPLY_CASES])
def test_supply_queries_match_reference_sql(spark, mid_dir, query, sql):
    assert_same_rows(query(spark, mid_dir), duck(mid_dir), sql, 1e-9)
