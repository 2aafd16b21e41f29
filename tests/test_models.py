"""Tests for model accuracy on held-out data and for target leakage."""

import numpy as np
import pandas as pd
import pytest

from cardmill.codes import HOLDER_TAX_ID_FIELD
from cardmill.models.inactivity import inactivity_model
from cardmill.models.late_payment import late_payment_model
from cardmill.models.propensity import insurance_propensity
from cardmill.models.segments import RFM_COLUMNS, account_segments
from cardmill.specs import read_spec
from tests.support import assert_matches_sql, connect_duckdb, write_sources

OUTCOME_COLUMNS = {
    late_payment_model: ("late_invoices", "score"),
    inactivity_model: ("inactive_accounts", "score"),
    insurance_propensity: ("insured_accounts", "score"),
    account_segments: ("segment_measures", "segment"),
}


@pytest.fixture(scope="module")
def source(samples):
    return str(samples / "sf0.1")


def run_and_validate_model(spark, model, source):
    """Run a model and return its output as a pandas DataFrame.

    The prediction column is range-checked, and all other columns must match the SQL spec.
    """
    spec_name, prediction_col = OUTCOME_COLUMNS[model]
    result = model(spark, source)
    assert_matches_sql(result.drop(prediction_col), read_spec(model, spec_name), source)
    result_pdf = result.toArrow().to_pandas()
    assert (
        result_pdf[prediction_col]
        .between(0, 1 if prediction_col == "score" else 4)
        .all()
    )
    return result_pdf


def write_modified_sources(source, output_dir, **queries):
    return write_sources(
        output_dir,
        **{
            name: connect_duckdb(source).sql(sql).to_arrow_table()
            for name, sql in queries.items()
        },
    )


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def assert_same_scores(left, right, key):
    merged = left.merge(right, on=key, validate="one_to_one")
    assert len(merged) == len(left)
    np.testing.assert_allclose(merged.score_x, merged.score_y, atol=2e-6)


@pytest.mark.parametrize("model", OUTCOME_COLUMNS)
def test_models_handle_edge_case_and_empty_tables(spark, odd_source, tmp_path, model):
    assert not run_and_validate_model(spark, model, odd_source).empty
    assert run_and_validate_model(spark, model, write_sources(tmp_path)).empty


def test_late_payment_model_meets_baseline_without_leakage(spark, source, tmp_path):
    scored = run_and_validate_model(spark, late_payment_model, source)
    history = (
        connect_duckdb(source)
        .sql(
            """
        SELECT id_conta, (SELECT coalesce(sum(vl_pagamento), 0) FROM payments p
                          WHERE p.id_fatura = i.id_fatura AND dt_pagamento <= dt_vencimento) < vl_fatura AS late
        FROM (SELECT DISTINCT * FROM invoices) i
        WHERE id_conta IS NOT NULL AND vl_fatura > 0 AND dt_vencimento < '2023-05-01'"""
        )
        .df()
    )
    historical_late_rate = scored.id_conta.map(
        history.groupby("id_conta").late.mean()
    ).fillna(history.late.mean())
    assert area_under_curve(scored.late, scored.score) >= area_under_curve(
        scored.late, historical_late_rate
    )
    assert scored.score.mean() == pytest.approx(scored.late.mean(), abs=0.05)

    source_as_of_april = write_modified_sources(
        source,
        tmp_path,
        invoices="FROM invoices WHERE dt_vencimento < '2023-06-01'",
        payments="FROM payments WHERE dt_pagamento < '2023-05-01'",
    )
    assert_same_scores(
        scored,
        run_and_validate_model(spark, late_payment_model, source_as_of_april),
        "id_fatura",
    )


def test_late_payment_scores_match_on_regular_and_hot_key_paths(
    spark, odd_source, request
):
    regular_scores = run_and_validate_model(spark, late_payment_model, odd_source)
    request.getfixturevalue("as_if_large")
    assert_same_scores(
        regular_scores,
        run_and_validate_model(spark, late_payment_model, odd_source),
        "id_fatura",
    )


def test_inactivity_model_meets_baseline_without_leakage(spark, source, tmp_path):
    scored = run_and_validate_model(spark, inactivity_model, source)
    source_before_cutoff = write_modified_sources(
        source, tmp_path, purchases="FROM purchases WHERE dt_venda < '2023-04-16'"
    )
    query = "SELECT id_conta, DATE '2023-04-16' - max(dt_venda)::DATE FROM purchases WHERE fl_status = 'A' GROUP BY ALL"
    recency = scored.id_conta.map(
        dict(connect_duckdb(source_before_cutoff).sql(query).fetchall())
    )
    assert area_under_curve(scored.inactive, scored.score) >= area_under_curve(
        scored.inactive, recency
    )
    assert scored.score.mean() == pytest.approx(scored.inactive.mean(), abs=0.1)
    assert_same_scores(
        scored,
        run_and_validate_model(spark, inactivity_model, source_before_cutoff),
        "id_conta",
    )


def test_insurance_propensity_beats_baseline_without_leakage(spark, source, tmp_path):
    scored = run_and_validate_model(spark, insurance_propensity, source)
    query = "SELECT DISTINCT id_conta, nu_cpf_cnpj, coalesce(vl_renda_titular, 0) AS income FROM accounts"
    enriched = scored.merge(connect_duckdb(source).sql(query).df())
    assert (
        area_under_curve(enriched.insured, enriched.score)
        >= area_under_curve(enriched.insured, enriched.income) + 0.05
    )
    assert scored.score.mean() == pytest.approx(scored.insured.mean(), abs=0.05)

    holder_tax_id = enriched[enriched.insured == 1].nu_cpf_cnpj.mode()[0]
    holder_predicate = (
        f"a.ds_codigo = '{HOLDER_TAX_ID_FIELD}' AND a.vl_resposta = '{holder_tax_id}'"
    )
    source_without_holder_policies = write_modified_sources(
        source,
        tmp_path,
        accounts="FROM accounts",
        customer_master="FROM customer_master",
        enrolments=f"FROM enrolments WHERE len([a FOR a IN respostas IF {holder_predicate}]) = 0",
    )
    holder_accounts = enriched[enriched.nu_cpf_cnpj == holder_tax_id]
    rescored = run_and_validate_model(
        spark, insurance_propensity, source_without_holder_policies
    )
    assert (
        len(holder_accounts) > 1
        and not rescored[rescored.id_conta.isin(holder_accounts.id_conta)].insured.any()
    )
    assert_same_scores(holder_accounts, rescored, "id_conta")


def test_dominant_holder_does_not_bias_other_propensity_scores(spark, source, tmp_path):
    # Assign a third of the accounts to one company with a synthetic tax ID and policy.
    policy_sql = f"SELECT -1, 1, 'ATIVA', [{{id_campo: 1, ds_codigo: '{HOLDER_TAX_ID_FIELD}', vl_resposta: '77'}}]"
    source_with_company = write_modified_sources(
        source,
        tmp_path,
        accounts="SELECT * REPLACE (if(id_conta % 3 = 0, '77', nu_cpf_cnpj) AS nu_cpf_cnpj) FROM accounts",
        customer_master="FROM customer_master",
        enrolments=f"FROM enrolments UNION ALL {policy_sql}",
    )
    scored = run_and_validate_model(spark, insurance_propensity, source_with_company)
    company_accounts = scored[scored.id_conta % 3 == 0]
    other_accounts = scored[scored.id_conta % 3 != 0]
    assert company_accounts.insured.all()
    assert other_accounts.score.mean() == pytest.approx(
        other_accounts.insured.mean(), abs=0.05
    )


def test_propensity_stays_calibrated_with_multi_account_holders(
    spark, source, tmp_path
):
    # Generate synthetic tax IDs and policies for 800 holders with five accounts each.
    rank_sql = "dense_rank() OVER (ORDER BY hash(id_conta)) - 1"
    tax_id_sql = f"if({rank_sql} < 4000, '77' || ({rank_sql}) // 5, nu_cpf_cnpj)"
    answer_sql = f"{{id_campo: 1, ds_codigo: '{HOLDER_TAX_ID_FIELD}', vl_resposta: '77' || range}}"
    multi_account_source = write_modified_sources(
        source,
        tmp_path,
        accounts=f"SELECT * REPLACE ({tax_id_sql} AS nu_cpf_cnpj) FROM accounts",
        customer_master="FROM customer_master",
        enrolments=f"FROM enrolments UNION ALL SELECT -1 - range, 1, 'ATIVA', [{answer_sql}] FROM range(800)",
    )
    scored = run_and_validate_model(spark, insurance_propensity, multi_account_source)
    assert scored.insured.mean() > 0.4
    assert scored.score.mean() == pytest.approx(scored.insured.mean(), abs=0.05)


def test_segmentation_logs_non_convergence(spark, odd_source, caplog):
    account_segments(spark, odd_source, max_iterations=1)
    assert "had not settled" in caplog.text


def test_segments_have_lower_inertia_than_spend_quintiles(spark, source):
    accounts = run_and_validate_model(spark, account_segments, source).sort_values(
        ["spent", "id_conta"], ignore_index=True
    )
    log_features = np.log1p(accounts[list(RFM_COLUMNS)].astype(float))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(accounts.segment).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == accounts.segment).mean() >= 0.97
    assert compute_inertia(accounts.segment) < compute_inertia(
        pd.Series(accounts.index * 5 // len(accounts))
    )
