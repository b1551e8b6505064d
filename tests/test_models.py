"""Tests for trained models, using held-out rows or synthetic data with known ground truth."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.jobs.refresh import FEATURE_TABLE
from holdfast.models import churn, sentiment
from holdfast.models.clusters import cluster_customers
from holdfast.models.signal_weights import learned_signal_weights
from holdfast.models.training import PENALTY, Scorecard, assign_split, weight_covariance
from holdfast.models.uplift import choose_by_uplift, estimate_retention_uplift
from holdfast.operators.features import FEATURES
from holdfast.operators.scoring import STANDARD_SIGNALS, score_features
from holdfast.plans import learning
from holdfast.schemas import CASES, CONTACTS, LABELS, TableSpec
from holdfast.sources.tables import Snapshots
from tests.support import (
    AS_OF,
    collect_by_key,
    case,
    contact,
    read_extract_rows,
    make_df,
    physical_plan,
    collect_rows,
    run_reference_sql,
    values,
)


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def area_under_curve(scores: np.ndarray, churned: np.ndarray) -> float:
    """Return ROC AUC: the fraction of churned/retained pairs ranked correctly (ties count half)."""
    return (np.sign(scores[churned][:, None] - scores[~churned]).mean() + 1) / 2


@pytest.fixture(scope="module")
def population(spark):
    """Build synthetic customers. Emails skew toward higher risk and lower churn log-odds by 1."""

    def uniform_sql(salt):
        return f"(pmod(xxhash64('{salt}', id), 10000) / 10000)"

    customers = spark.range(0, 12_000, numPartitions=4).selectExpr(
        "string(id) AS customer_id",
        f"{uniform_sql('risk')} AS risk_profile_score",
        f"{uniform_sql('email')} < 0.05 + 0.9 * risk_profile_score AS emailed",
        "1 / (1 + exp(2.5 - 5 * risk_profile_score)) AS risk_alone",
        "1 / (1 + exp(3.5 - 5 * risk_profile_score)) AS risk_if_emailed",
        f"{uniform_sql('fate')} < if(emailed, risk_if_emailed, risk_alone) AS churned",
        *(f"0 AS {name}" for name in FEATURES),
        "string(NULL) AS segment",
        "DATE '2020-01-01' AS join_date",
        f"TIMESTAMP_NTZ '{AS_OF}' AS computed_at",
    )
    high_risk_features = {"wire_out_30d": F.lit(9000), "support_cases_30d": F.lit(3)}
    split = assign_split("customer_id", "churned", "unlabelled")
    return score_features(customers.withColumns(high_risk_features | {"role": split}))


def test_churn_model_matches_or_beats_rules_and_is_calibrated(spark, large_dir):
    scores = collect_by_key(run_reference_sql(large_dir, "scores"))
    predictions = collect_by_key(learning.churn_model(spark, large_dir))
    counts = Counter(row["role"] for row in predictions.values())
    assert counts["test"] / (counts["test"] + counts["train"]) == pytest.approx(
        0.2, abs=0.02
    )
    test_rows = [
        scores[key] | row for key, row in predictions.items() if row["role"] == "test"
    ]
    churned = column(test_rows, "churned")
    probability = column(test_rows, "probability")
    rule_auc = area_under_curve(column(test_rows, "churn_score"), churned)
    assert area_under_curve(probability, churned) >= rule_auc
    assert probability.mean() == pytest.approx(churned.mean(), abs=0.05)


def test_churn_model_scores_edge_case_customers_and_preserves_labels(
    spark, awkward_dir
):
    labels = {
        row["customer_id"]: row["churned"]
        for row in read_extract_rows(awkward_dir, LABELS)
    }
    predictions = collect_by_key(learning.churn_model(spark, awkward_dir))
    assert set(predictions) == set(
        collect_by_key(run_reference_sql(awkward_dir, "current_customers"))
    )
    for key, row in predictions.items():
        assert (row["churned"], row["role"] == "unlabelled") == (
            labels.get(key),
            key not in labels,
        )
        assert 0 <= row["probability"] <= 1


def test_held_out_labels_are_used_only_for_evaluation(population, folder):
    report = churn.train_churn_model(population, folder)
    test_rows = collect_rows(
        churn.predict_churn(population.where("role = 'test'"), folder)
    )
    expected_auc = area_under_curve(
        column(test_rows, "probability"), column(test_rows, "churned")
    )
    assert (report.customers, report.rule_auc) == (len(test_rows), 0.5)
    assert report.model_auc == pytest.approx(expected_auc)

    flipped = population.withColumn("churned", F.expr("churned <> (role = 'test')"))
    assert churn.train_churn_model(flipped, folder).model_auc == pytest.approx(
        1 - expected_auc
    )
    first, second = (
        version.read_note("model") for version in Snapshots(folder).versions()
    )
    assert second["weights"] == pytest.approx(first["weights"], abs=1e-6)


def test_uplift_recovers_treatment_effect_despite_confounding(population):
    customers = collect_by_key(population)
    churned, emailed = (
        column(list(customers.values()), name) for name in ("churned", "emailed")
    )
    assert churned[emailed].mean() > churned[~emailed].mean()

    contacts = population.where("emailed").selectExpr(
        "customer_id", "computed_at AS created_at"
    )
    estimates = collect_rows(
        estimate_retention_uplift(population, population, contacts, AS_OF, AS_OF)
    )
    ground_truth = [customers[row["customer_id"]] for row in estimates]
    true_effect = column(ground_truth, "risk_alone") - column(
        ground_truth, "risk_if_emailed"
    )
    assert np.abs(column(estimates, "uplift") - true_effect).mean() < 0.03
    low = column(estimates, "uplift_low")
    high = column(estimates, "uplift_high")
    assert (
        0 < low.min()
        and low.mean() < true_effect.mean() < high.mean() < low.mean() + 0.1
    )


def test_selects_no_customers_when_emails_have_no_effect(population):
    placebo_group = population.where("pmod(xxhash64('placebo', customer_id), 3) = 0")
    contacts = placebo_group.selectExpr("customer_id", "computed_at AS created_at")
    estimates = estimate_retention_uplift(
        population, population, contacts, AS_OF, AS_OF
    )
    assert choose_by_uplift(estimates, contacts, AS_OF).where("chosen").isEmpty()


def test_selection_does_not_recompute_uplift_estimates(population):
    contacts = population.where("emailed").selectExpr(
        "customer_id", "computed_at AS created_at"
    )
    estimates = estimate_retention_uplift(
        population, population, contacts, AS_OF, AS_OF
    )
    for result in (
        estimates.where("uplift_low > 0"),
        choose_by_uplift(estimates, contacts, AS_OF),
    ):
        model_evaluations = physical_plan(result).count("EXP(")
        assert model_evaluations == 0


@pytest.mark.parametrize(("count", "partitions"), [(25_000, 2), (5, 8)])
def test_covariance_matches_sandwich_estimator_over_all_rows(spark, count, partitions):
    df = spark.range(0, count, numPartitions=partitions).selectExpr(
        "id % 7 AS a", "sin(id) AS b", "id % 3 = 0 AS outcome", "id % 4 / 2 AS mass"
    )
    model = Scorecard(-0.5, {"a": 0.2, "b": -1.0})
    rows = collect_rows(df)
    x = np.column_stack([np.ones(count), column(rows, "a"), column(rows, "b")])
    row_weights = column(rows, "mass")
    prob = 1 / (1 + np.exp(-x @ [-0.5, 0.2, -1.0]))
    sum_sq = row_weights @ (x - np.average(x, axis=0, weights=row_weights)) ** 2
    inv_hess = np.linalg.inv(
        (x.T * row_weights * prob * (1 - prob)) @ x + PENALTY * np.diag(sum_sq)
    )
    gradients = x.T * row_weights * (column(rows, "outcome") - prob)
    expected = inv_hess @ gradients @ gradients.T @ inv_hess
    assert weight_covariance(df, model, "outcome", "mass") == pytest.approx(
        expected, rel=1e-8
    )
    assert (
        weight_covariance(df.where("a < 0"), model, "outcome", "mass") == np.eye(3)
    ).all()


@pytest.mark.parametrize(("cap", "chosen"), [(1, ["most"]), (9, ["least", "most"])])
def test_selects_eligible_customers_by_highest_uplift_up_to_cap(spark, cap, chosen):
    uplifts = {
        "resting": 0.9,
        "most": 0.5,
        "least": 0.1,
        "doubtful": 0.04,
        "annoyed": -0.1,
    }
    spec = TableSpec.of("estimates", customer_id="string", uplift="double")
    estimates = make_df(
        spark, spec, [{"customer_id": key, "uplift": uplifts[key]} for key in uplifts]
    )
    estimates = estimates.selectExpr("*", "uplift - 0.05 AS uplift_low")
    contacts = make_df(spark, CONTACTS, [contact(AS_OF, "resting")])
    result = choose_by_uplift(estimates, contacts, AS_OF, cap)
    assert dict(values(result, "customer_id", "chosen")) == {
        key: key in chosen for key in uplifts
    }


def test_estimates_uplift_for_every_high_risk_customer(spark, awkward_dir):
    high_risk_ids = set(
        collect_by_key(run_reference_sql(awkward_dir, "high_risk_briefing"))
    )
    estimates = collect_by_key(learning.retention_uplift(spark, awkward_dir))
    assert set(estimates) == high_risk_ids
    assert all(-1 < row["uplift"] < 1 for row in estimates.values())


@pytest.mark.parametrize("extracts", ["sample_dir", "awkward_dir"])
def test_signal_weights_minimise_regularised_loss(spark, request, extracts):
    data_dir = request.getfixturevalue(extracts)
    signals = collect_by_key(run_reference_sql(data_dir, "risk_signals"))
    labels = [
        row
        for row in read_extract_rows(data_dir, LABELS)
        if row["customer_id"] in signals
    ]
    labelled = [signals[row["customer_id"]] for row in labels]
    names = [signal.name for signal in STANDARD_SIGNALS]
    indicators = [column(labelled, f"{name}_points") > 0 for name in names]
    design_matrix = np.column_stack([np.ones(len(labels)), *indicators])

    rows_by_term = collect_by_key(
        learning.learned_signal_weights(spark, data_dir), "term"
    )
    terms = [rows_by_term[name] for name in ("intercept", *names)]
    weights = column(terms, "weight")
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - column(labels, "churned")
    gradient = (
        design_matrix.T @ residuals / len(labels) + 2 * 0.005 * np.r_[0, weights[1:]]
    )
    assert np.abs(gradient).max() < 1e-7
    assert list(column(terms, "customers")) == list(design_matrix.sum(axis=0))


def test_weights_are_zero_for_constant_signals_and_null_for_single_class(population):
    features = population.drop("churned")
    labels = population.select(*LABELS.columns)
    signal_weights = learned_signal_weights(features, labels).where(
        "term <> 'intercept'"
    )
    assert values(signal_weights, "weight") == [0.0] * 5
    assert (
        values(learned_signal_weights(features, labels.where("churned")), "weight")
        == [None] * 6
    )


def test_sentiment_model_beats_mean_baseline(spark, large_dir):
    rows = collect_rows(learning.sentiment_model(spark, large_dir))
    train, test = (
        [row for row in rows if row["role"] == split] for split in ("train", "test")
    )
    assert not set(column(train, "case_id")) & set(column(test, "case_id"))
    assert len(rows) == len(read_extract_rows(large_dir, CASES))
    assert all(0 <= row["predicted_sentiment"] <= 1 for row in rows)
    labels = column(test, "sentiment_score")
    baseline = column(train, "sentiment_score").mean()
    mae = np.abs(column(test, "predicted_sentiment") - labels).mean()
    assert mae <= 0.7 * np.abs(baseline - labels).mean()


def test_sentiment_uses_full_text_ignores_case_and_handles_negation(spark, folder):
    # Synthetic transcripts and their sentiment scores.
    labels = {
        "so good": 0.9,
        "not good": 0.1,
        "so bad": 0.1,
        "not bad": 0.9,
        "well": 0.5,
    }
    scored = [
        case(score, transcript_text=text)
        for text, score in labels.items()
        for _ in range(30)
    ]
    report = sentiment.train_sentiment_model(make_df(spark, CASES, scored), folder)
    assert report.model_error < report.guess_error / 2

    long_text = "well " * 20_000 + "so bad"
    texts = ["not bad", "NOT, BAD!", "not good", long_text, "", None]
    unscored = make_df(spark, CASES, [case(transcript_text=text) for text in texts])
    predictions = sentiment.predict_sentiment(unscored, folder)
    actual = dict(values(predictions, "transcript_text", "predicted_sentiment"))
    assert actual["NOT, BAD!"] == actual["not bad"] > 0.7
    assert max(actual["not good"], actual[long_text]) < 0.3
    assert actual[None] == actual[""]


@pytest.mark.parametrize("extracts", ["sample_dir", "awkward_dir"])
def test_clusters_are_compact_and_converged(spark, request, extracts):
    data_dir = request.getfixturevalue(extracts)
    features = collect_by_key(run_reference_sql(data_dir, "customer_features"))
    assignments = collect_by_key(learning.customer_clusters(spark, data_dir))
    rows = [row | assignments[key] for key, row in features.items()]
    raw = np.column_stack([column(rows, name) for name in FEATURES])
    log_scaled = np.sign(raw) * np.log1p(np.abs(raw))
    points = (log_scaled - log_scaled.mean(axis=0)) / log_scaled.std(axis=0)

    cluster_ids = column(rows, "cluster_no")
    assert set(cluster_ids) == set(range(5))
    centroids = np.array([points[cluster_ids == i].mean(axis=0) for i in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert column(rows, "distance") == pytest.approx(
        distances[np.arange(len(rows)), cluster_ids]
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert (column(rows, "distance") ** 2).mean() <= 4


def test_clusters_are_independent_of_row_order_and_partitioning(
    spark, awkward_dir, folder
):
    rows = collect_rows(run_reference_sql(awkward_dir, "customer_features"))
    original_df, reversed_df = (
        make_df(spark, FEATURE_TABLE, data) for data in (rows, rows[::-1])
    )
    input_dfs = [original_df, reversed_df.coalesce(3)]
    first, second = (
        values(cluster_customers(df, folder), "customer_id", "cluster_no")
        for df in input_dfs
    )
    assert first == second


def test_few_distinct_points_yield_fewer_clusters_with_saved_centroids(spark, folder):
    rows = [
        dict.fromkeys(FEATURES, 0) | {"customer_id": f"C{i}", "txn_count_30d": i % 2}
        for i in range(10)
    ]
    assignments = cluster_customers(make_df(spark, FEATURE_TABLE, rows), folder)
    assert values(assignments, "cluster_no") == [0] * 5 + [1] * 5
    metadata = Snapshots(folder).current().read_note("clusters")
    assert sorted(centroid[0] for centroid in metadata["centres"]) == pytest.approx(
        [-1, 1]
    )
    assert metadata["scaling"]["wire_out_30d"] == {"mean": 0, "deviation": 0}
