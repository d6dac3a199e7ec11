"""Tests comparing models with NumPy reference fits and with baselines on held-out deliveries."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from cinderline.plans.models.classifier import fire_risk_classifier
from cinderline.plans.models.index_models import (
    estimate_index,
    estimate_missing_fwi,
    fwi_calibration_curve,
)
from cinderline.plans.models.logistic import (
    fire_probability_model,
    score_current_weather,
    spatial_cross_validation,
    with_probability,
)
from cinderline.plans.models.regimes import (
    ConvergenceError,
    find_regimes,
    weather_regimes,
)
from cinderline.schemas import (
    CONDITION_COLUMNS,
    FILE_COLUMNS,
    WEATHER_CONDITION_COLUMNS,
    WEATHER_MEASURES,
)
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    INF,
    NAN,
    at,
    observation,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.comparison import run_reference_query


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_distinct_rows(data_dir):
    pdf = pd.read_parquet(f"{data_dir}/observations.parquet").sort_values("src_pos")
    pdf["recent"] = pdf.received_at > pdf.received_at.max() - pd.Timedelta(hours=168)
    return pdf.drop_duplicates(list(FILE_COLUMNS))


def filter_valid_rows(pdf, features):
    return pdf[
        pdf[list(features)].apply(lambda column: column.between(-50, 500)).all(axis=1)
    ]


def filter_labelled_rows(pdf):
    return pdf[pdf.ocorrencia_foco.isin([0, 1])]


def fit_logistic_regression(train_pdf, features, penalty=0.001):
    """Fit an L2-regularized logistic regression and return a function that predicts fire probabilities."""
    train_features = train_pdf[list(features)]

    def build_design_matrix(pdf):
        scaled = (
            (pdf[list(features)] - train_features.mean())
            / train_features.std().replace(0, np.inf)
        ).to_numpy()
        return np.column_stack([np.ones(len(pdf)), scaled])

    x, weights, ridge = (
        build_design_matrix(train_pdf),
        np.zeros(len(features) + 1),
        2 * penalty * np.diag([0] + [1] * len(features)),
    )
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        gradient = (
            x.T @ (probabilities - train_pdf.ocorrencia_foco) / len(x) + ridge @ weights
        )
        weights -= np.linalg.solve(
            x.T * (probabilities * (1 - probabilities)) @ x / len(x) + ridge, gradient
        )
    return lambda pdf: 1 / (1 + np.exp(-build_design_matrix(pdf) @ weights))


def compute_roc_auc(scores, labels):
    is_positive = labels.to_numpy() == 1
    return (
        pd.Series(np.asarray(scores)).rank()[is_positive].mean()
        - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def test_saved_probability_model_matches_reference_fit_on_earlier_deliveries(
    spark, data_dir
):
    pdf = filter_valid_rows(read_distinct_rows(data_dir), CONDITION_COLUMNS)
    predict = fit_logistic_regression(
        filter_labelled_rows(pdf[~pdf.recent]), CONDITION_COLUMNS
    )
    recent_pdf = pdf[pdf.recent]
    expected = dict(zip(recent_pdf.src_pos, predict(recent_pdf)))
    assert dict(
        collect_sorted_rows(fire_probability_model(spark, data_dir))
    ) == pytest.approx(expected, abs=1e-6)


def test_constant_features_have_zero_weight_and_single_class_yields_no_model(
    spark, tmp_path
):
    test_row = observation(9, received_at=at(168), ndvi=400, ocorrencia_foco=1)
    train_rows = [
        observation(n, altitude_m=n, ocorrencia_foco=label)
        for n, label in enumerate([0, 0, 0, 1])
    ]
    two_class_dir, single_class_dir = (
        write_tables(tmp_path / str(n), observations=[*train_rows[:n], test_row])
        for n in (4, 3)
    )
    assert collect_sorted_rows(fire_probability_model(spark, two_class_dir)) == [
        (9, pytest.approx(0.25))
    ]
    assert collect_sorted_rows(fire_probability_model(spark, single_class_dir)) == [
        (9, None)
    ]
    assert collect_sorted_rows(fire_risk_classifier(spark, single_class_dir)) == [
        (9, 1, 0.0)
    ]


def test_current_weather_is_scored_only_when_features_are_valid(spark, data_dir):
    predict = fit_logistic_regression(
        filter_labelled_rows(
            filter_valid_rows(read_distinct_rows(data_dir), WEATHER_MEASURES)
        ),
        WEATHER_MEASURES,
    )
    weather_pdf = run_reference_query("extract_weather", data_dir).to_pandas()
    valid_pdf = filter_valid_rows(weather_pdf, WEATHER_MEASURES)
    expected = dict.fromkeys(weather_pdf.location_id) | dict(
        zip(valid_pdf.location_id, predict(valid_pdf))
    )
    assert dict(
        collect_sorted_rows(score_current_weather(spark, data_dir).drop("fonte"))
    ) == pytest.approx(expected, abs=1e-6)


def test_spatial_cross_validation_matches_reference_log_loss(spark, data_dir):
    pdf = filter_labelled_rows(
        filter_valid_rows(read_distinct_rows(data_dir), CONDITION_COLUMNS)
    )
    pdf = pdf[pdf.latitude.between(-90, 90) & pdf.longitude.between(-180, 180)]
    folds = (np.floor(pdf.latitude) + np.floor(pdf.longitude)) % 3
    scores = collect_sorted_rows(spatial_cross_validation(spark, data_dir))
    assert [row[:2] for row in scores] == [
        (penalty, fold) for penalty in (0.001, 0.01, 0.1) for fold in range(3)
    ]
    for penalty, fold, test_count, log_loss in scores:
        test_pdf = pdf[folds == fold]
        probabilities = fit_logistic_regression(
            pdf[folds != fold], CONDITION_COLUMNS, penalty
        )(test_pdf)
        expected_loss = -np.log(
            np.where(test_pdf.ocorrencia_foco == 1, probabilities, 1 - probabilities)
        ).mean()
        assert (test_count, log_loss) == (
            len(test_pdf),
            pytest.approx(expected_loss, abs=1e-6),
        )


def test_classifier_outperforms_fwi_on_holdout_and_accepts_raw_rows(
    spark, medium_dir, tmp_path
):
    pdf = filter_labelled_rows(read_distinct_rows(medium_dir))
    scores_pdf = (
        fire_risk_classifier(spark, medium_dir, str(tmp_path))
        .drop("ocorrencia_foco")
        .toPandas()
    )
    test_pdf = pdf[pdf.recent].merge(scores_pdf, how="outer")
    assert test_pdf.recent.notna().all() and test_pdf.probability.between(0, 1).all()
    fwi_pdf = test_pdf[np.isfinite(test_pdf.indice_fwi)]
    label_col = "ocorrencia_foco"
    assert compute_roc_auc(fwi_pdf.probability, fwi_pdf[label_col]) > compute_roc_auc(
        fwi_pdf.indice_fwi, fwi_pdf[label_col]
    )
    assert ((test_pdf.probability - test_pdf[label_col]) ** 2).mean() < (
        (pdf[~pdf.recent][label_col].mean() - test_pdf[label_col]) ** 2
    ).mean()

    saved_model = PipelineModel.load(
        str(next(Path(tmp_path).glob("runs/*/fire_risk_classifier")))
    )
    overrides = [
        {},
        {"tipo_cobertura": "\xa0CERRADO "},
        {"ndvi": NAN, "mes": INF},
        dict.fromkeys(FILE_COLUMNS),
    ]
    raw_df = table(
        spark,
        "observations",
        [observation(n, **override) for n, override in enumerate(overrides)],
    )
    probabilities = [
        row[-1]
        for row in collect_sorted_rows(with_probability(raw_df, saved_model), "src_pos")
    ]
    assert probabilities[0] == probabilities[1] and all(
        0 < probability < 1 for probability in probabilities
    )


def test_holdout_week_does_not_leak_into_classifier_training(
    spark, awkward_dir, tmp_path
):
    rows = generate_edge_case_tables()["observations"]
    max_received_at = max(row["received_at"] for row in rows)
    extra_rows = [
        observation(10**6 + n, received_at=max_received_at, ndvi=n, ocorrencia_foco=1)
        for n in range(300)
    ]
    baseline = dict(
        collect_sorted_rows(
            fire_risk_classifier(spark, awkward_dir).drop("ocorrencia_foco")
        )
    )
    scores_df = fire_risk_classifier(
        spark, write_tables(tmp_path, observations=extra_rows + rows)
    )
    assert {
        n: probability
        for n, _, probability in collect_sorted_rows(scores_df)
        if n in baseline
    } == pytest.approx(baseline, abs=1e-9)


def test_missing_fwi_estimates_match_least_squares_fit(spark, data_dir):
    pdf = filter_valid_rows(
        read_distinct_rows(data_dir), WEATHER_CONDITION_COLUMNS
    ).assign(one=1.0)
    train_pdf = pdf[pdf.indice_fwi.between(0, 500)]
    missing_pdf = pdf[pdf.indice_fwi.isna()]
    terms = ["one", *WEATHER_CONDITION_COLUMNS]
    weights, (squared_error,), *_ = np.linalg.lstsq(
        train_pdf[terms], train_pdf.indice_fwi
    )
    actual_pdf = estimate_missing_fwi(spark, data_dir).orderBy("src_pos").toPandas()
    assert list(actual_pdf.src_pos) == list(missing_pdf.src_pos)
    assert list(actual_pdf.estimated_fwi) == pytest.approx(
        list(missing_pdf[terms] @ weights)
    )
    assert list(actual_pdf.training_rmse.unique()) == pytest.approx(
        [np.sqrt(squared_error / len(train_pdf))]
    )


def test_estimate_index_handles_constant_and_collinear_features(spark):
    fwi_by_feature_value = {10: 21, 20: 41, 30: 61, 25: None}
    rows = [
        observation(n, temperatura_c=n, umidade_relativa=n, indice_fwi=fwi)
        for n, fwi in fwi_by_feature_value.items()
    ]
    assert collect_sorted_rows(estimate_index(table(spark, "observations", rows))) == [
        pytest.approx((25, 51, 0), abs=1e-6)
    ]


def test_calibration_curves_match_isotonic_max_min_formula(spark, data_dir):
    facts_pdf = filter_labelled_rows(
        run_reference_query("load_fact_table", data_dir).to_pandas()
    ).fillna({"tipo_cobertura": ""})
    grouped = facts_pdf.groupby(["tipo_cobertura", facts_pdf.indice_fwi.astype(float)])
    counts_pdf = grouped.ocorrencia_foco.agg(facts="size", fires="sum")
    actual_pdf = (
        fwi_calibration_curve(spark, data_dir)
        .fillna("")
        .toPandas()
        .set_index(counts_pdf.index.names)
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        actual_pdf[["facts", "fires"]], counts_pdf, check_dtype=False
    )
    for _, curve in actual_pdf.groupby("tipo_cobertura"):
        cum_facts, cum_fires = (
            np.append(0, curve[name].cumsum()) for name in ("facts", "fires")
        )
        expected = [
            max(
                (
                    (cum_fires[i + 1 :] - cum_fires[start])
                    / (cum_facts[i + 1 :] - cum_facts[start])
                ).min()
                for start in range(i + 1)
            )
            for i in range(len(curve))
        ]
        assert list(curve.probability) == pytest.approx(expected)


def test_regimes_converge_with_inertia_no_worse_than_humidity_bins(
    spark, data_dir, tmp_path
):
    pdf = filter_labelled_rows(
        filter_valid_rows(read_distinct_rows(data_dir), WEATHER_CONDITION_COLUMNS)
    )
    actual_pdf = (
        weather_regimes(spark, data_dir, str(tmp_path))
        .drop("ocorrencia_foco")
        .toPandas()
    )
    assert sorted(actual_pdf.src_pos) == list(pdf.src_pos)
    pdf = pdf.merge(actual_pdf).sort_values(["umidade_relativa", "src_pos"])
    features = pdf[list(WEATHER_CONDITION_COLUMNS)]
    scaled = (features - features.mean()) / features.std()
    squared_distances = (
        (scaled.to_numpy()[:, None] - scaled.groupby(pdf.regime).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == pdf.regime).mean() >= 0.95
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(scaled.to_numpy(), 6)
    )
    assert (
        squared_distances[np.arange(len(pdf)), pdf.regime - 1].sum() <= baseline_inertia
    )

    regimes = pdf.groupby("regime")
    assert regimes.umidade_relativa.mean().is_monotonic_increasing
    assert (pdf.regime_rows == regimes.src_pos.transform("size")).all()
    assert np.allclose(pdf.regime_fire_rate, regimes.ocorrencia_foco.transform("mean"))
    centroids_pdf = pd.read_parquet(
        next(Path(tmp_path).glob("runs/*/weather_regimes"))
    ).sort_values("regime")
    assert np.allclose(
        centroids_pdf[features.columns], features.groupby(pdf.regime).mean()
    )


def test_rows_with_identical_weather_share_one_regime(spark):
    df = table(spark, "observations", [observation(n, altitude_m=n) for n in range(20)])
    assert collect_sorted_rows(
        find_regimes(df).members.select("regime", "regime_rows").distinct()
    ) == [(1, 20)]


def test_find_regimes_raises_when_not_converged(spark, small_dir):
    with pytest.raises(ConvergenceError):
        find_regimes(
            spark.read.parquet(f"{small_dir}/observations.parquet"),
            tolerance=0,
            most_iterations=2,
        )
