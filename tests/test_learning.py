import pytest

from motivemap.plans import dataset_sql, learning
from motivemap.taxonomy import DRIVERS
from tests.support import assert_same_table, run_sql

LEARNERS = {
    learning.learn_driver_from_titles: dataset_sql.CLASSIFIED,
    learning.learn_driver_from_vectors: dataset_sql.EMBEDDED,
}
parametrize_learners = pytest.mark.parametrize(
    "learn", LEARNERS, ids=lambda job: job.__name__
)


@parametrize_learners
def test_model_outperforms_majority_class_baseline_on_holdout(spark, sample, learn):
    predictions = learn(spark, sample).toPandas()
    majority_class = predictions[predictions.fold == "train"].known_driver.mode()[0]
    holdout = predictions[predictions.fold == "test"]
    n_errors = (holdout.predicted_driver != holdout.known_driver).sum()
    assert n_errors <= 0.4 * (holdout.known_driver != majority_class).sum()


@parametrize_learners
def test_assigns_fold_and_prediction_to_all_edge_case_apps(spark, awkward, learn):
    result_df = learn(spark, awkward)
    expected_folds_sql = f"""
        SELECT seq, original_id,
               if(known IS NULL, 'apply', if(seq % 5 = 0, 'test', 'train')) AS fold,
               known AS known_driver
        FROM ({LEARNERS[learn]}) LEFT JOIN (
            SELECT genre, motivational_driver AS known FROM genre_rules
            WHERE NOT {dataset_sql.AMBIGUOUS}
        ) USING (genre)
    """
    assert_same_table(
        result_df.drop("predicted_driver", "confidence"),
        run_sql(awkward, expected_folds_sql),
    )
    assert all(
        row.predicted_driver in DRIVERS and 0.25 <= row.confidence <= 1
        for row in result_df.collect()
    )


def test_title_model_is_case_insensitive_and_fits_training_fold_only(spark, inputs):
    rules = [{"genre": driver, "motivational_driver": driver} for driver in DRIVERS]
    apps = [
        *({"seq": seq, "title": "Yoga", "genre": "Growth"} for seq in (1, 2, 3)),
        *({"seq": seq, "title": "Yoga", "genre": "Escape"} for seq in range(5, 100, 5)),
        *(
            {"seq": 101, "title": "YOGA"},
            {"seq": 102, "title": None},
            {"seq": 103, "title": ""},
        ),
    ]
    data_dir = inputs(
        genre_rules=rules,
        apps=[{**app, "original_id": str(app["seq"])} for app in apps],
    )
    rows = learning.learn_driver_from_titles(spark, data_dir).collect()
    predictions = {row.seq: (row.predicted_driver, row.confidence) for row in rows}
    assert (
        predictions[101] == predictions[1] == predictions[5]
        and predictions[1][0] == "Growth"
    )
    assert predictions[102] == predictions[103]


@parametrize_learners
def test_returns_predictions_without_training_rows(spark, inputs, learn):
    data_dir = inputs(
        apps=[{"title": "Alone"}], app_vectors=[{"embedding": [0.0] * 64}]
    )
    (row,) = learn(spark, data_dir).collect()
    assert row.fold == "apply" and row.confidence == pytest.approx(0.25)
