"""The judge's reply here is made up for the test."""

from motivemap.plans import audit
from motivemap.plans.dataset import Dataset
from tests.support import get_physical_plan


def test_reports_on_same_dataset_reuse_decoded_responses(spark, inputs):
    matching_response = (
        '{"psychographic": "PRAGMATIC", "motivational_driver": "Achievement"}'
    )
    app = {"original_id": "a"}
    app_dataset = Dataset(
        spark,
        inputs(apps=[app], judge_replies=[{**app, "response": matching_response}]),
    )
    for report_fn in (audit.audit_confusion_matrix, audit.audit_agreement_by_method):
        report_df = report_fn(spark, app_dataset)
        assert "_decode_batch" not in get_physical_plan(report_df)
        assert [row.n_apps for row in report_df.collect()] == [1]
