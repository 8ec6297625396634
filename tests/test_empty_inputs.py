"""Test that every job returns a DataFrame or raises a clear error on empty inputs, without crashing or hanging."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from formbook.cli import all_jobs
from formbook.models.holdout import TrainingError
from tests.made_up import write_tables

JOBS_REQUIRING_TRAINING_DATA = {
    "blend_forecasts",
    "feature_group_ablation",
    "fit_logistic",
    "margin_regression",
    "model_roundtrip",
    "regularization_search",
    "retrain_and_promote",
    "standardize",
    "standardize_features",
    "train_evaluate",
    "train_then_predict",
    "tree_challenger",
}
FIXED_ROW_COUNTS = {
    "feature_correlations": 136,
    "input_quality_report": 10,
    "metrics_json": 1,
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: job(spark, data_dir).collect(), all_jobs()[name]
            )
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_jobs())
def test_job_handles_empty_tables(runs, name):
    if name in JOBS_REQUIRING_TRAINING_DATA:
        with pytest.raises(TrainingError, match="no training rows"):
            runs[name].result()
    else:
        assert len(runs[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
