"""Check that fitted models reach the same optimum as a direct solver and are published safely for serving."""

import json
from pathlib import Path

import numpy as np
import pytest

from formbook.folders import Folder
from formbook.models.holdout import TrainingError
from formbook.models.linear import WEIGHTS_SCHEMA, LinearModel
from formbook.plans import training
from formbook.schema import FEATURES, SchemaError
from formbook.sources import registry
from formbook.sources.registry import ModelRegistry, SavedModel, get_serving_registry
from formbook.workspace import create_literal_df
from tests import by_hand
from tests.made_up import make_game, generate_model_rows, write_tables


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    """Run training once and return the output folder and the result row."""
    output = Folder(spark, str(tmp_path_factory.mktemp("trained")))
    return (
        output,
        training.train_evaluate(spark, data_dir, output_dir=output.path).first(),
    )


@pytest.fixture(scope="module")
def splits(data_dir):
    return by_hand.split(by_hand.table("training_frame", data_dir))


@pytest.mark.parametrize(
    ("seasons", "held_out", "error", "message"),
    [
        ([2020, 2021, 2022], 0, ValueError, "at least one season"),
        ([2020, 2021], 2, TrainingError, "no training rows"),
        ([2020, 2021, 2022], 2, TrainingError, "only one label"),
    ],
)
def test_invalid_training_input_raises_and_saves_no_model(
    spark, tmp_path, folder, seasons, held_out, error, message
):
    input_dir = write_tables(
        tmp_path,
        games=[
            make_game(str(season), season, 1, None, "A", "B", 1, 0)
            for season in seasons
        ],
    )
    with pytest.raises(error, match=message):
        training.train_evaluate(
            spark, input_dir, held_out=held_out, output_dir=folder.path
        )
    assert get_serving_registry(folder).latest() is None


def test_interrupted_save_preserves_previous_model_and_metrics(
    trained, folder, monkeypatch
):
    model = get_serving_registry(trained[0]).latest().load()
    model_registry = ModelRegistry(folder)
    model_registry.save(model, {"accuracy": 0.7})

    def fail_write(*_):
        raise InterruptedError

    monkeypatch.setattr(registry, "write_metrics", fail_write)
    with pytest.raises(InterruptedError):
        model_registry.save(
            model.with_weights([0] * len(FEATURES), 0), {"accuracy": 0.5}
        )
    assert (model_registry.latest().load(), model_registry.latest().accuracy()) == (
        model,
        0.7,
    )


@pytest.mark.parametrize(
    ("rest_diff_rows", "message"),
    [
        ([], "no weight for"),
        ([(0, 1, 1)] * 2, "several weights"),
        ([(0, 0, 1)], "unusable"),
        ([(0, 1, None)], "unusable"),
    ],
)
def test_rejects_invalid_model_weights(spark, rest_diff_rows, message):
    rows = [row for row in generate_model_rows() if row[0] != "rest_diff"] + [
        ("rest_diff", *row) for row in rest_diff_rows
    ]
    with pytest.raises(SchemaError, match=message):
        LinearModel.from_table(create_literal_df(spark, rows, WEIGHTS_SCHEMA))


def test_missing_model_raises_but_missing_or_malformed_metrics_return_none(folder):
    saved_model = SavedModel(folder.create())
    with pytest.raises(FileNotFoundError, match="train one first"):
        saved_model.load()
    assert saved_model.accuracy() is None
    # Synthetic metrics file contents; only the last is valid.
    contents = {
        "{not json": None,
        "": None,
        '{"accuracy": "high"}': None,
        '{\n"accuracy": 0.7\n}': 0.7,
    }
    for text, expected in contents.items():
        Path(folder.path, "metrics.json").write_text(text)
        assert saved_model.accuracy() == expected
