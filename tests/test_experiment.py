"""Tests for experiment results, hyperparameter tuning, resuming a backtest, and the CLI."""

import json
from pathlib import Path

import pytest

from clickrank import (
    Boosting,
    ClickModel,
    ExperimentResult,
    NotEnoughData,
    Settings,
    read_table,
)
from clickrank.cli import build_parser, main
from clickrank.plans import selection
from clickrank.plans.experiment import ORDERINGS, run_baselines
from clickrank.plans.training import rerank_log
from clickrank.queries.catalog import QUERIES
from clickrank.sources.schema import SCHEMAS
from tests.helpers import Crash, assert_same_rows, collect_rows, values

SMALL_MODEL = ["--trees", "2", "--depth", "2"]


def test_rerun_overwrites_previous_result(spark, tiny_log, out):
    with pytest.raises(FileNotFoundError):
        ExperimentResult.read(spark, out)
    run_baselines(tiny_log, out)
    run_baselines(tiny_log, out, Settings(days=100))
    result = ExperimentResult.read(spark, out)
    assert result.document.count() == spark.read.json(f"{out}/result").count() == 1
    assert result.to_dict()["counts"] == {"train": tiny_log.count(), "eval": 0}
    assert (
        values(result.metrics(), "ndcg_at_10", "mrr", by="ordering")
        == [(None, None)] * 2
    )
    assert result.propensities().where("position = 1").first().propensity == 1


@pytest.fixture(scope="module")
def clickless_dir(spark, tiny_dir, tmp_path_factory):
    """The tiny tables, but the training days have no explore click at position 1."""
    directory = tmp_path_factory.mktemp("clickless")
    for name in SCHEMAS:
        df = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        if name == "impressions":
            df = df.where("NOT (is_explore AND clicked AND position = 1 AND day < 24)")
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    "name",
    [
        "booking_model",
        "browsing_model_comparison",
        "counterfactual_click_value",
        "debias_log",
        "experiment_results_sink",
        "feature_ablation",
        "ips_clip_sweep",
        "item_debiased_rates",
        "model_promotion",
        "model_slates",
        "pairwise_ranker",
        "ranking_experiment",
        "reranker_backtest",
        "reranker_train_and_score",
        "reranker_tuning",
        "training_examples",
    ],
)
def test_jobs_raise_when_propensities_cannot_be_estimated(spark, clickless_dir, name):
    with pytest.raises(NotEnoughData, match="no explore click at position 1"):
        QUERIES[name].run(spark, clickless_dir)


def test_skew_handling_preserves_scores_and_ranks(
    spark, touchy_spark, awkward_dir, out
):
    settings = Settings(boosting=Boosting(3, 3))
    expected, actual = (
        rerank_log(
            read_table(session, f"{awkward_dir}/impressions.parquet"),
            f"{out}/{n}",
            settings,
        )
        for n, session in enumerate([spark, touchy_spark])
    )
    assert_same_rows(actual.toArrow(), expected.toArrow())


def test_tuning_ignores_held_out_days_and_saves_best_model(tiny_log, out):
    sizes = [(1, 1), (3, 3)]
    results = selection.tune_reranker(tiny_log, out, sizes=sizes).toArrow()
    train_only_results = selection.tune_reranker(
        tiny_log.where("day < 24"), f"{out}/blind", sizes=sizes
    )
    assert_same_rows(results, train_only_results.toArrow())

    (chosen,) = [row for row in collect_rows(results) if row.chosen]
    settings = json.loads(Path(out, "settings.json").read_text())
    num_trees = ClickModel.load(f"{out}/model").fitted.stages[-1].getNumTrees
    assert settings["clip"] == chosen.clip_percent / 100
    assert num_trees == settings["boosting"]["trees"] == chosen.trees


def test_interrupted_backtest_resumes_from_unfinished_cutoff(
    tiny_log, out, monkeypatch
):
    original_fit = selection.fit_reranker
    attempted_cutoffs = []

    def fail_once_at_day_24(prepared):
        attempted_cutoffs.append(prepared.settings.cutoff)
        if prepared.settings.cutoff == 24 and attempted_cutoffs.count(24) == 1:
            raise Crash
        return original_fit(prepared)

    monkeypatch.setattr(selection, "fit_reranker", fail_once_at_day_24)
    args = (tiny_log, out, Settings(boosting=Boosting(2, 2)), [18, 24])
    with pytest.raises(Crash):
        selection.backtest_reranker(*args)
    assert values(selection.backtest_reranker(*args), "cutoff", by="cutoff") == [18, 24]
    assert sorted(attempted_cutoffs) == [18, 24, 24]
    assert len(list(Path(out).glob("cutoff-*/*/model"))) == 2


def test_experiment_command_saves_and_prints_result(spark, tiny_log, out, capsys):
    tiny_log.withColumnRenamed("position", "slot").write.parquet(f"{out}/log")
    io_args = [
        "--input",
        f"{out}/log",
        "--role",
        "position=slot",
        "--output",
        f"{out}/result",
    ]
    main(
        [
            "experiment",
            *io_args,
            *SMALL_MODEL,
            "--days",
            "25",
            "--clip",
            "0.2",
            "--seed",
            "3",
        ]
    )

    result = json.loads(capsys.readouterr().out)
    assert result == ExperimentResult.read(spark, f"{out}/result").to_dict()
    assert (result["config"]["days"], result["config"]["clip"]) == (25, 0.2)
    assert result["config"]["boosting"] == {
        "trees": 2,
        "depth": 2,
        "subsampling": 0.8,
        "seed": 3,
    }
    assert result["counts"]["train"] == tiny_log.where("day < 20").count()
    assert {row["ordering"] for row in result["metrics"]} == set(ORDERINGS.values())
    assert set(ExperimentResult.read(spark, f"{out}/result").models()) <= set(ORDERINGS)


def test_saved_model_is_reusable_across_commands(spark, tiny_dir, out):
    main(
        [
            "rerank",
            "--input",
            f"{tiny_dir}/impressions.parquet",
            "--output",
            out,
            *SMALL_MODEL,
        ]
    )
    assert 0 < read_table(spark, f"{out}/metrics").first().ndcg_at_10 <= 1

    table_args = [
        f"--{name}={tiny_dir}/{name}.parquet" for name in ("candidates", "searches")
    ]
    table_args.append(f"--impressions={tiny_dir}/impressions.parquet")
    main(
        [
            "model-slates",
            *table_args,
            f"--model={out}/model",
            f"--output={out}/top",
            "--page-size=3",
        ]
    )
    model = ClickModel.load(f"{out}/model")
    slates = model.score(read_table(spark, f"{out}/top"), "again").collect()
    assert {row.position for row in slates} == {1, 2, 3}
    assert all(row.score == row.again for row in slates)

    common_args = [f"--input={tiny_dir}/impressions.parquet", f"--model={out}/model"]
    main(["rerank", *common_args, f"--output={out}/again"])
    main(["score", *common_args, f"--output={out}/again"])
    first, second = (
        read_table(spark, f"{directory}/reranked")
        for directory in (out, f"{out}/again")
    )
    assert_same_rows(second.select(first.columns).toArrow(), first.toArrow())
    scored = read_table(spark, f"{out}/again/scored").where("day >= 24")
    columns = ["search_id", "item_id", "score"]
    assert_same_rows(
        scored.select(columns).distinct().toArrow(), first.select(columns).toArrow()
    )


def test_commands_read_tables_written_by_upstream_commands(
    spark, tiny_log, tiny_dir, out
):
    tiny_log.where("day < 2").write.parquet(f"{out}/raw")
    main(["stream-ingest", f"--impressions={out}/raw", f"--output={out}/landed"])
    main(["load", f"--input={out}/landed/log", f"--output={out}/clean"])
    events_arg = f"--input={tiny_dir}/feedback_events.parquet"
    main(
        [
            "merge-feedback",
            events_arg,
            f"--impressions={out}/clean/log",
            f"--output={out}/merged",
        ]
    )
    main(
        [
            "roll-rates",
            f"--input={out}/merged/log",
            f"--output={out}/items",
            "--delivery=first",
        ]
    )
    total_impressions = sum(
        values(read_table(spark, f"{out}/items/rates"), "impressions")
    )
    assert total_impressions == read_table(spark, f"{out}/clean/log").count() > 0


def test_query_command_writes_result(spark, tiny_dir, out):
    main(["query", "ndcg_at_k", "--tables", tiny_dir, "--output", out])
    assert values(read_table(spark, out), "k", by="k") == [1, 3, 5, 10, 20]


def test_command_exits_with_error_on_invalid_settings_or_schema(
    spark, tiny_dir, out, capsys
):
    command = ["experiment", "--input", f"{tiny_dir}/searches.parquet", "--output", out]
    for extra_args, message in (
        ([], "'item_id' is missing"),
        (["--clip", "2"], "clip must lie in"),
    ):
        with pytest.raises(SystemExit) as exc_info:
            main(command + extra_args)
        assert exc_info.value.code != 0 and message in capsys.readouterr().err
    assert "stream-attribution" in build_parser().format_help()
