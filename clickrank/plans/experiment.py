"""Ranking experiment that compares orderings on an impression log and writes the results."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from clickrank.functions.reshape import named_struct
from clickrank.models.click_model import ClickModel, with_scores
from clickrank.operators.features import require_feature_inputs
from clickrank.operators.item_rates import item_rates, with_item_rates
from clickrank.operators.metrics import compare_orderings
from clickrank.operators.pages import RESULT_KEY, Pages, Results
from clickrank.operators.propensity import position_propensity
from clickrank.operators.skew import scan_hot_keys
from clickrank.operators.split import held_out_days, training_days
from clickrank.parallel import run_concurrently
from clickrank.plans.preparation import prepare
from clickrank.plans.training import fit_both_models, load_both_models
from clickrank.settings import DEFAULTS, Settings
from clickrank.sources import files
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import releases_scratch, stored

# Score columns to compare, mapped to their display names in the result.
ORDERINGS = {
    "prod_score": "production ranker (logged)",
    "item_ctr": "item-CTR popularity",
    "score_plain": "GBT, unweighted clicks",
    "score_ips": "GBT, IPS-weighted clicks",
}

RESULT_SCHEMA = """
    config struct<
        days: int, train_fraction: double, clip: double,
        boosting: struct<trees: int, depth: int, subsampling: double, seed: bigint>,
        priors: map<string, struct<successes: double, impressions: double>>>,
    counts struct<train: bigint, eval: bigint>,
    propensities array<struct<position: bigint, impressions: bigint, propensity: double>>,
    metrics array<struct<
        ordering: string, ndcg_at_10: double, mrr: double,
        ndcg_searches: bigint, mrr_searches: bigint>>,
    models string
"""


@dataclass(frozen=True)
class ExperimentResult:
    """A saved experiment result: one JSON `document` that conforms to `RESULT_SCHEMA`."""

    document: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ExperimentResult:
        """Read the result of the latest run written to `path`."""
        if files.find_first_file(spark, f"{path}/result") is None:
            raise FileNotFoundError(f"no experiment has been written to {path}")
        return cls(spark.read.json(f"{path}/result", RESULT_SCHEMA, mode="FAILFAST"))

    def to_dict(self) -> dict:
        """Return the document as a nested Python dict."""
        return self.document.first().asDict(recursive=True)

    def models(self) -> dict[str, ClickModel]:
        """Load the run's models, keyed by score column. Empty for a baseline run."""
        models_path = self.document.first().models
        return load_both_models(models_path) if models_path else {}

    def propensities(self) -> DataFrame:
        """Return the estimated propensity for each position."""
        return self.document.select(inline("propensities"))

    def metrics(self) -> DataFrame:
        """Return one row of metrics per ordering, with the train and eval row counts."""
        row_counts = [
            col("counts")[split].alias(f"{split}_rows") for split in ("train", "eval")
        ]
        return self.document.select(inline("metrics"), *row_counts)

    def numbers(self) -> DataFrame:
        """Return key metrics in long format (`section`, `name`, `measure`, `value`) for dashboards."""

        def to_records(
            section: str, name: Column | str, measures: Mapping[str, Column]
        ) -> Column:
            label = lit(name).cast("string")
            return array(
                *[
                    named_struct(
                        section=section,
                        name=label,
                        measure=measure,
                        value=value.cast("double"),
                    )
                    for measure, value in measures.items()
                ]
            )

        def unpivot_propensity(row: Column) -> Column:
            measures = {"impressions": row.impressions, "propensity": row.propensity}
            return to_records("propensities", row.position, measures)

        def unpivot_metrics(row: Column) -> Column:
            return to_records(
                "metrics", row.ordering, {"ndcg@10": row.ndcg_at_10, "mrr": row.mrr}
            )

        records = concat(
            to_records("config", "split", {"days": col("config.days")}),
            to_records("counts", "train", {"rows": col("counts.train")}),
            to_records("counts", "eval", {"rows": col("counts.eval")}),
            flatten(transform("propensities", unpivot_propensity)),
            flatten(transform("metrics", unpivot_metrics)),
        )
        return self.document.select(inline(records))


@releases_scratch
def run_experiment(
    log: DataFrame, output: str, settings: Settings = DEFAULTS
) -> ExperimentResult:
    """Train both click models and compare them with the production ranker and item popularity.

    Everything is fitted on the training days and evaluated against the grades of the held-out days.
    Each run overwrites the JSON in `{output}/result` and saves its models to a new directory under
    `{output}/models`, whose path is recorded in the result.
    """
    require_feature_inputs(log, "is_explore", "position", "prod_score", "grade")
    prepared = prepare(log, settings, ["prod_score", "grade"])
    models = fit_both_models(prepared)
    held_out = Pages.of(prepared.held_out()).map(lambda df: with_scores(df, models))
    models_path = f"{output}/models/{uuid.uuid4().hex}"
    run_concurrently(
        log.sparkSession,
        lambda name: models[name].save(f"{models_path}/{name}"),
        models,
    )
    return _write_results(
        prepared.rows,
        prepared.curve,
        held_out,
        ORDERINGS,
        settings,
        output,
        models_path,
    )


@releases_scratch
def run_baselines(
    log: DataFrame, output: str, settings: Settings = DEFAULTS
) -> ExperimentResult:
    """Compare the `prod_score` and `item_ctr` baselines without training any models."""
    require_columns(log, "is_explore", "position", "prod_score", "grade")
    propensities = position_propensity(training_days(log, settings.cutoff))
    orderings = {score_col: score_col for score_col in ("prod_score", "item_ctr")}
    return _write_results(
        log,
        propensities,
        held_out_with_popularity(log, settings),
        orderings,
        settings,
        output,
    )


def held_out_with_popularity(log: DataFrame, settings: Settings = DEFAULTS) -> Pages:
    """Return the held-out pages joined with item rates computed from the training days."""
    require_columns(log, *RESULT_KEY, "day", "clicked", "booked")
    rates = item_rates(training_days(log, settings.cutoff), settings.priors)
    held_out = held_out_days(log, settings.cutoff)
    hot_items, hot_searches = scan_hot_keys(held_out, ["item_id"], ["search_id"])
    return Pages.of(
        with_item_rates(held_out, rates, settings.priors, hot_items), hot=hot_searches
    )


def _write_results(
    log: DataFrame,
    propensities: DataFrame,
    held_out: Results,
    orderings: Mapping[str, str],
    settings: Settings,
    output: str,
    models_path: str | None = None,
) -> ExperimentResult:
    def to_sorted_array(df: DataFrame) -> Column:
        return df.agg(sort_array(collect_list(struct("*")))).scalar()

    metrics = compare_orderings(held_out, list(orderings))
    metrics = metrics.replace(dict(orderings), subset="ordering")
    config_schema = StructType.fromDDL(RESULT_SCHEMA)["config"].dataType
    is_training = col("day") < settings.cutoff
    counts = named_struct(train=count_if(is_training), eval=count_if(~is_training))
    document = log.agg(counts.alias("counts")).select(
        from_json(lit(json.dumps(asdict(settings))), config_schema).alias("config"),
        "counts",
        to_sorted_array(
            propensities.select("position", "impressions", "propensity")
        ).alias("propensities"),
        to_sorted_array(metrics).alias("metrics"),
        lit(models_path).cast("string").alias("models"),
    )
    # Materialize before overwriting so that a failed computation leaves the previous result intact.
    stored(document).write.json(
        files.claim_output_folder(log.sparkSession, f"{output}/result"), "overwrite"
    )
    return ExperimentResult.read(log.sparkSession, output)
