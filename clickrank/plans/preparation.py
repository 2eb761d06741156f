"""Jobs that build training datasets from an impression log.

Each job writes plain Parquet to a path that must not already exist and returns the written data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickrank.models.click_model import assemble_examples, unusable_reason
from clickrank.operators.features import (
    FEATURE_INPUTS,
    FEATURES,
    validate_features,
    feature_table,
    require_feature_inputs,
)
from clickrank.operators.pages import RESULT_KEY
from clickrank.operators.propensity import position_propensity, with_ips_weights
from clickrank.operators.split import held_out_days, training_days
from clickrank.settings import DEFAULTS, Settings
from clickrank.sources.readers import write_table
from clickrank.sources.schema import require_columns
from clickrank.sources.scratch import releases_scratch, stored


@dataclass(frozen=True)
class PreparedLog:
    """A log prepared for modelling, with materialized feature `rows` and a propensity `curve`."""

    rows: DataFrame
    curve: DataFrame
    settings: Settings

    def training(self, label_col: str = "clicked") -> DataFrame:
        """Return the training split with the `ips_weight` for `label_col`."""
        train = training_days(self.rows, self.settings.cutoff)
        return with_ips_weights(train, self.curve, self.settings.clip, label_col)

    def held_out(self) -> DataFrame:
        """Return the held-out split."""
        return held_out_days(self.rows, self.settings.cutoff)


def prepare(
    log: DataFrame,
    settings: Settings = DEFAULTS,
    extra_cols: Sequence[str] = (),
    *,
    keys: bool = True,
    held_out: bool = True,
) -> PreparedLog:
    """Validate a log, estimate its position bias and materialize its features for downstream steps.

    Propensities and item rates use only the training days, while user history uses the full log.
    The output contains the features, keys, `day`, `position`, `clicked` and `extra_cols`. Set `keys`
    or `held_out` to False to omit the key columns or held-out days without affecting the model.
    """
    require_feature_inputs(log, "is_explore", "position")
    propensities = position_propensity(training_days(log, settings.cutoff))
    passthrough_cols = [
        *(RESULT_KEY if keys else []),
        "day",
        "position",
        "clicked",
        *extra_cols,
    ]
    inputs = log.select(*dict.fromkeys([*passthrough_cols, *FEATURE_INPUTS]))
    feature_rows = feature_table(inputs, settings.cutoff, settings.priors, held_out)
    return PreparedLog(
        stored(feature_rows.select(*dict.fromkeys([*passthrough_cols, *FEATURES]))),
        propensities,
        settings,
    )


def split_log(log: DataFrame, output: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Write the `train` and `eval` splits under `output` and return their union."""
    train = write_table(training_days(log, settings.cutoff), f"{output}/train")
    held_out = write_table(held_out_days(log, settings.cutoff), f"{output}/eval")
    return train.unionByName(held_out)


@releases_scratch
def debias_log(log: DataFrame, output: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Write the full log with an `ips_weight` estimated from randomized training traffic."""
    require_columns(log, "day", "is_explore", "position", "clicked")
    propensities = position_propensity(training_days(log, settings.cutoff))
    return write_table(with_ips_weights(log, propensities, settings.clip), output)


@releases_scratch
def write_feature_table(
    log: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the full log with the five feature columns added."""
    return write_table(feature_table(log, settings.cutoff, settings.priors), output)


@releases_scratch
def write_training_examples(
    log: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Write the training split's usable rows to `examples` and its rejected rows to `set_aside`."""
    validate_features(features)
    extra_features = [feature for feature in features if feature not in FEATURES]
    require_columns(log, *extra_features)
    train = prepare(log, settings, extra_features).training()
    train_with_reason = train.withColumn("reason", unusable_reason("clicked", features))
    write_table(
        train_with_reason.where(col("reason").isNotNull()), f"{output}/set_aside"
    )
    return write_table(
        assemble_examples(train, "clicked", features), f"{output}/examples"
    )
