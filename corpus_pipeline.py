"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return documents with their input columns. `sf_dir` contains `documents.parquet` and
`labels.parquet`.

Every stage reads untruncated texts, treats null text as empty and returns no rows for empty input.
Extra columns pass through the filtering stages unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickrank.llm.exact_dedup import drop_exact_duplicates
from clickrank.llm.near_dedup import drop_near_duplicates
from clickrank.llm.packing import pack_sequences
from clickrank.llm.quality import filter_quality
from clickrank.llm.queries import token_pieces, toxicity_model
from clickrank.queries.common import table
from clickrank.sources.scratch import materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate, and drop short, repetitive and boilerplate-heavy documents.

    Empty text counts as too short. Rows with a null source are treated as one source, and duplicate
    rows are kept or dropped together. `n_chars` is updated to the length of the cleaned text.
    """
    filtered = filter_quality(docs)
    if "n_chars" not in filtered.columns:
        return filtered
    return filtered.withColumn(
        "n_chars", length("text").cast(filtered.schema["n_chars"].dataType)
    )


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it flags.

    Predictions depend only on the text, so duplicate rows get the same prediction and rows with a
    null id are classified too. If no document is labelled toxic, all rows are kept.
    """
    return toxicity_model(docs, sf_dir).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with equal text, keeping the largest id in each group.

    At most one copy of a duplicate row is kept. A row with a null id is kept only if all ids in its
    group are null.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of texts that share 80% of their five-word shingles.

    Rows with no words or a null id never match and are always kept. Rows with the same id are kept
    or dropped together.
    """
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 4,096 tokens.

    Empty text produces one chunk containing the EOS token. Duplicate rows and rows with a null id
    are all packed, and chunks of equal length are ordered by `doc_id`.

    Each chunk keeps its token `ids`. Concatenating them in `offset` order within a `sequence_id`
    reconstructs that sequence without its `padding`.
    """
    return pack_sequences(token_pieces(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    df = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize_result(spark, partial(stage, spark, df, sf_dir))
    return df


def main() -> None:
    """Run the pipeline from the command line and write the packed chunks."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to write the pieces; must not exist yet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
