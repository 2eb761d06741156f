"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from clickrank.llm.packing import CONTEXT_LENGTH
from tests.llm.brute_force import crc32
from tests.llm.corpora import documents, random_text
from tests.llm.test_toxicity import make_labels, make_toxic_text


def write_corpus(spark, data_dir, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_labels(spark, labels).write.parquet(f"{data_dir}/labels.parquet")
    return docs


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input rows, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run(spark, docs, data_dir):
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, data_dir)

        return name, run

    stages = [wrap_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_each_stage_drops_expected_documents_and_the_rest_are_packed(
    spark, out, inputs, ids_of
):
    clean = {n: random_text(n, 120) for n in [*range(200), None]}
    toxic = {n: f"{random_text(n, 90)} {make_toxic_text(n)}" for n in range(200, 250)}
    rows = [(n, f"Skip to content\n{text}") for n, text in (clean | toxic).items()]
    rows += [rows[0], (300, None), (301, "too short"), (302, "la " * 40)]
    rows += [(-1, clean[1].upper(), None), (303, f"{clean[2]} and then some")]
    labels = [(n, int(n in toxic)) for n in range(240)]
    docs = write_corpus(spark, out, rows, labels)

    pieces = corpus_pipeline.run(spark, out).collect()
    ids_by_stage = [{row.doc_id for row in rows} for rows in inputs.values()]
    dropped = [before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])]
    assert dropped == [{300, 301, 302}, set(toxic), {-1}, {303}]
    assert all(list(rows[0].asDict()) == docs.columns for rows in inputs.values())
    assert all(row.n_chars == len(row.text) for row in inputs["packing"])
    assert len(pieces) == len(clean)
    assert all(
        piece.ids_crc32 == crc32([*ids_of(clean[piece.doc_id]), 2]) for piece in pieces
    )


def test_sequences_can_be_reconstructed_from_output_alone(
    spark, out, monkeypatch, ids_of
):
    clean = {n: random_text(n, 120 if n else 5_000) for n in range(60)}
    write_corpus(
        spark, out, [(n, f"Skip to content\n{text}") for n, text in clean.items()], []
    )
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", out, f"{out}/packed"])
    corpus_pipeline.main()
    pieces = (
        spark.read.parquet(f"{out}/packed").orderBy("sequence_id", "offset").collect()
    )

    sequences = defaultdict(list)
    restored = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.start):
        sequence = sequences[piece.sequence_id]
        assert len(sequence) == piece.sequence_tokens <= CONTEXT_LENGTH
        restored[piece.doc_id] += sequence[piece.offset : piece.offset + piece.length]
    assert restored == {n: [*ids_of(text), 2] for n, text in clean.items()}
    assert len(sequences) < len(clean) < len(pieces)


def test_cli_writes_no_pieces_for_empty_corpus(spark, out, monkeypatch):
    write_corpus(spark, out, [], [])
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", out, f"{out}/packed"])
    corpus_pipeline.main()
    assert spark.read.parquet(f"{out}/packed").collect() == []
