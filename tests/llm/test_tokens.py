"""Reference-tokenizer and round-trip tests for encoding, decoding, packing and binary shards."""

import hashlib
import json
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickrank.llm import queries
from clickrank.llm.arrays import rebatch, split_by_offsets, split_words
from clickrank.llm.bpe import WordBpe, decode, encode
from clickrank.llm.packing import best_fit_decreasing, split_into_pieces, pack_sequences
from clickrank.llm.token_shards import (
    NO_DOC_ID,
    ShardLayout,
    describe_sequences,
    load_shard,
    write_shards,
)
from clickrank.llm.word_blocks import WordBlocks
from clickrank.sources.scratch import local_table
from tests.helpers import physical_plan
from tests.llm.brute_force import best_fit_fills, crc32, words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_text,
    relaxed_settings,
)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, random_text(0, 30_000)),
    (None, "no id"),
    *[(21, "twice")] * 2,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@relaxed_settings
@given(st.lists(st.text(" \t\n\x0b\x1c\xa0aé") | st.text()), st.integers(1, 300))
def test_rebatch_and_split_words_preserve_all_words_in_order(texts, batch_size):
    table = pa.table({"text": pa.array(texts, pa.string())})
    actual = []
    for batch in rebatch(table.to_batches(max_chunksize=3), "text", batch_size):
        split = split_words(batch["text"])
        actual += [
            split.distinct.take(indices).to_pylist()
            for indices in split_by_offsets(*split[1:])
        ]
    assert actual == list(map(words, texts))


def test_each_distinct_word_is_translated_once_and_blocks_are_not_shuffled(spark):
    blocks = WordBlocks.of(documents(spark, ROWS), block_bytes=500)
    expected = Counter(word for _, text in ROWS for word in words(text))
    assert dict(blocks.vocabulary().drop("shard").collect()) == expected

    n_translated = spark.sparkContext.accumulator(0)

    def count_words(distinct_words):
        n_translated.add(len(distinct_words))
        return distinct_words

    sizes = blocks.translate(
        count_words, "string", lambda w: {"n": np.diff(w.offsets)}, "n long"
    )
    assert physical_plan(sizes).count("Exchange") == 2
    assert sum(row.n for row in sizes.collect()) == expected.total()
    assert n_translated.value == len(expected) and blocks.blocks.count() >= 3


def test_encode_and_decode_match_tokenizer_on_edge_cases(spark, bpe, tokenizer, ids_of):
    encoded = encode(documents(spark, ROWS), bpe, block_bytes=100)
    decoded = decode(encoded.selectExpr("struct(*) AS piece", "ids"), bpe, key="piece")
    expected = [
        (
            doc_id,
            ids_of(text),
            tokenizer.decode(ids_of(text), skip_special_tokens=False),
        )
        for doc_id, text in ROWS
    ]
    assert sorted_rows(decoded.select("piece.*", "text").collect()) == sorted_rows(
        expected
    )


def test_decode_skips_null_and_out_of_range_ids(spark, bpe):
    rows = enumerate([None, [], [None], [-1, 0, 10**6, 1]])
    encoded = local_table(spark, rows, "doc_id int, ids array<int>")
    assert sorted(decode(encoded, bpe).collect()) == [
        (0, ""),
        (1, ""),
        (2, ""),
        (3, '! "'),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_corpus_without_words(spark, bpe, rows, out):
    encoded = encode(documents(spark, rows), bpe)
    assert sorted(decode(encoded, bpe).collect()) == [
        (doc_id, "") for doc_id, _ in rows
    ]
    assert [
        row.ids for row in pack_sequences(split_into_pieces(encoded, 2)).collect()
    ] == [[2]] * len(rows)
    write_shards(encoded, out, ShardLayout(end_id=2))
    assert sum(row.n_tokens for row in describe_sequences(spark, out).collect()) == len(
        rows
    )


def test_tokenizer_with_decoder_rejoins_subwords(spark, bpe, ids_of):
    definition = json.loads(bpe.definition) | {
        "decoder": {"type": "BPEDecoder", "suffix": "</w>"}
    }
    encoded = local_table(
        spark, [(1, ids_of("Unheard  zorching"))], "doc_id int, ids array<int>"
    )
    assert decode(encoded, WordBpe(json.dumps(definition))).collect() == [
        (1, "unheard zorching")
    ]


@pytest.fixture
def byte_level_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_byte_level_tokenizer_round_trip_is_lossless(
    spark, byte_level_path, tiny_texts
):
    rng = random.Random(1)
    whitespace = "   \t\n\r\x0b\x0c\x1c\x85\xa0\u180e\u200b\u2028\u3000"
    fragments = [*whitespace, *"aé1.+%", "%20", "'s", "<|endoftext|>"]
    fuzz_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts, *tiny_texts.values()]
    bpe = WordBpe.load(byte_level_path)
    reference = Tokenizer.from_file(byte_level_path)

    encoded = encode(documents(spark, enumerate(texts)), bpe)
    decoded = decode(encoded.selectExpr("struct(*) AS row", "ids"), bpe, key="row")
    assert sorted(decoded.select("row.*", "text").collect()) == [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_rejects_tokenizer_that_cannot_encode_word_by_word(byte_level_path, out):
    prefix_space_tokenizer = Tokenizer.from_file(byte_level_path)
    prefix_space_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    prefix_space_tokenizer.save(out)
    with pytest.raises(ValueError, match="cannot encode a text word by word"):
        WordBpe.load(out)


def test_round_trip_query_returns_expected_digests(
    spark, tiny_dir, tiny_texts, tokenizer, ids_of
):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in zip(tiny_texts, map(ids_of, tiny_texts.values()))
    ]
    assert sorted(queries.bpe_round_trip(spark, tiny_dir).collect()) == sorted(expected)


@relaxed_settings
@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_packing_matches_brute_force(case):
    window, lengths = case
    placements = best_fit_decreasing(np.array(lengths, int), window)
    assert sorted(placements.fills) == best_fit_fills(lengths, window)
    positions = [
        (s, o + n)
        for s, o, length in zip(*placements[:2], lengths)
        for n in range(length)
    ]
    assert sorted(positions) == [
        (s, n) for s, size in enumerate(placements.fills) for n in range(size)
    ]


def checked_sequence_sizes(pieces, window):
    """Return each sequence's size after checking its padding and that its pieces are contiguous."""
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        by_sequence[piece.sequence_id].append(piece)
    for seq_pieces in by_sequence.values():
        *offsets, size = accumulate([piece.length for piece in seq_pieces], initial=0)
        assert [(p.offset, p.sequence_tokens) for p in seq_pieces] == [
            (n, size) for n in offsets
        ]
        assert size <= window and seq_pieces[0].padding == (size.bit_count() > 1) * (
            window - size
        )
    return [seq_pieces[0].sequence_tokens for seq_pieces in by_sequence.values()]


def make_sequential_documents(spark, sizes):
    rows = [(doc_id, list(range(10, 10 + size))) for doc_id, size in sizes]
    return local_table(spark, rows, "doc_id long, ids array<int>")


def test_packing_splits_only_oversized_documents_and_is_independent_of_partitioning(
    spark,
):
    sizes = [*enumerate([0, 11, 12, 23, 30, *[2, 3, 5, 7] * 10]), (0, 0)]
    pieces = split_into_pieces(
        make_sequential_documents(spark, sizes), end_id=2, window=12
    )
    pieces = pieces.selectExpr("*", "'mine' AS group", "'replaced' AS offset")
    packed, repartitioned = (
        pack_sequences(df, 12, 20).collect() for df in (pieces, pieces.repartition(5))
    )
    assert sorted(packed) == sorted(repartitioned) and {
        piece.group for piece in packed
    } == {"mine"}
    assert sum(checked_sequence_sizes(packed, 12)) == sum(size + 1 for _, size in sizes)
    lengths = [piece.length for piece in sorted(packed) if piece.doc_id < 6]
    assert lengths == [1, 1, 12, 12, 1, 12, 12, 12, 12, 7, 3]


def test_packing_preserves_token_ids_without_sending_them_to_python(spark):
    sizes = [*enumerate([30, 2, 3, 5, 7]), (1, 2), (1, 9), (None, 4), (None, 4)]
    pieces = split_into_pieces(
        make_sequential_documents(spark, sizes), end_id=2, window=12
    )
    packed = pack_sequences(pieces, 12, 4)
    (arrow_node,) = [
        line for line in physical_plan(packed).splitlines() if "InArrow" in line
    ]
    assert (
        "length#" in arrow_node
        and "ids#" not in arrow_node
        and "piece#" not in arrow_node
    )
    rows = packed.collect()
    assert Counter(str(row[:5]) for row in rows) == Counter(
        str(row[:]) for row in pieces.collect()
    )
    assert sum(checked_sequence_sizes(rows, 12)) == sum(size + 1 for _, size in sizes)


def test_packing_query_includes_every_token_once(spark, tiny_dir, tiny_texts, ids_of):
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    ids_with_eos = {doc_id: [*ids_of(text), 2] for doc_id, text in tiny_texts.items()}
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            crc32(ids[start : start + 4096]),
            len(ids),
        )
        for doc_id, ids in ids_with_eos.items()
        for start in range(0, len(ids), 4096)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sizes = checked_sequence_sizes(pieces, 4096)
    assert len(sizes) <= sum(sizes) / 4096 + 2


def test_piece_checksums_need_no_second_python_worker(spark, ids_of):
    pieces = queries.token_pieces(documents(spark, ROWS))
    assert "EvalPython" not in physical_plan(pieces)
    rows = pieces.collect()
    assert [row.ids_crc32 for row in rows] == [crc32(row.ids) for row in rows]
    assert sum(row.length for row in rows) == sum(
        len(ids_of(text)) + 1 for _, text in ROWS
    )


def test_shards_round_trip_documents_with_positions_and_lengths(spark, out):
    sizes = [*enumerate([0, 15, 16, 40, *range(12)]), (None, 3)]
    layout = ShardLayout(
        end_id=2, pad_id=9, id_type="<u2", window=16, tokens_per_shard=500
    )
    manifest = write_shards(
        make_sequential_documents(spark, sizes).coalesce(2), out, layout
    ).collect()
    pieces = []
    for entry in manifest:
        shard = load_shard(f"{out}/{entry.shard}")
        ids = shard["input_ids"]
        non_pad_mask = shard["input_ids"] != 9
        assert (ids.shape, ids.dtype, non_pad_mask.sum()) == (
            (entry.sequences, 16),
            "<u2",
            entry.tokens,
        )
        assert list(np.diff(shard["cu_seqlens"][shard["first_piece"]])) == list(
            non_pad_mask.sum(axis=1)
        )
        for n, (start, stop) in enumerate(pairwise(shard["cu_seqlens"])):
            assert list(shard["position_ids"][non_pad_mask][start:stop]) == list(
                range(stop - start)
            )
            pieces.append(
                (
                    shard["doc_ids"][n],
                    shard["starts"][n],
                    list(ids[non_pad_mask][start:stop]),
                )
            )
    restored = defaultdict(list)
    for doc_id, _, ids in sorted(pieces):
        restored[None if doc_id == NO_DOC_ID else doc_id] += ids
    assert restored == {doc_id: [*range(10, 10 + size), 2] for doc_id, size in sizes}
    assert len(manifest) > 2


def test_rejects_token_id_that_overflows_dtype(spark, out):
    with pytest.raises(Exception, match="70000 not in range"):
        write_shards(
            make_sequential_documents(spark, [(1, 1)]),
            out,
            ShardLayout(70_000, id_type="<u2"),
        )


def test_shard_query_matches_tokenizer_ids(spark, tiny_dir, tiny_texts, ids_of):
    ids_with_eos = {doc_id: [*ids_of(text), 2] for doc_id, text in tiny_texts.items()}
    actual_starts = []
    for row in queries.token_shards(spark, tiny_dir).collect():
        pieces = [
            ids_with_eos[doc_id][start:][:4096]
            for doc_id, start in zip(row.doc_ids, row.starts)
        ]
        assert row.cu_seqlens == list(accumulate(map(len, pieces), initial=0))
        assert [*row.position_resets, 4096 - row.n_padding] == row.cu_seqlens
        assert row.ids_crc32 == crc32(sum(pieces, []))
        actual_starts += zip(row.doc_ids, row.starts)
    expected_starts = [
        (doc_id, start)
        for doc_id, ids in ids_with_eos.items()
        for start in range(0, len(ids), 4096)
    ]
    assert sorted(actual_starts) == sorted(expected_starts)
