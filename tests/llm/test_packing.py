"""Tests that packing preserves token IDs and uses a near-minimal number of sequences."""

import os
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ratecraft.llm import inputs, queries
from ratecraft.llm.bin_evolution import Island
from ratecraft.llm.packing import (
    ISLANDS_SCHEMA,
    EvolutionConfig,
    SequencePacker,
    assemble_sequences,
)
from ratecraft.llm.token_ids import TextEncoder
from tests.comparison import assert_rows, table_to_rows
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, to_sorted_tuples

ONE_EPOCH = EvolutionConfig(n_epochs=1)


def read_tokenizer_definition(name=inputs.WORD_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def reference_token_ids(texts, name=inputs.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_chunks(rows, capacity):
    """Yield (doc_id, chunk index, start, length, token ID bytes) for each chunk."""
    for (doc_id, _), ids in zip(rows, reference_token_ids([text for _, text in rows])):
        ids = np.array([*ids, 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def best_fit_decreasing(sizes, capacity):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        if feasible_loads := [load for load in bin_loads if load + size <= capacity]:
            bin_loads[bin_loads.index(max(feasible_loads))] += size
        else:
            bin_loads.append(size)
    return len(bin_loads)


def make_triplet_sizes(n_bins):
    """Generate item sizes in triplets that sum to 1,000, a hard case for greedy bin packing."""
    rng = Random(11)
    first_sizes = [rng.randint(380, 490) for _ in range(n_bins)]
    second_sizes = [rng.randint(250, (1000 - first) // 2) for first in first_sizes]
    return [
        size
        for pair in zip(first_sizes, second_sizes)
        for size in (*pair, 1000 - sum(pair))
    ]


def count_valid_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_packed_sequences_query_uses_minimum_sequence_count(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = table_to_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    expected = [(*chunk[:4], crc32(chunk[4])) for chunk in reference_chunks(rows, 4096)]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert count_valid_sequences(packed_rows, 4096) == -(
        -sum(row.length for row in packed_rows) // 4096
    )


@pytest.mark.parametrize("name", [inputs.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(frame, name):
    rng = Random(3)
    fragments = [
        *"aBzÉßÿİΣ漢1'.,!_ \t\n\x1c\x85\xa0\u0301\u030c\u2003",
        "'s",
        "J",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, " ".join(f"{chr(code)}a{chr(code)}." for code in range(0x250))]
    encoder = TextEncoder(read_tokenizer_definition(name))
    assert encoder.encodes_by_word == (name == inputs.WORD_TOKENIZER)
    encoded = (
        frame("text string", zip(texts)).select(encoder.ids(col("text"))).collect()
    )
    assert [
        np.frombuffer(ids, "<u4").tolist() for (ids,) in encoded
    ] == reference_token_ids(texts, name)


def test_edge_case_documents_round_trip_through_packing(frame):
    rows = made_up.make_edge_case_documents()
    packer = SequencePacker(capacity=128, evolution=ONE_EPOCH)
    rows += [(n, "a " * n) for n in (126, 127, 128, 255)]
    docs = made_up.with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows))
    docs = docs.selectExpr(
        "*", "'mine' AS item", "'mine' AS length", "'mine' AS sequence_id"
    )
    chunks_df = packer.cut(
        docs, inputs.load_word_tokenizer().ids(col("text")), end_id=1
    )
    packed_df = packer.pack(chunks_df.drop("text"))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = []
    for row in (packed_rows := packed_df.collect()):
        _, ids, starts = sequences[row.sequence_id]
        assert row.offset in starts and row.item == row.row == row["a.b c"] == "mine"
        chunk_bytes = ids[4 * row.offset : 4 * (row.offset + row.length)]
        actual.append((row.doc_id, row.piece, row.start, row.length, chunk_bytes))
    assert to_sorted_tuples(actual) == to_sorted_tuples(reference_chunks(rows, 128))
    assert count_valid_sequences(packed_rows, 128) == len(sequences)
    assert packer.pack(chunks_df.limit(0)).collect() == []


def test_invalid_lengths_get_null_offsets(frame):
    chunks_df = frame("length int", zip([None, 0, 10, 11]))
    packed_df = SequencePacker(10, evolution=ONE_EPOCH).pack(chunks_df)
    expected = [(None, None), (0, None), (10, 0), (11, None)]
    assert_rows(packed_df.drop("sequence_id"), "length offset", expected)


def test_island_model_outperforms_best_fit_decreasing(frame):
    sizes = make_triplet_sizes(40)
    packer = SequencePacker(1000, evolution=EvolutionConfig(n_children=150))
    packed_rows = packer.pack(frame("length int", zip(sizes))).collect()
    assert sorted(row.length for row in packed_rows) == sorted(sizes)
    assert (
        count_valid_sequences(packed_rows, 1000)
        <= 42
        < best_fit_decreasing(sizes, 1000) - 2
    )


def test_sequence_count_is_near_optimal_with_many_shards(frame):
    sizes = Random(5).choices(range(1, 120), k=1000) + [60] * 500
    packer = SequencePacker(500, shard_size=100, evolution=ONE_EPOCH)
    packed_rows = packer.pack(frame("length int", zip(sizes))).collect()
    assert len(packed_rows) == len(sizes)
    assert count_valid_sequences(packed_rows, 500) <= sum(sizes) / 500 + 2


def test_crossover_injects_full_bin_and_preserves_all_items():
    sizes = np.array([6, 4, 3, 3, 2])
    receiver = np.array([0, 1, 0, 1, 2], np.int32)
    donor = np.array([0, 0, 1, 2, 2], np.int32)
    for seed in range(10):
        child = Island(sizes, 10, [seed]).cross(receiver, donor)
        assert child[0] == child[1] and sorted(np.bincount(child, sizes)) == [8, 10]


def test_elites_migrate_to_next_island_in_shard(frame):
    islands = [(7, n, [b"best %d" % n, b"other %d" % n], [0]) for n in range(3)]
    migrated_df = EvolutionConfig().migrate(frame(ISLANDS_SCHEMA, islands))
    expected = [
        (7, n, sorted([*islands[n][2], islands[n - 1][2][0]])) for n in range(3)
    ]
    assert_rows(migrated_df, "shard island packings", expected)
