import hashlib
from pathlib import Path

import numpy as np
import pytest

from fitloom.llm import queries
from fitloom.llm.tokens.feistel import permute
from fitloom.llm.tokens.shards import read_layout, read_sequences, write_training_shards
from tests.llm.corpora import (
    by_id,
    documents,
    make_document_rows,
    edge_case_rows,
    generate_text,
)
from tests.llm.vocabularies import RANKS_PATH, rank_encoding

END = 50256
SMALL_SHARD_SETTINGS = {"sequence_length": 64, "sequences_per_shard": 500}


def reconstruct_documents(shard_dir: str, index: list) -> list[str]:
    """Recover document texts by reversing the shuffle and sequence packing, then decoding."""
    sequences = list(read_sequences(shard_dir))
    assert sorted(row.slot for row in index) == list(range(len(sequences)))
    sorted_index = sorted(index, key=lambda row: row.sequence_no)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted_index]
    )
    *doc_tokens, remainder = np.split(stream, np.flatnonzero(stream == END) + 1)
    assert len(remainder) == 0
    return [rank_encoding().decode(ids[:-1].tolist()) for ids in doc_tokens]


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 5, 17, 64, 1000, 4097])
def test_permutation_is_bijective(n):
    assert sorted(permute(np.arange(n), n, "key").tolist()) == list(range(n))


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    indices = np.arange(20_000)
    slots = permute(indices, 20_000, "a")
    other_key_slots = permute(indices, 20_000, "b")
    assert (permute(indices[777:800], 20_000, "a") == slots[777:800]).all()
    for baseline in (indices, other_key_slots, np.roll(slots, 1)):
        assert abs(np.corrcoef(slots, baseline)[0, 1]) < 0.03


def test_edge_cases_round_trip_and_reads_resume_from_any_slot(spark, tmp_path):
    rows = edge_case_rows()
    shard_dir = tmp_path / "with space"
    index = write_training_shards(
        documents(spark, rows), RANKS_PATH, str(shard_dir), **SMALL_SHARD_SETTINGS
    ).collect()
    assert sorted(reconstruct_documents(str(shard_dir), index)) == sorted(
        row[1] or "" for row in rows
    )

    shards = read_shard_bytes(shard_dir)
    sequences = np.array(list(read_sequences(str(shard_dir))))
    assert {len(shard) for shard in shards[:-1]} == {500 * 64 * 2}
    for row in index:
        token_bytes = shards[row.shard][
            row.byte_offset : row.byte_offset + 2 * row.n_tokens
        ]
        assert hashlib.sha256(token_bytes).hexdigest() == row.tokens_sha256
        assert (sequences[row.slot][row.n_tokens :] == END).all()
    for slot in (1, 499, 500, 777, len(index), len(index) + 9):
        resumed = [
            sequence.tolist() for sequence in read_sequences(str(shard_dir), slot)
        ]
        assert resumed == sequences[slot:].tolist()


def test_shards_depend_on_key_but_not_on_partitioning(spark, tmp_path):
    rows = make_document_rows(generate_text(seed, 30 + seed) for seed in range(60))
    for name, partitions, key in [("a", 1, "one"), ("b", 7, "one"), ("c", 1, "two")]:
        docs_df = documents(spark, rows, partitions)
        write_training_shards(
            docs_df, RANKS_PATH, str(tmp_path / name), key, **SMALL_SHARD_SETTINGS
        )
    assert (
        read_shard_bytes(tmp_path / "a")
        == read_shard_bytes(tmp_path / "b")
        != read_shard_bytes(tmp_path / "c")
    )


def test_empty_table_and_existing_output_directory(spark, tmp_path):
    shard_dir = str(tmp_path / "empty")
    assert write_training_shards(documents(spark, []), RANKS_PATH, shard_dir).isEmpty()
    assert (read_layout(shard_dir).n_shards, list(read_sequences(shard_dir))) == (0, [])
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, []), RANKS_PATH, shard_dir)


def test_query_on_sample_data(spark, sample_dir, sample_rows, tmp_path):
    shard_dir = str(tmp_path / "sample")
    index = queries.training_shards(spark, sample_dir, output=shard_dir).collect()
    assert reconstruct_documents(shard_dir, index) == [
        row[1] or "" for row in sorted(sample_rows, key=by_id)
    ]
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row[0] for row in sample_rows
    }
