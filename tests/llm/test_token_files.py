"""Round-trip tests for token files. All corruption and failures are simulated."""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext

from farelake.errors import LakeError
from farelake.llm import bpe, token_files, token_shards
from farelake.llm.token_files import read_token_files, write_token_files
from farelake.llm.vocabulary import BYTE_BPE, resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)

SCHEMA = "doc_id long, token_ids array<int>"


def serialize_shard(ids: np.ndarray, plane_bits: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = token_shards.ShardWriter(stream, 4096, plane_bits)
    writer.add(pa.array([1]), ids, np.array([0, len(ids)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_to_planes_splits_ids_by_byte_or_bit_position():
    ids = np.array([0x0201, 0x0403, 0x01000000], bpe.TOKEN_ID_DTYPE)
    assert token_shards.to_planes(ids, 8).tolist() == [
        [1, 3, 0],
        [2, 4, 0],
        [0, 0, 0],
        [0, 0, 1],
    ]
    bits = np.unpackbits(token_shards.to_planes(ids, 1), axis=1, count=3)
    assert bits.tolist() == [
        [token_id >> bit & 1 for token_id in ids] for bit in range(32)
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_shard_compresses_unused_bits_and_reads_only_requested_chunks(plane_bits):
    ids = (
        np.random.default_rng(1).integers(0, 50_000, 20_001).astype(bpe.TOKEN_ID_DTYPE)
    )
    shard_bytes = bytearray(serialize_shard(ids, plane_bits))
    assert len(shard_bytes) < 2.25 * len(ids)

    shard_bytes[100] ^= 0xFF
    reader = token_shards.ShardReader(pa.BufferReader(bytes(shard_bytes)))
    assert reader.read(5000, 20_001).tolist() == ids[5000:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 10)
    with pytest.raises(ValueError, match="complete"):
        token_shards.ShardReader(pa.BufferReader(bytes(shard_bytes[:-1])))


def test_documents_are_written_in_id_order_across_shards(
    spark, tmp_path, scattered, library_encoding
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(20_000, 0),
        *[generate_prose(60, seed) for seed in range(150)],
    ]
    texts_by_id = {(i * 7919) % 1000 - 500: text for i, text in enumerate(texts)}
    output_dir = tmp_path / "odd [name] 100%+"
    encode = partial(
        bpe.encode, tokenizer_path=resolve_tokenizer_path(BYTE_BPE), end_id=2
    )

    write_token_files(
        documents(spark, texts_by_id),
        str(output_dir),
        encode,
        block_ids=500,
        shard_ids=900,
    )

    expected = [
        [*library_encoding(BYTE_BPE, texts_by_id[doc_id]).ids, 2]
        for doc_id in sorted(texts_by_id)
    ]
    lengths = list(map(len, expected))
    actual = collect_sorted_by_id(read_token_files(spark, str(output_dir)))
    assert actual == list(
        zip(sorted(texts_by_id), accumulate([0, *lengths]), lengths, expected)
    )
    assert len(list(output_dir.glob("shards/*"))) > 8
    rows_in_range = collect_sorted_by_id(
        read_token_files(spark, str(output_dir), doc_range=(-20, 130))
    )
    assert rows_in_range == [row for row in actual if -20 <= row.doc_id <= 130]


def test_writes_nulls_duplicate_rows_and_boundary_token_ids(spark, tmp_path):
    boundary_ids = [0, 2**31 - 1, -1]
    input_rows = [(None, [9]), (5, boundary_ids), (5, boundary_ids), (1, None), (2, [])]
    write_token_files(
        spark.createDataFrame(input_rows, SCHEMA), str(tmp_path), plane_bits=1
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row[1:3]
    )
    expected = [(5, 0, 3, boundary_ids), (5, 3, 3, boundary_ids), (None, 6, 1, [9])]
    assert actual == [(1, 0, 0, []), (2, 0, 0, []), *expected]


def test_empty_dataset_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMA)
    write_token_files(empty_df, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(LakeError, match="already"):
        write_token_files(empty_df, str(tmp_path))


def test_shards_from_failed_task_attempts_are_ignored(spark, tmp_path, monkeypatch):
    original_write = token_files._write_shards

    def write_then_fail_once(*args):
        yield from original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(token_files, "_write_shards", write_then_fail_once)
    write_token_files(spark.createDataFrame([(1, [4, 5])], SCHEMA), str(tmp_path))
    assert len(list(tmp_path.glob("shards/*"))) == 2
    assert read_token_files(spark, str(tmp_path)).collect() == [(1, 0, 2, [4, 5])]
