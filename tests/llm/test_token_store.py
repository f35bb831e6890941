import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ridemill.llm import queries, rans
from ridemill.llm.byte_bpe import load_tokenizer
from ridemill.llm.token_store import read_token_store, write_token_store
from ridemill.sources.tables import read_table
from tests.builders import list_parquet_files
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


@pytest.fixture(scope="module")
def packed_ids():
    reference_tokenizer = Tokenizer.from_str(load_tokenizer())
    return lambda text: np.array(
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
        "<u4",
    ).tobytes()


def generate_skewed_ids(count: int) -> np.ndarray:
    return np.random.default_rng(count).zipf(1.2, count) % 70_000


@pytest.mark.parametrize(
    "count",
    [
        0,
        1,
        63,
        64,
        65,
        rans.CHECKPOINT_INTERVAL,
        rans.CHECKPOINT_INTERVAL + 1,
        rans.BLOCK_SIZE,
        3 * rans.BLOCK_SIZE + 77,
    ],
)
def test_blocks_decode_together_and_independently(count):
    ids = generate_skewed_ids(count)
    coder = rans.Coder(rans.scale_frequencies(np.bincount(ids, minlength=1)))
    blocks = coder.encode(ids)
    assert np.array_equal(coder.decode(blocks), ids)
    for index, block in enumerate(blocks):
        assert np.array_equal(
            coder.decode([block]), ids[index * rans.BLOCK_SIZE :][: rans.BLOCK_SIZE]
        )


def test_encoded_size_is_near_entropy_and_constant_input_has_empty_payload():
    ids = generate_skewed_ids(4 * rans.BLOCK_SIZE) % 2_000
    counts = np.bincount(ids)
    blocks = rans.Coder(rans.scale_frequencies(counts)).encode(ids)
    assert (
        8 * sum(len(b.words) + len(b.checkpoints) for b in blocks)
        < 1.02 * -np.log2(counts[ids] / len(ids)).sum()
    )
    coder = rans.Coder(rans.scale_frequencies(np.array([0, 5])))
    (block,) = coder.encode(np.ones(5_000, int))
    assert block.words == b"" and coder.decode([block]).tolist() == [1] * 5_000


def test_detects_corrupt_block_and_mismatched_frequency_table():
    ids = generate_skewed_ids(5_000)
    counts = np.bincount(ids)
    coder = rans.Coder(rans.scale_frequencies(counts))
    (block,) = coder.encode(ids)
    # Deliberately corrupt the stream by flipping one bit.
    corrupt_block = block._replace(words=bytes([block.words[0] ^ 1]) + block.words[1:])
    with pytest.raises(rans.CorruptBlockError, match="bytes"):
        coder.decode([corrupt_block])
    with pytest.raises(rans.CorruptBlockError, match="table"):
        rans.Coder(rans.scale_frequencies(counts + 1)).decode([block])
    with pytest.raises(ValueError, match="missing"):
        coder.encode(np.flatnonzero(counts == 0)[:1])


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_are_stored_contiguously_in_id_order(
    spark, tmp_path, packed_ids
):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id, 30)) for doc_id in range(200, 20, -1)
    ]
    write_token_store(
        documents(spark, rows, start=1, shard=2, id=3), str(tmp_path), load_tokenizer()
    )
    stored = read_token_store(spark, str(tmp_path)).orderBy("start").collect()

    expected = sort_rows((doc_id, packed_ids(text)) for doc_id, text in rows)
    assert sort_rows((row.doc_id, row.token_ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: doc_id or 0
    )
    assert [row.start for row in stored] == np.cumsum(
        [0] + [row.n_tokens for row in stored]
    )[:-1].tolist()
    files = sorted(list_parquet_files(tmp_path / "frames"))
    start_offsets = [
        start
        for file in files
        for start in pq.ParquetFile(file).read()["start"].to_pylist()
    ]
    assert len(files) > 1 and start_offsets == sorted(start_offsets)
    range_df = read_token_store(
        spark, str(tmp_path), first=stored[50].start + 1, stop=stored[52].start
    )
    assert range_df.orderBy("start").collect() == stored[50:52]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), str(tmp_path), load_tokenizer())


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, tmp_path, rows):
    write_token_store(documents(spark, rows), str(tmp_path), load_tokenizer())
    assert read_token_store(spark, str(tmp_path)).collect() == [
        (1, 0, 1, bytes(4))
    ] * len(rows)


def test_query_checksums_match_reference_tokenizer(spark, sample_dir, packed_ids):
    expected, start = [], 0
    for doc in read_table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = packed_ids(doc.text)
        expected.append((doc.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(queries.stored_token_ids(spark, sample_dir).collect()) == expected
