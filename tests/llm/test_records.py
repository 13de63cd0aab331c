import io
import zlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from pricelake.llm import queries, records, records
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows, prose

ROWS = make_edge_case_rows() + [(500 - n, prose(n, 200)) for n in range(80)]


@pytest.fixture(scope="module")
def folder(spark, word_tokenizer, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("token files") / "new")
    records.write_records(
        make_documents_df(spark, ROWS), path, word_tokenizer, 2, bytes_per_shard=40_000
    )
    return path


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_frame_matches_documented_byte_layout():
    # The CRC-32 of "123456789" is 0xCBF43926; rotated by 15 bits it is 0x724D97E8.
    checksum = ((0x724D97E8 + 0xA282EAD8) % 2**32).to_bytes(4, "little")

    framed = records.frame_record(b"123456789")

    assert (framed[:8], framed[12:]) == (b"\x09" + bytes(7), b"123456789" + checksum)


def test_edge_case_rows_round_trip_in_id_order_with_contiguous_offsets(
    spark, folder, plain_ids
):
    actual = records.read_records(spark, folder).orderBy("start").collect()

    expected = [(row[0], plain_ids(row[1]) + [2]) for row in ROWS]
    assert sort_rows(
        (row.doc_id, decode_token_ids(row)) for row in actual
    ) == sort_rows(expected)
    non_null_ids = sorted(row[0] for row in ROWS if row[0] is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(decode_token_ids(r)) for r in actual])[:-1],
    ]
    assert len(list(Path(folder).glob("shard-*.rec"))) > 2


def test_index_supports_random_access_to_records(spark, folder):
    for entry in records.read_index(spark, folder).collect():
        with open(records.get_shard_path(folder, entry.shard), "rb") as stream:
            stream.seek(entry.offset)
            doc_id, ids = records.read_record(stream)
            assert (doc_id, len(ids)) == (entry.doc_id, entry.n_tokens)
            assert stream.tell() == entry.offset + entry.size


def test_shuffled_read_is_complete_and_deterministic_per_seed(spark, folder):
    first_read, same_seed_read, other_seed_read = (
        [
            (row.doc_id, row.ids)
            for row in records.read_shuffled(spark, folder, seed).collect()
        ]
        for seed in (1, 1, 2)
    )

    expected = records.read_records(spark, folder).select("doc_id", "ids").collect()
    assert first_read == same_seed_read != other_seed_read
    assert sort_rows(first_read) == sort_rows(other_seed_read) == sort_rows(expected)


def test_detects_bit_flip_or_truncation_at_every_offset():
    framed = records.frame_record(bytes(8) + b"\x01\x02" + b"\x05\x00")
    assert records.read_record(io.BytesIO(framed))[1].tolist() == [5]

    # The corruption is synthetic.
    for i in range(len(framed)):
        for corrupted in (
            framed[:i],
            framed[:i] + bytes([framed[i] ^ 4]) + framed[i + 1 :],
        ):
            with pytest.raises(records.CorruptRecord):
                records.read_record(io.BytesIO(corrupted))


def test_reading_truncated_shard_raises(spark, word_tokenizer, tmp_path):
    records.write_records(
        make_documents_df(spark, [(1, "a"), (2, "b")]), str(tmp_path), word_tokenizer, 2
    )
    (shard,) = tmp_path.glob("shard-*.rec")
    shard.write_bytes(shard.read_bytes()[: shard.stat().st_size // 2])

    with pytest.raises(PythonException, match="CorruptRecord"):
        records.read_records(spark, str(tmp_path)).collect()


def test_write_handles_large_token_ids_and_empty_input_and_rejects_overwrite(
    spark, word_tokenizer, folder, tmp_path
):
    large_ids_path = str(tmp_path / "wide")
    empty_path = str(tmp_path / "empty")
    records.write_records(
        make_documents_df(spark, [(1, "")]), large_ids_path, word_tokenizer, 70_000
    )
    records.write_records(make_documents_df(spark, []), empty_path, word_tokenizer, 2)

    assert decode_token_ids(records.read_records(spark, large_ids_path).first()) == [
        70_000
    ]
    assert records.read_records(spark, empty_path).count() == 0
    with pytest.raises(FileExistsError):
        records.write_records(make_documents_df(spark, []), folder, word_tokenizer, 2)


def test_token_records_query_returns_every_document(spark, sample_corpus, plain_ids):
    expected, start = [], 0
    for doc in (
        queries.read_table(spark, sample_corpus, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array(plain_ids(doc.text) + [2], "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)

    assert sort_rows(
        queries.token_records(spark, sample_corpus).collect()
    ) == sort_rows(expected)


def test_hadoop_s3a_scheme_is_normalized_for_pyarrow(monkeypatch):
    monkeypatch.setattr(
        "pyarrow.fs.FileSystem", SimpleNamespace(from_uri=lambda uri: uri)
    )

    assert (
        records._resolve_filesystem("s3a://made-up-bucket/tokens")
        == "s3://made-up-bucket/tokens"
    )
