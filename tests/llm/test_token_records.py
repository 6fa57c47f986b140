"""Test that token records round-trip the exact IDs produced by the tokenizers library."""

import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tamis.llm import tokenizer
from tamis.llm.corpus import resolve_tokenizer_path
from tamis.llm.token_records import read_token_records, write_token_records
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_text
from tests.support import collect_rows

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
ROWS = [*EDGE_CASE_ROWS, *((7 * n % 100, make_text(n, n)) for n in range(100))]


def make_reference_encoder(path):
    hf_tokenizer = Tokenizer.from_file(path)
    hf_tokenizer.encode_special_tokens = True
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def expected():
    encode = make_reference_encoder(TOKENIZER_PATH)
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    ids = [[*encode(text), 2] for _, text in sorted_rows]
    return list(
        zip(
            [doc_id for doc_id, _ in sorted_rows],
            accumulate(map(len, ids), initial=0),
            ids,
        )
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("token records"))
    write_token_records(
        documents(spark, ROWS), path, TOKENIZER_PATH, end_id=2, n_files=4
    )
    return path


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return tokenizer.TextEncoder(Path(path).read_text("utf-8")), make_reference_encoder(
        path
    )


@given(
    st.lists(
        st.text(" \n\t\x1c\x85\u00a0\u2003\u3000'stla.1é😀", max_size=30), min_size=1
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(reference_encode, texts)
    )


def test_records_are_read_in_doc_id_order(spark, folder, expected):
    assert collect_rows(read_token_records(spark, folder)) == expected


def test_shuffled_read_is_complete_and_deterministic(spark, folder, expected):
    first, same_seed, other_seed = (
        collect_rows(read_token_records(spark, folder, seed)) for seed in (1, 1, 2)
    )
    assert first == same_seed and expected != first != other_seed
    assert sorted(first, key=lambda row: row[1]) == expected


def test_record_files_are_readable_without_index(folder, expected):
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32

    files = sorted(Path(folder, "records").iterdir())
    data = b"".join(file.read_bytes() for file in files)
    offset = 0
    records = []
    while offset < len(data):
        length, length_crc = struct.unpack_from("<QI", data, offset)
        payload, payload_crc = struct.unpack_from(f"<{length}sI", data, offset + 12)
        assert (length_crc, payload_crc) == (
            masked_crc32(data[offset : offset + 8]),
            masked_crc32(payload),
        )
        records.append(np.frombuffer(payload, "<u2").tolist())
        offset += 16 + length
    assert len(files) == 4 and records == [ids for *_, ids in expected]


def test_supports_large_ids_and_rejects_overwrite_and_corruption(spark, tmp_path):
    docs_df = documents(spark, [(1, "a")])
    write_token_records(docs_df, str(tmp_path), TOKENIZER_PATH, end_id=70_000)
    packed_df = read_token_records(spark, str(tmp_path), packed=True)
    assert collect_rows(packed_df) == [(1, 0, struct.pack("<2I", 64, 70_000))]
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, str(tmp_path), TOKENIZER_PATH, end_id=2)
    # Deliberately corrupt one token ID.
    (file,) = (tmp_path / "records").iterdir()
    file.write_bytes(file.read_bytes().replace(b"@\0\0\0", b"A\0\0\0"))
    with pytest.raises(PythonException, match="corrupt token record"):
        read_token_records(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_token_records(documents(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2)
    assert read_token_records(spark, str(tmp_path)).isEmpty()
