"""Test encoding and decoding against the sentencepiece library. All texts, including malformed ones, are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from delaylake.llm.corpus import PIECE_MODEL_FILE, tokenizer_file
from delaylake.llm.queries import sentence_piece_digests
from delaylake.llm.sentence_pieces import PieceModel, decode, encode
from tests.llm.support import create_documents_df, with_clashing_columns
from tests.support import collect_sorted_rows

FRAGMENTS = [
    " ",
    "▁",
    "a",
    "aa",
    "th",
    "e",
    "ing",
    "=",
    "-",
    "\r",
    "\n",
    "é",
    "語",
    "😀",
    "\0",
    "<s>",
    "<0x41>",
]
texts = st.text() | st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.integers(1, 35))
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_file(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL_FILE))


@settings(deadline=None, max_examples=200)
@given(batch=st.lists(texts, min_size=1, max_size=5))
def test_encode_matches_sentencepiece_on_arbitrary_text(model, library, batch):
    assert model.encode(pa.array(batch)).to_pylist() == library.encode(
        batch, num_threads=1
    )


def test_encode_matches_sentencepiece_on_repeated_pieces(model, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    batch = [piece * rng.randint(2, 7) + rng.choice(pieces) + piece for piece in pieces]
    batch += [
        "".join(rng.choices(alphabet, k=3_000)) for alphabet in ("ab", "eth", " ", "=-")
    ]
    assert model.encode(pa.array(batch)).to_pylist() == library.encode(batch)


@settings(deadline=None, max_examples=300)
@given(
    batch=st.lists(
        st.lists(st.integers(0, 275) | st.sampled_from([0, 1, 198, 172, 28_705])),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(model, library, batch):
    assert model.decode(pa.array(batch, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in batch
    ]


def test_edge_case_texts_round_trip_exactly(shuffling, model, library):
    edge_cases = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a" * 50_000,
        " " * 50_000,
        "long text " * 300_000,
    ]
    decoded_df = decode(
        encode(
            with_clashing_columns(create_documents_df(shuffling, edge_cases)), model
        ),
        model,
    )
    assert collect_sorted_rows(
        decoded_df, "doc_id", "token_ids", "decoded_text", "row"
    ) == [
        (doc_id, library.encode(text or ""), text or "", "extra")
        for doc_id, text in enumerate(edge_cases)
    ]


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, model, library):
    (token_id,) = library.encode("a")
    df = spark.createDataFrame(
        [(1, None), (2, [None, token_id]), (3, [token_id, -5, 10**6])],
        "n int, token_ids array<int>",
    )
    assert collect_sorted_rows(decode(df, model), "n", "decoded_text") == [
        (1, ""),
        (2, "a"),
        (3, library.decode([token_id, 0, 0])),
    ]


def test_sample_digests_match_sentencepiece(spark, sample, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"] or "")
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )
        return row["doc_id"], len(ids), *digests

    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    assert collect_sorted_rows(sentence_piece_digests(spark, sample)) == sorted(
        map(build_expected_row, rows)
    )
