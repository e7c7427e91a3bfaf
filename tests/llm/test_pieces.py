"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from repeatscan.llm.pieces import (
    PieceAutomaton,
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
    read_piece_model,
)
from repeatscan.llm.queries import PIECE_MODEL, piece_encodings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_random_sequences,
    read_rows,
    tokenizer_path,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_sample_encodings_match_library_and_round_trip(spark, sample_dir, library):
    docs = read_rows(sample_dir, "documents")
    encodings = library.encode([doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], ids, len(ids), doc["text"], True)
        for doc, ids in zip(docs, encodings)
    ]
    assert sorted(collect_tuples(piece_encodings(spark, sample_dir))) == expected


def test_edge_case_texts_round_trip(spark, path, library):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    round_trip_df = decode_pieces(
        encode_pieces(documents(spark, EDGE_CASE_TEXTS), path), path
    )
    assert collect_in_id_order(round_trip_df, "piece_ids") == library.encode(texts)
    assert collect_in_id_order(round_trip_df, "decoded") == texts
    single_pass_df = encode_and_decode(documents(spark, EDGE_CASE_TEXTS), path)
    assert sorted(collect_tuples(single_pass_df)) == sorted(
        collect_tuples(round_trip_df)
    )


def test_merge_ties_and_random_piece_sequences_match_library(path, library):
    model = read_piece_model(path)
    texts = generate_random_sequences([*" \n=-.aeé▁𓀀", "    ", "<s>", "the"], 5000, 40)
    texts += generate_random_sequences([*model.scores], 20_000, 4)
    assert PieceEncoder(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("memory", [0, 3000, 1 << 20])
def test_caching_across_batches_does_not_affect_piece_ids(
    path, library, monkeypatch, memory
):
    monkeypatch.setattr("repeatscan.llm.pieces._SOLVED_BYTES", memory)
    encoder = PieceEncoder(read_piece_model(path))
    for seed in (0, 1, 1, 2, 0, 3, 4):
        texts = generate_random_sequences([*"  aé𓀀", "the", "ing"], 40, 12, seed)
        assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_user_defined_pieces_are_not_split(path, tmp_path):
    proto = ModelProto.FromString(read_piece_model(path).content)
    user_pieces = ["<sep>", "<sep>>", "p><", "qzing", "▁[é]", "\n\n"]
    for piece in user_pieces:
        proto.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    model_file = tmp_path / "marked.model"
    model_file.write_bytes(proto.SerializeToString())

    texts = generate_random_sequences(
        [*user_pieces, *" <>\nqa", "[é]", "sep", "zing"], 3000, 12
    )
    model = read_piece_model(str(model_file))
    library = SentencePieceProcessor(model_file=str(model_file))
    encoded = PieceEncoder(model).encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert PieceDecoder(model).decode(encoded).to_pylist() == library.decode(
        encoded.to_pylist()
    )


def test_unigram_model_selects_most_likely_segmentation(tmp_path):
    rng, proto = random.Random(0), ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    # Some pieces cross word boundaries, and "c" on its own is out of vocabulary.
    for piece in sorted(
        {*"ab▁", *generate_random_sequences("abc▁", 60, 4)} - {"", "c"}
    ):
        proto.pieces.add(piece=piece, score=-rng.randint(1000, 9000) / 1024)
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(proto.SerializeToString())

    texts = generate_random_sequences("aabbc d", 2000, 16)
    model = read_piece_model(str(model_file))
    library = SentencePieceProcessor(model_file=str(model_file))
    encoded = PieceEncoder(model).encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert PieceDecoder(model).decode(encoded).to_pylist() == library.decode(
        encoded.to_pylist()
    )


def test_decoding_replaces_invalid_bytes_and_out_of_vocabulary_ids(
    spark, path, library
):
    valid_id_lists = [[1, 264, 2], [0, 264], [229, 153, 264], [35, 264], [1], []]
    id_lists = [*valid_id_lists, None, [264, None, -4, 32_000]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "id long, piece_ids array<long>"
    )
    expected = [
        *map(library.decode, valid_id_lists),
        "",
        library.decode([264, 0, 0, 0]),
    ]
    assert collect_in_id_order(decode_pieces(encoded_df, path), "decoded") == expected


def test_output_links_list_all_pieces_ending_at_each_position():
    pieces = {"he", "she", "his", "hers", "e"}
    automaton = PieceAutomaton(pieces)
    text = "ushershishe"
    state = 0
    for end, character in enumerate(text, 1):
        match = state = automaton.step(state, character)
        matched_pieces = set()
        while match:
            matched_pieces.add(automaton.piece[match])
            match = automaton.output[match]
        assert matched_pieces - {""} == {
            piece for piece in pieces if text[:end].endswith(piece)
        }
