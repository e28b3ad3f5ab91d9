import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import rows
from wardlight.llm import queries
from wardlight.llm.packing import (
    PackingTreeConfig,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from wardlight.llm.tokenizer import DEFAULT_TOKENIZER, Encoder

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_chunks(corpus):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for row in corpus:
        ids = np.array(
            [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0], "<u4"
        )
        end_offsets = list(range(len(ids), 0, -2048))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield row[0], piece_index, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


def get_sequence_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@pytest.mark.parametrize("special_tokens_as_text", [False, True])
def test_cached_chunk_encoding_matches_full_text_encoding(name, special_tokens_as_text):
    # Build synthetic text from fragments that exercise the tokenizer's splitting rules.
    fragments = [
        *" " * 6,
        *"\n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000\0é€😀'.1",
        "'s",
        "the",
        "ab",
        "<|endoftext|>",
    ]
    rng = random.Random(4)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = special_tokens_as_text
    encoder = Encoder(
        read_tokenizer_definition(name), special_tokens_as_text, memory=200
    )
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], 7)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_best_fit_assigns_item_to_fullest_bin_with_space():
    bins, offsets = best_fit([7, 6, 6, 3, 2, 2, 4, 10], capacity=10)
    assert list(zip(bins, offsets)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (0, 7),
        (2, 6),
        (2, 8),
        (1, 6),
        (3, 0),
    ]


def test_packing_tree_merges_underfilled_bins_across_groups(spark, as_if_large):
    pieces_df = spark.range(240).selectExpr("id as item", "1 + id % 3 as length")
    sequence_lengths = get_sequence_lengths(
        pack_pieces(
            pieces_df, capacity=500, tree=PackingTreeConfig(group_items=16, fan_in=4)
        )
    )
    assert sequence_lengths == [480]


def test_pieces_too_large_to_combine_get_separate_sequences(spark):
    pieces_df = spark.range(100).selectExpr("6L as length")
    assert (
        get_sequence_lengths(
            pack_pieces(
                pieces_df, capacity=10, tree=PackingTreeConfig(group_items=16, fan_in=4)
            )
        )
        == [6] * 100
    )


def test_handles_edge_case_rows_and_lengths_near_capacity(spark, tmp_path):
    corpus = [
        *((count, " a" * count) for count in (2046, 2047, 2048, 4095)),
        (1, generate_text(200_000, 1)),
        *EDGE_CASE_ROWS,
    ]
    packed_df = queries.packed_pieces(spark, write_corpus(tmp_path, corpus))
    assert rows(packed_df, *PIECE_COLUMNS) == sort_rows(reference_chunks(corpus))
    assert max(get_sequence_lengths(packed_df)) == 2048


def test_texts_round_trip_through_packed_sequences(spark):
    corpus = [(doc_id, generate_text(doc_id * 3, doc_id)) for doc_id in range(20)]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, corpus), capacity=64), capacity=64
    )
    pieces = sorted(
        (
            piece.doc_id,
            piece.piece,
            np.frombuffer(row.token_ids, "<u4")[piece.offset :][
                : piece.length
            ].tolist(),
        )
        for row in assemble_sequences(packed_df).collect()
        for piece in row.pieces
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in corpus:
        assert (
            tokenizer.decode(
                [
                    token
                    for piece_doc_id, _, ids in pieces
                    if piece_doc_id == doc_id
                    for token in ids
                ][:-1]
            )
            == text
        )


def test_sample_corpus_packing_is_near_optimal(spark, medium_folder):
    packed_df = queries.packed_pieces(spark, medium_folder)
    assert rows(packed_df, *PIECE_COLUMNS) == list(
        reference_chunks(read_rows(medium_folder))
    )
    sequence_lengths = get_sequence_lengths(packed_df)
    assert max(sequence_lengths) == 2048
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 2048)
