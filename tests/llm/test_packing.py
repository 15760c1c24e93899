"""Tests that best-fit packing matches a linear search and preserves each document's token IDs."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearshelf.llm import queries
from nearshelf.llm.packing import FreeSpaceTree, assemble_sequences, pack, pack_pieces
from nearshelf.llm.tokens import get_tokenizer_path
from tests.support.frames import assert_same_rows, make_df, read_table_rows


def make_tokens_df(spark, rows):
    rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    return make_df(spark, rows, "doc_id bigint, tokens binary")


def sequence_lengths(pieces):
    """Return sorted sequence lengths, asserting that pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


@settings(deadline=None, database=None)
@given(window=st.sampled_from([1, 7, 16, 33]), data=st.data())
def test_free_space_tree_matches_linear_search(window, data):
    tree, free_space = FreeSpaceTree(window), {}
    for length in data.draw(st.lists(st.integers(1, window), max_size=60)):
        best_fit = min(
            (space for space in free_space.values() if space >= length), default=window
        )
        window_id, offset = tree.place(length)
        assert free_space.get(window_id, window) == best_fit == window - offset
        free_space[window_id] = best_fit - length


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 8"):
        FreeSpaceTree(8).place(length)


def test_long_pieces_are_placed_first(spark):
    docs = make_tokens_df(
        spark, enumerate([[0] * size for size in (2, 3, 4, 5, 5, 6, 7, 8)])
    )
    assert sequence_lengths(pack(docs, 1, window=10).collect()) == [10] * 4


def test_placement_is_independent_of_batch_size_and_downstream_transforms(
    spark, set_conf
):
    docs = make_tokens_df(spark, [(n, [n] * (1 + n * 7 % 9)) for n in range(60)])
    expected = pack(docs, 2, window=10).collect()
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    packed_df = pack(docs, 2, window=10)
    assert_same_rows(
        packed_df.filter("length < 5"),
        [piece for piece in expected if piece.length < 5],
    )
    assert_same_rows(packed_df.repartition(3).orderBy("doc_id"), expected)


def test_packs_each_token_exactly_once_for_edge_case_documents(spark):
    rows = [
        (1, range(50)),
        (2, range(8)),
        (3, []),
        (4, None),
        (None, [5]),
        *[(6, [1, 2])] * 2,
    ]
    docs = make_tokens_df(spark, rows).withColumns(
        {"start": F.lit("x"), "offset": F.lit(3)}
    )
    packed_df = pack(docs, 2, window=8)
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.start)
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.tokens, "<u4").tolist()
    assert tokens_by_doc == {
        1: list(range(50)),
        2: list(range(8)),
        None: [5],
        6: [1, 2, 1, 2],
    }
    assert [piece.length for piece in pieces if piece.doc_id == 1] == [8] * 6 + [2]
    assert max(sequence_lengths(pieces)) == 8
    assert_same_rows(pack(docs.repartition(5), 2, window=8), packed_df)


def test_pack_pieces_preserves_columns_of_any_type_and_name(spark):
    pieces_df = spark.range(1, 9).selectExpr(
        "id AS length", "map('size', id) AS piece", "parse_json('1') AS `a.b`"
    )
    packed_rows = pack_pieces(pieces_df, 1, window=9).collect()
    assert sequence_lengths(packed_rows) == [9] * 4
    assert all(row.piece == {"size": row.length} for row in packed_rows)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs = make_tokens_df(spark, [(1, [1] * 5), (2, [2] * 2), (3, [3] * 4)])
    sequences = assemble_sequences(
        pack(docs, 1, window=8), window=8, pad_id=9
    ).collect()
    actual = [
        (np.frombuffer(s.tokens, "<u4").tolist(), s.piece_offsets) for s in sequences
    ]
    assert sorted(actual) == [([1, 1, 1, 1, 1, 2, 2, 9], [0, 5]), ([3, 3, 3, 3], [0])]


def test_query_packs_all_tokens_with_low_padding_overhead(spark, shop_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in read_table_rows(shop_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    pieces = queries.packed_pieces(spark, shop_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)
