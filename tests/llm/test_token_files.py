"""Round-trip tests for Simple-8b encoding and the token files that use it."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearshelf.llm import queries, simple8b
from nearshelf.llm.token_files import (
    Segment,
    read_segments,
    read_token_files,
    write_segment,
    write_token_files,
)
from nearshelf.llm.tokens import get_tokenizer_path
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
)
from tests.support.frames import make_df, read_table_rows

VALUES = st.one_of(
    st.integers(0, 62).flatmap(lambda bits: st.integers(2**bits - 1, 2**bits)),
    st.integers(-(2**63), 2**63 - 1),
    st.integers(0, 3),
)
RUNS = st.lists(st.tuples(VALUES, st.sampled_from([1, 1, 2, 9, 130, 500])), max_size=15)


def reference_greedy_pack(values):
    """Greedily encode one block, yielding one Simple-8b word at a time."""
    values = [
        value if 0 <= value < simple8b.ESCAPE else simple8b.ESCAPE for value in values
    ]
    layouts = list(zip(simple8b.COUNTS.tolist(), simple8b.BITS.tolist()))
    while values:
        for selector, (count, bits) in enumerate(layouts):
            if count <= len(values) and max(values[:count]) < 2**bits:
                break
        yield selector << 60 | sum(values[slot] << slot * bits for slot in range(count))
        values = values[count:]


def expected_token_ids(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, 2], "<u4") for ids in encoded]


def write(docs, output_dir):
    return write_token_files(
        docs, str(output_dir), get_tokenizer_path(queries.BYTE_TOKENIZER), end_id=2
    )


@settings(deadline=None, database=None)
@given(runs=RUNS, start=st.integers(0, 3000), size=st.integers(0, 1500))
def test_simple8b_matches_greedy_reference_and_decodes_any_range(runs, start, size):
    values = [value for value, run_length in runs for _ in range(run_length)]
    encoded = simple8b.encode(np.array(values, np.int64))
    block_size = simple8b.BLOCK_VALUES
    blocks = [
        values[offset : offset + block_size]
        for offset in range(0, len(values), block_size)
    ]
    assert encoded.words.tolist() == [
        word for block in blocks for word in reference_greedy_pack(block)
    ]
    assert simple8b.decode(encoded).tolist() == values
    assert (
        simple8b.decode(encoded, start, start + size).tolist()
        == values[start : start + size]
    )


def test_rejects_truncated_file_or_invalid_magic_bytes():
    write_segment(
        sink := io.BytesIO(), Segment(pa.array([4]), np.arange(9), np.array([0, 9]))
    )
    # Both files are corrupted on purpose.
    for content in (sink.getvalue()[:-8], b"NOTOKENS" + sink.getvalue()[8:]):
        with pytest.raises(ValueError):
            list(read_segments(io.BytesIO(content)))


def test_edge_case_rows_round_trip_in_order_across_files(spark, set_conf, tmp_path):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(-(2**63), "first"), *enumerate(EDGE_CASE_TEXTS), (90, LONG_TEXT)]
    rows += [(91, "twice"), (91, "twice"), (2**63 - 1, "last"), (None, "no id")]
    docs = make_df(spark, rows[::-1], DOCUMENTS_SCHEMA).withColumns(
        {"id": F.lit("x"), "start": F.lit(1)}
    )
    output_dir = tmp_path / "with space"
    assert write(docs, output_dir).count() > 1
    expected_ids = expected_token_ids(text for _, text in rows)
    starts = accumulate(map(len, expected_ids), initial=0)
    assert collect_sorted(read_token_files(spark, str(output_dir)), "start") == [
        (doc_id, start, len(token_ids), token_ids.tobytes())
        for (doc_id, _), start, token_ids in zip(rows, starts, expected_ids)
    ]


def test_reads_only_manifest_files_and_rejects_incomplete_files(spark, tmp_path):
    write(documents(spark, ["an earlier run", "of two"]), tmp_path)
    (entry,) = write(documents(spark, ["new"]), tmp_path).collect()
    assert read_token_files(spark, str(tmp_path)).count() == 1
    (tmp_path / entry.file).write_bytes(b"")
    with pytest.raises(PythonException, match="does not hold"):
        read_token_files(spark, str(tmp_path)).collect()


def test_query_reads_back_every_document(spark, shop_dir):
    rows = sorted(read_table_rows(shop_dir, "documents", "doc_id", "text"))
    expected_ids = expected_token_ids(text for _, text in rows)
    starts = accumulate(map(len, expected_ids), initial=0)
    assert collect_sorted(queries.token_file_contents(spark, shop_dir)) == [
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, _), start, token_ids in zip(rows, starts, expected_ids)
    ]
