"""Tests for the corpus pipeline and predefined queries on edge-case and empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from nearshelf.llm import queries
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS, prose
from tests.support.faults import stopping_at
from tests.support.frames import assert_same_rows, get_file_mtimes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string",
}


def write_corpus(corpus_dir, **tables):
    """Write all corpus tables. Omitted columns are null and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.bpe_round_trip,
        queries.language_model_scores,
        queries.document_languages,
        queries.document_quality,
        queries.simhash_near_duplicates,
        queries.packed_pieces,
        queries.token_file_contents,
        queries.url_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("odd", [True, False])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.document_quality, queries.DOCUMENT_COUNTS_SQL, id="quality"
        ),
        pytest.param(queries.url_verdicts, queries.MATCHING_URL_RULES_SQL, id="urls"),
    ],
)
def test_query_matches_reference_sql(spark, shop_dir, tmp_path, query, sql, odd):
    urls = [
        None,
        "",
        "://",
        "HTTP://A.NET/x",
        "x://example.net/en/?a",
        "x://b.org/fr/#",
        "net/",
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=enumerate(EDGE_CASE_TEXTS), pages=enumerate(urls * 2)
    )
    corpus_dir = corpus_dir if odd else shop_dir
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(query(spark, corpus_dir).select(*expected.column_names), expected)


def test_each_stage_filters_expected_documents(spark, tmp_path):
    clean = [(n, prose(n), "aa", "web", 1) for n in range(1, 9)]
    clean += [(9, LONG_TEXT, None, None, None), (None, prose(10), "aa", "web", 1)]
    no_letters = [
        (20, None, "aa"),
        (21, "", "aa"),
        (22, " ".join(map(str, range(99))), "aa"),
    ]
    low_quality = [(30, prose(30, 20), "aa"), (31, prose(31).replace(" ", " | "), "aa")]
    duplicates = [(40, prose(1), "aa"), (41, LONG_TEXT + " More.", "aa"), clean[2]]
    corpus_dir = write_corpus(
        tmp_path, documents=clean + no_letters + low_quality + duplicates
    )
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    conflicting_cols = (
        "score",
        "kept",
        "document",
        "row",
        "id",
        "fingerprint",
        "tokens",
    )
    docs = docs.withColumns({name: F.lit(name) for name in conflicting_cols})
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filters, [clean + low_quality + duplicates, clean + duplicates, clean]
    ):
        filtered_df = stage(spark, docs, corpus_dir)
        assert filtered_df.dtypes == docs.dtypes
        docs = spark.createDataFrame(filtered_df.toArrow())
        assert_same_rows(
            docs.select("doc_id", *conflicting_cols),
            [(row[0], *conflicting_cols) for row in expected],
        )
    pieces = pack(spark, docs, corpus_dir).collect()
    assert {piece.doc_id for piece in pieces} == {row[0] for row in clean}
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), pieces)


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, tmp_path
):
    corpus_dir = write_corpus(
        tmp_path, documents=enumerate([prose(1), "Привет", None, "", "12 + 3"])
    )
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs, corpus_dir)
    assert_same_rows(filtered_df, docs.where("doc_id < 2"))


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, capsys):
    rows = [(n, prose(n % 6), "aa") for n in range(9)] + [
        (20, None, "aa"),
        (21, "Short.", "aa"),
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    output_dir = str(tmp_path / "output")
    argv = [f"--input={corpus_dir}", f"--output={output_dir}"]
    with stopping_at(corpus_pipeline, "drop_near_duplicates"):
        corpus_pipeline.main(argv)
    checkpoint_mtimes = get_file_mtimes(output_dir)
    corpus_pipeline.main(argv)
    assert (
        checkpoint_mtimes
        and checkpoint_mtimes.items() < get_file_mtimes(output_dir).items()
    )
    counts = [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()]
    assert counts[:5] == [11, 10, 9, 6, 6]
    tables = corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output_dir)
    packed_token_count = tables["packing"].agg(F.sum("length")).first()
    assert tables["sequences"].agg(F.sum("n_tokens")).first() == packed_token_count
    (other_dir := tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="another run"):
        corpus_pipeline.run_with_checkpoints(spark, write_corpus(other_dir), output_dir)
