"""Predefined queries over the corpus tables, each a function of ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url). Where some of a query's columns can be
expressed in SQL, the query is followed by a DuckDB reference query that the tests compare it with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.llm import bpe, packing
from nearshelf.llm.embedding_dedup import find_near_duplicate_vectors
from nearshelf.llm.language_id import fit_language_model, identify_languages
from nearshelf.llm.pitman_yor import fit_pitman_yor, score_texts
from nearshelf.llm.quality import fit_line_labeller, evaluate_quality
from nearshelf.llm.simhash import find_near_duplicate_groups
from nearshelf.llm.token_files import read_token_files, write_token_files
from nearshelf.llm.tokens import tokenize, get_tokenizer_path
from nearshelf.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from nearshelf.sources.scratch import scratch_folder

# Tokenizer files, and the end-of-document token ids for packed sequences and token files.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKED_END_ID, FILE_END_ID = 1, 2

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_holdout(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate links and groups within each label, at cosine similarity >= 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, group_col="label")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, get_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Pitman-Yor model on 6/7 of the corpus and return every document's log probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_pitman_yor(docs.filter(~_is_holdout(7)))
    return score_texts(docs, model).select(
        "doc_id",
        _is_holdout(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on 3/4 of the corpus and predict every document's language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_is_holdout(4)))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", _is_holdout(4).alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, content share and quality filter result."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labeller = fit_line_labeller(docs, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, labeller).drop("text", "content_lines")


DOCUMENT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, words[place:place + 2]) AS found
    FROM split, range(1, len(words) - 1) AS places(place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM windows, range(3) AS steps(step) WHERE found > 1 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = build_checksummed_pieces(docs).drop("tokens")
    return packing.pack_pieces(pieces, packing.shard_count(docs.count()))


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents for packing, adding each piece's checksum as ``ids_crc32``."""
    tokenized = tokenize(docs, get_tokenizer_path(WORD_TOKENIZER), end_id=PACKED_END_ID)
    return packing.split_into_pieces(tokenized).select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "tokens",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER), end_id=FILE_END_ID
    )
    stored_docs = read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching URL rule, or by a model learned from the rules."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "allow_chance"
    )


MATCHING_URL_RULES_SQL = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(site, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
