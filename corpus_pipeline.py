"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and consumes the previous stage's full output.
``docs`` requires ``doc_id``, ``text`` and ``lang``; ``sf_dir`` is the corpus table directory. The
three filter stages return the retained rows unchanged, with all their columns.

Usage: ``python corpus_pipeline.py --input TABLES --output FOLDER``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearshelf.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    has_letter,
    identify_languages,
)
from nearshelf.llm.packing import assemble_sequences, pack_pieces, shard_count
from nearshelf.llm.quality import fit_line_labeller, evaluate_quality
from nearshelf.llm.queries import build_checksummed_pieces, read_corpus_table
from nearshelf.llm.simhash import drop_near_duplicates
from nearshelf.session import build_session
from nearshelf.sources import files
from nearshelf.sources.scratch import materialize_table
from nearshelf.sources.snapshots import SnapshotStore

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own labels, but unlabelled documents can also pass.
    Null texts and texts without letters are dropped. With no labels at all, only those are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    predictions = identify_languages(_select_text_and_row_struct(docs), model)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_confident).select("document.*")


def keep_mostly_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, dropping null, short and repetitive texts."""
    labeller = fit_line_labeller(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        evaluate_quality(_select_text_and_row_struct(docs), labeller)
        .filter("kept")
        .select("document.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document piece with its ``tokens``, assigned sequence and offset within it.

    A null or empty text yields only the end token. ``assemble_sequences`` concatenates and pads
    the pieces.
    """
    return pack_pieces(build_checksummed_pieces(docs), shard_count(docs.count()))


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_mostly_content),
    ("simhash_near_dedup", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage in ``output`` and also build padded ``sequences``.

    Returns the input and all checkpointed tables by name. A restart skips completed stages.
    Checkpoints from a different input path or different stages raise ``ValueError``. Changes to
    the input rows are not detected and require a new output directory.
    """
    store = SnapshotStore(spark, output)
    input_path = files.qualify_path(spark, sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    tables = {"documents": docs}
    for version, (name, stage) in enumerate(
        [*STAGES, ("sequences", _assemble_sequences_stage)], start=1
    ):
        metadata = {"step": name, "input": input_path}
        if version > store.latest():
            with store.new_version(**metadata) as draft:
                draft.write(name, stage(spark, docs, sf_dir))
        elif store.notes(version) != metadata:
            raise ValueError(f"{output} holds another run: {store.notes(version)}")
        docs = tables[name] = store.read(name, version)
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Build training sequences from a corpus and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder to fill, or to go on filling"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    for name, table in run_with_checkpoints(spark, args.input, args.output).items():
        print(f"{name}\t{table.count()}")


def _assemble_sequences_stage(
    spark: SparkSession, pieces: DataFrame, sf_dir: str
) -> DataFrame:
    return assemble_sequences(pieces)


def _select_text_and_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, avoiding name collisions with added columns."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    main()
