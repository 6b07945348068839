"""Turn raw documents into packed training sequences in five stages.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve their input columns, including any extra ones. Every stage accepts an
empty table; see each operator's docstring for other edge cases.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tapeline.llm.contamination import drop_contaminated
from tapeline.llm.corpus import read_benchmark, vocabulary_path
from tapeline.llm.line_templates import drop_template_lines
from tapeline.llm.near_duplicates import drop_near_duplicates
from tapeline.llm.packing import pack_documents, with_checksums
from tapeline.llm.quality import drop_low_quality, fit_profiles
from tapeline.llm.reports import TRAINING_TOKENIZER
from tapeline.llm.stages import StageTables
from tapeline.session import build_session
from tapeline.sources.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or match no language profile of the corpus.

    The rules apply to the full text. Duplicate rows get the same result, and a null id or language
    does not cause a row to be dropped.
    """
    return drop_low_quality(docs, fit_profiles(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, update ``n_chars``, and drop documents that end up blank.

    Null and empty texts are dropped too. A template is kept in the document with the smallest id,
    and duplicate rows lose the same lines. Long passages are also kept in that document's
    near-duplicates, so that the next stage can still detect and drop those documents.
    """
    cleaned = drop_template_lines(docs, spare_near_copies=True).filter(
        col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Rows with a null id or a null or empty text are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table anywhere in their text.

    Null and empty texts never match, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into segments of packed 2048-token sequences, with their ids and checksums.

    A null or empty text yields only the EOS token id. Duplicate rows are each packed.
    """
    segments = pack_documents(docs, vocabulary_path(TRAINING_TOKENIZER))
    return with_checksums(segments)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, saving each result as Parquet for the next.

    Stage outputs are written to ``output_dir``, so a rerun resumes after the last completed stage.
    If it is not set, they are written to a scratch directory.
    """
    return StageTables(spark, output_dir or scratch_folder(spark, "stages")).run(
        STAGES, sf_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the tables of the stages"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapeline").setLevel(logging.INFO)

    tables = StageTables(build_session("tapeline-corpus"), args.output)
    tables.run(STAGES, args.data)
    for name, _ in STAGES:
        print(f"{name:20}{tables.read(name).count():>16,} rows")


if __name__ == "__main__":
    main()
