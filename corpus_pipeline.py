"""From raw documents to tokens for training.

The pipeline filters out toxic documents, removes near duplicates, drops documents that contain
benchmark items, masks personal data and secrets, and tokenizes the result. Each stage reads the
full output of the previous stage. The folder ``sf_dir`` contains the tables ``documents``,
``labels`` and ``benchmark``.

Every stage treats null text as empty and processes long texts without truncation. Columns outside
the ``documents`` schema are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import with_columns
from cartquote.llm import (
    bpe,
    decontamination,
    personal_data,
    secret_scan,
    simhash,
    toxicity,
)
from cartquote.llm.frames import read_table
from cartquote.plans.scratch import scratch_path, scratch_scope
from cartquote.session import get_session
from cartquote.sources.files import write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``labels`` and keep the rows it scores as more likely clean than toxic.

    Each row, including duplicates, is classified by its text alone. If there are no toxic labels,
    all rows are kept.
    """
    model = toxicity.train_on_flags(docs, read_table(spark, sf_dir, "labels"))
    predictions = toxicity.predict_severity(docs, model, keep=DOCUMENT_COLUMNS)
    return predictions.where("NOT is_toxic").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group (3-word shingles, Hamming distance <= 2).

    Exact duplicates fall in the same group. All null, empty and blank texts form a single group.
    """
    documents = docs.select(*DOCUMENT_COLUMNS)
    return simhash.drop_near_duplicates(documents, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Duplicate rows are kept or dropped together."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and plaintext secrets with placeholder labels, and update ``n_chars``.

    All rows are returned. Rows with nothing to redact are unchanged, including their nulls.
    """
    masked = with_columns(
        personal_data.redact_personal_data(
            docs, DOCUMENT_COLUMNS, also=secret_scan.base_spans
        ),
        text="coalesce(redacted, text)",
        n_chars="coalesce(length(redacted), n_chars)",
    )
    return masked.select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, token count, and checksums of the ids and decoded text."""
    return bpe.with_checksums(bpe.round_trip(docs, bpe.load_vocabulary(spark)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage writes Parquet to a new folder under ``output`` (by default in the shared checkpoint
    folder), so losing an executor never causes an earlier stage to be recomputed.
    """
    output = output or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    print(
        f"{run(get_session(), arguments.input, arguments.output).count()} documents tokenized"
    )
