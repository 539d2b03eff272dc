"""End-to-end pipeline tests. All insults, addresses, secrets and questions are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import corpus_pipeline
from tests.llm.samples import sort_rows, generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "Which of the 3 rivers that Ada crossed on the way home runs the farthest to the north?"


def write_inputs(spark, folder, docs: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in docs
    ]
    table(spark, SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark = table(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    random = Random(6)
    clean = [(n, generate_text(random, 50)) for n in range(80)]
    edge_cases = [
        (300, None),
        (301, generate_text(random, 30_000)),
        (None, "a text that has no id"),
    ]
    toxic = [(100 + n, f"{generate_text(random, 50)} you wretch") for n in range(30)]
    duplicates = [
        (200, clean[0][1]),
        (201, clean[1][1].replace(" ", "\n")),
        clean[2],
        (302, ""),
    ]
    contaminated = [
        (
            210,
            f"{generate_text(random, 50)} {QUESTION.replace('3', '5').replace('Ada', 'Lee')}",
        )
    ]
    with_pii = [
        (
            220,
            "write to jo [at] example.org or call +1 (202) 555-0142, token = madeup1234",
        )
    ]
    redacted = [(220, "write to [EMAIL] or call [PHONE], [ASSIGN]")]
    labels = [(n, 0) for n in range(60)] + [(100 + n, 1) for n in range(20)]
    folder = write_inputs(
        spark,
        tmp_path,
        clean + edge_cases + toxic + duplicates + contaminated + with_pii,
        labels,
    )

    tokens_df = corpus_pipeline.run(spark, folder, f"{folder}/out")

    remaining_by_stage = [
        duplicates + contaminated + with_pii,
        contaminated + with_pii,
        with_pii,
        redacted,
    ]
    for (name, _), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        stage_df = spark.read.parquet(f"{folder}/out/{name}")
        assert stage_df.schema == spark.createDataFrame([], SCHEMA).schema
        assert sort_rows(
            stage_df.select("doc_id", "text", "n_chars").collect()
        ) == sort_rows(
            (doc_id, text, text and len(text) or None)
            for doc_id, text in clean + edge_cases + remaining
        )
    assert sort_rows(
        tokens_df.select("doc_id", "decoded_sha256").collect()
    ) == sort_rows(
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in clean + edge_cases + redacted
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).collect()
        == []
    )
