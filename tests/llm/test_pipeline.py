import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from lanewatch.llm.byte_bpe import decode, read_ranks
from lanewatch.runtime import materialize_to_parquet
from tests.llm.made_up import collect_sorted_by_id, generate_text
from tests.support.rows import write_parquet_rows

INPUT_SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, contaminated int"


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows, benchmark_items):
        docs = [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "xx",
                "n_chars": len(text or ""),
                "score": "own",
            }
            for doc_id, text in rows
        ]
        write_parquet_rows(
            tmp_path, "documents", docs, StructType.fromDDL(INPUT_SCHEMA)
        )
        benchmark_items = [
            {"item_id": item_id, "text": text}
            for item_id, text in enumerate(benchmark_items)
        ]
        write_parquet_rows(
            tmp_path,
            "benchmark",
            benchmark_items,
            StructType.fromDDL("item_id long, text string"),
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_produces_expected_output(spark, corpus):
    first, second, footer, benchmark_item, very_long = (
        " ".join(generate_text(seed, num_words))
        for seed, num_words in enumerate([100, 80, 10, 20, 200_000])
    )
    rows = [
        *[(1, f"{first}\n{footer}")] * 2,
        (2, f"{second}\n{footer}"),
        (3, f"{first}\n{footer}"),
        (4, f"{second} more"),
        (5, f"quoted {benchmark_item}"),
        (6, very_long),
        (7, None),
        (8, "1234 !!!"),
        (None, "w1 w2"),
    ]
    data_dir = corpus(rows, [benchmark_item])
    docs = original = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == original.dtypes
        ids_by_stage.append([row["doc_id"] for row in collect_sorted_by_id(docs)])
    assert ids_by_stage == [
        [1, 1, 2, 3, 4, 5, 6, None],
        [1, 2, 4, 5, 6],
        [1, 2, 5, 6],
        [1, 2, 6],
    ]

    output_rows = collect_sorted_by_id(
        decode(corpus_pipeline.tokenize(spark, docs, data_dir), read_ranks())
    )
    assert [row["decoded"].decode() for row in output_rows] == [
        f"{first}\n{footer}",
        second,
        very_long,
    ]
    assert all(
        row["n_chars"] == len(row["decoded"]) and row["score"] == "own"
        for row in output_rows
    )


def test_empty_corpus_returns_empty_result(spark, corpus):
    result = corpus_pipeline.run(spark, corpus([], []))
    assert result.isEmpty() and {"doc_id", "token_ids", "n_tokens"} <= set(
        result.columns
    )
