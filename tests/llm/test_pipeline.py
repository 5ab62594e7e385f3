"""Tests that each pipeline stage removes exactly the bad records injected for it. The toxic text is synthetic."""

import corpus_pipeline
from tests.llm.corpus import generate_text, table


def write_corpus(
    spark,
    corpus_dir,
    docs: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    table(spark, docs).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_only_clean_and_distinct_documents_are_packed(spark, tmp_path, encode):
    clean_docs = [(seed, generate_text(seed, 120)) for seed in range(100, 200)] + [
        (None, generate_text(1, 30_000)),
        (300, None),
    ]
    toxic_docs = [
        (seed, f"{generate_text(seed, 50)} nitwit") for seed in range(200, 260)
    ]
    benchmark_text = generate_text(2, 30)
    bad_docs = [
        clean_docs[0],
        (3, ""),
        (4, clean_docs[1][1].upper()),
        (400, clean_docs[2][1] + " more"),
        (401, f"see {benchmark_text}"),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(100, 250)]
    pieces_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark,
            tmp_path,
            clean_docs + toxic_docs + bad_docs,
            labels,
            [(1, benchmark_text)],
        ),
    )
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(encode(text)) + 1 for doc_id, text in clean_docs
    }


def test_empty_tables(spark, tmp_path, vocabulary):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
