"""Reports that run each corpus operator on a full input table with production settings.

The input tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id, text), `pages`
(page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import secrets
from tideline.llm.decontamination import find_benchmark_matches
from tideline.llm.exact_duplicates import ExactDeduplicator
from tideline.llm.html_text import with_main_text
from tideline.llm.language import train_language_model
from tideline.llm.lexical_search import LexicalIndex
from tideline.llm.near_duplicates import find_near_duplicate_groups
from tideline.llm.packing import pack_documents, build_piece_manifest
from tideline.llm.token_alignment import count_links, score_alignments
from tideline.llm.token_counts import with_prefix_counts
from tideline.llm.token_groups import TokenizerPair
from tideline.llm.toxicity import ToxicityModel, train_toxicity_model
from tideline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    label_by_host_keywords,
    train_url_model,
    classify_urls,
)
from tideline.operators.joins import lookup
from tideline.sources.staging import temporary_path

END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on 80% of the labelled documents, holding out the rest for evaluation."""
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~_in_fold(0, of=5))
        .selectExpr("doc_id", "toxic AS label")
    )
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    score = toxicity_model(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 80%."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    ).drop("row")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return build_piece_manifest(
        pack_documents(read_table(spark, data_dir, "documents"), END_OF_DOCUMENT)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_language_model(
        docs, docs.where(~held_out).selectExpr("doc_id", "lang AS label")
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), model.predict().alias("answer")
    ).selectExpr(
        "doc_id",
        "held_out",
        "answer.lang AS lang_pred",
        "answer.score",
        "answer.ambiguous",
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    docs = read_table(spark, data_dir, "documents")
    join_key = F.struct("doc_id").alias("key")
    matches = find_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    ).groupBy(join_key)
    matches = matches.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct("edits", "item_id")).alias("closest"),
    )
    return lookup(docs.select(join_key), matches, ["key"]).selectExpr(
        "key.doc_id",
        "closest IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.*",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents over the limit."""
    return with_prefix_counts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def secret_spans(
    spark: SparkSession, data_dir: str, samples_path: str | None = None
) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a digest of the rule-based spans.

    A rule-based span covers the full match, so an assignment span runs from the keyword to the end of the value.

    The Markov model is trained on 80% of the Parquet table at `samples_path` (value, is_random), and its threshold is
    calibrated on the other 20%. If no path is given, samples are derived from the documents.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    kinds = [rule.kind for rule in secrets.RULES]
    if samples_path:
        samples = spark.read.parquet(samples_path)
        held_out = F.crc32("value") % 5 == 0
        model = secrets.train_markov_model(samples.where(~held_out))
        min_ratio = secrets.calibrate_min_ratio(model, samples.where(held_out))
    else:
        model = secrets.train_markov_model(secrets.bootstrap_samples(docs))
        min_ratio = secrets.MIN_RATIO
    return secrets.with_secrets(
        docs, model, min_ratio=min_ratio, whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring ASCII case, and keep the largest id in each group."""
    deduplicator = ExactDeduplicator(
        spark,
        f"{data_dir}/documents.parquet",
        temporary_path(spark, "exact-duplicates"),
    )
    return (
        deduplicator.catch_up()
        .decisions()
        .drop("locator")
        .withColumnRenamed("digest", "text_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Allow or block every page by its URL.

    The tree model is trained on the Parquet table at `labels_path` (url, label). If no path is given, labels are
    derived from keywords in the pages' hostnames.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = (
        spark.read.parquet(labels_path)
        if labels_path
        else label_by_host_keywords(pages)
    )
    classified = classify_urls(pages, train_url_model(labelled), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    items = read_table(spark, data_dir, "benchmark")
    return LexicalIndex.build(
        read_table(spark, data_dir, "documents"), query_log=items
    ).search(items, k=20)


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on every document and score each document's links against corpus-wide counts."""
    docs = read_table(spark, data_dir, "documents")
    tokenizers = TokenizerPair.read()
    return score_alignments(docs, tokenizers, count_links(docs, tokenizers))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
