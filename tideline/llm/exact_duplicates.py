"""Incremental exact deduplication of a Parquet directory, using built-in stateful streaming operators.

State is stored in RocksDB and never expires. For each digest it holds the id and locator (file and row) of the first
document seen, but not its text. When a later document matches a digest, both texts are fetched by locator and
compared in full, so a hash collision never merges distinct documents. Only texts with matching digests are shuffled.
"""

import re
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.joins import (
    lookup,
    skew_join,
    bloom_prefilter,
    anti_join_wide_rows,
)
from tideline.sources.output import OutputFolder, Write
from tideline.sources.staging import (
    stage,
    stage_with_metrics,
    staging_scope,
    temporary_path,
)
from tideline.streaming.inbox import state_defaults

_DOCUMENTS_SCHEMA = "doc_id long, text string"
_DIGEST_LOG_SCHEMA = "doc_id long, locator struct<file: string, row: long>, digest string, variant string"

# Batches are large and infrequent, so unload the state store between them to free executor memory and disk.
_STATE_STORE_UNLOAD_CONF = {
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving other characters unchanged. Null becomes an empty string."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(translated)
    return F.coalesce(lowered, F.lit(""))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the documents in the Parquet file or directory `source`, storing state in `state_dir`.

    `source` must be append-only: files may be added but not modified or deleted. Texts are duplicates if they are
    identical after `normalise`; by default, null equals the empty string. Only the `doc_id` and `text` columns are
    read, and `digest` is used only to find candidates.
    """

    spark: SparkSession
    source: str
    state_dir: str
    normalise: Callable[[Column], Column] = lower_ascii
    digest: Callable[[Column], Column] = sha256
    max_bytes_per_batch: int = 2**40

    def catch_up(self) -> "ExactDeduplicator":
        """Ingest all files that have not been processed yet. Safe to retry after a failure."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.max_bytes_per_batch, maxFileAge="36500d"
        )
        new_docs = self._read(reader).select(
            self.digest(self.normalise(F.col("text"))).alias("digest"),
            F.struct(
                F.current_timestamp().alias("batch_time"), "doc_id", "locator"
            ).alias("entry"),
        )
        state = new_docs.groupBy("digest").agg(
            F.min("entry").alias("entry"), F.count("*").alias("seen")
        )

        # Each micro-batch contains the new documents and the updated state rows for their digests.
        writer = new_docs.unionByName(
            state, allowMissingColumns=True
        ).writeStream.outputMode("update")
        writer = writer.foreachBatch(self._record).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )
        with state_defaults(self.spark, _STATE_STORE_UNLOAD_CONF):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator` for each ingested row.

        Exactly one row per duplicate group is kept: the one with the largest `doc_id` (nulls sort first), with ties
        going to the last row in file order. The result is empty if nothing has been ingested.
        """
        docs = (
            self._ledger()
            .read("documents", _DIGEST_LOG_SCHEMA)
            .withColumn("place", F.struct("doc_id", "locator"))
        )
        groups = docs.groupBy("digest", "variant").agg(
            F.max("place").alias("keeper"), F.count("*").alias("group_size")
        )
        return lookup(
            docs, groups.where("group_size > 1"), ["digest", "variant"]
        ).selectExpr(
            "doc_id",
            "coalesce(keeper, place).doc_id AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(keeper, place) = place AS kept",
            "digest",
            "locator",
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the digest log, unless it was already written before a crash.

        The batch is always materialized, because consuming it commits the streaming state.
        """
        with staging_scope(self.spark):
            batch_df, digest_log = stage(batch_df, self.spark), self._ledger()
            if digest_log.version > batch_id:
                return
            new_docs = batch_df.where("seen IS NULL").select(
                "entry.doc_id", "entry.locator", "digest"
            )
            first_seen = batch_df.where("seen > 1").selectExpr(
                "digest", "entry.locator AS first"
            )
            matches = (
                skew_join(new_docs, first_seen, ["digest"])
                .where("locator != first")
                .select("locator", "first")
            )
            log_entries = lookup(
                new_docs, self._collisions(matches), ["locator"]
            ).fillna({"variant": ""})
            # Publish empty batches too, so that the log version equals the number of micro-batches.
            digest_log.publish(
                [Write("documents", log_entries.write.parquet, full=False)]
            )

    def _collisions(self, matches: DataFrame) -> DataFrame:
        """Find hash collisions: matches whose normalized text differs from that of their digest's first document.

        The normalized text is returned in `variant` and becomes part of the deduplication key.
        """
        matches, files = stage_with_metrics(
            matches, F.collect_set("locator.file"), F.collect_set("first.file")
        )
        docs = self._read(
            self.spark.read,
            F.col("_metadata.file_path").isin(sorted({*files[0], *files[1]})),
        )
        match_texts = bloom_prefilter(
            docs.select("locator", "text"), matches, ["locator"]
        )
        first_texts = bloom_prefilter(
            docs.selectExpr("locator AS first", "text AS first_text"),
            matches,
            ["first"],
        )
        pairs = skew_join(
            skew_join(matches, match_texts, ["locator"]), first_texts, ["first"]
        )

        text = F.col("text")
        first_text = F.col("first_text")
        differs = ~text.eqNullSafe(first_text) & (
            self.normalise(text) != self.normalise(first_text)
        )
        return pairs.where(differs).select(
            "locator", F.concat(F.lit("="), self.normalise(text)).alias("variant")
        )

    def _read(self, reader, file_filter: Column | bool = True) -> DataFrame:
        # Use a glob that matches only this path, since streaming sources otherwise reject a single file.
        parent, slash, name = re.sub(
            r"[\\*?\[\]{},]", r"\\\g<0>", self.source.rstrip("/")
        ).rpartition("/")
        docs = (
            reader.schema(_DOCUMENTS_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(f"{parent}{slash}{{{name}}}")
        )
        return docs.where(F.lit(file_filter)).select("doc_id", "text", _row_locator())

    def _ledger(self) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.state_dir}/ledger")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate with `ExactDeduplicator`, preserving all columns. Writes `docs` first to give each row a locator."""
    spark = docs.sparkSession
    temp_dir = temporary_path(docs.sparkSession, "exact-duplicates")
    packed = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.struct("*").dropFields("text").alias("rest"),
    )
    packed.write.parquet(f"{temp_dir}/documents")
    decisions = (
        ExactDeduplicator(spark, f"{temp_dir}/documents", f"{temp_dir}/state")
        .catch_up()
        .decisions()
    )

    staged = (
        spark.read.schema(packed.schema)
        .parquet(f"{temp_dir}/documents")
        .select("text", "rest", _row_locator())
    )
    deduped = anti_join_wide_rows(
        staged, stage(decisions.where("NOT kept").select("locator")), ["locator"]
    )
    return deduped.select(
        *(
            F.col("text") if name == "text" else F.col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def _row_locator() -> Column:
    return F.expr(
        "named_struct('file', _metadata.file_path, 'row', _metadata.row_index) AS locator"
    )
