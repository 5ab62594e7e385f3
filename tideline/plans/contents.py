"""Jobs that exchange single files with a hosting service as JSON records with base64-encoded content."""

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.json_text import UNLIMITED_SIZE_OPTIONS
from tideline.operators import contents
from tideline.sources.output import replace
from tideline.sources.staging import stage
from tideline.store.workspace import Workspace


def decode_contents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode logged file responses as text into `decoded_files` and quarantine failures in `failed_reads`."""
    workspace = Workspace(spark, data_dir, out_dir)
    decoded = stage(
        contents.decode_responses(workspace["content_responses"].distinct())
    )
    files = decoded.where("status = 'exists'").drop("status", "http_status", "body")
    workspace.output.publish(
        [
            replace("decoded_files", files),
            replace("failed_reads", contents.failed_answers(decoded)),
        ]
    )
    return decoded.select("response_id", "repo", "path", "status", "sha", "content")


def encode_contents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export single-file writes to `upload_records` as JSON Lines and save incomplete ones to `incomplete_uploads`."""
    workspace = Workspace(spark, data_dir, out_dir)
    upload_records, incomplete_uploads = contents.encode_uploads(
        workspace["write_requests"]
    )
    workspace.output.publish(
        [
            replace("upload_records", upload_records, file_format="json"),
            replace("incomplete_uploads", incomplete_uploads),
        ]
    )
    reader = spark.read.schema(contents.UPLOAD_SCHEMA).options(
        mode="FAILFAST", **UNLIMITED_SIZE_OPTIONS
    )
    return reader.json(workspace.output.paths("upload_records"))
