"""Encode and decode the base64 records that a hosting service uses to transfer single files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import is_success, with_columns_evaluated_once
from tideline.functions.json_text import parse_object, string_value
from tideline.functions.text import decode_base64, encode_base64

# The fields parsed from a response body, and the message the service returns for a missing file.
RESPONSE_SCHEMA = "sha string, content variant, message string"
NOT_FOUND_MESSAGE = "Not Found"

UPLOAD_SCHEMA = "request_id bigint, repo string, path string, message string, content string, branch string, sha string"


def decode_responses(responses: DataFrame) -> DataFrame:
    """Classify each response as `exists`, `absent` or `error`. Stateless, so it also supports streaming DataFrames.

    Existing files get their `sha` and decoded text `content`. Only errors keep their raw `body`.
    """
    parsed = with_columns_evaluated_once(
        responses, answer=parse_object("body", RESPONSE_SCHEMA)
    )
    encoded_content = string_value(F.col("answer.content"))
    is_http_error = F.isnotnull("http_status") & ~is_success("http_status")
    status = (
        F.when(is_success("http_status") & encoded_content.isNotNull(), "exists")
        .when(is_http_error & (F.col("answer.message") == NOT_FOUND_MESSAGE), "absent")
        .otherwise("error")
    )
    exists = F.col("status") == "exists"
    decoded_columns = {
        "sha": F.when(exists, F.col("answer.sha")),
        "content": F.when(exists, decode_base64(encoded_content)),
        "body": F.when(F.col("status") == "error", F.col("body")),
    }
    return (
        parsed.withColumn("status", status).withColumns(decoded_columns).drop("answer")
    )


def failed_answers(decoded: DataFrame) -> DataFrame:
    """Return the error responses in their original logged form."""
    return decoded.where("status = 'error'").drop("status", "sha", "content")


def encode_uploads(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split create and update requests into encoded upload records and invalid requests missing a path or content."""
    uploads = requests.where(F.col("kind").isin("create", "update")).drop("files")
    is_complete = F.expr("coalesce(path != '', false) AND content IS NOT NULL")
    records = (
        uploads.where(is_complete)
        .selectExpr(
            "request_id",
            "repo",
            "path",
            "message",
            "content",
            "branch",
            "IF(kind = 'update', sha, NULL) AS sha",
        )
        .distinct()
        .withColumn("content", encode_base64("content"))
    )
    return records, uploads.where(~is_complete).distinct()
