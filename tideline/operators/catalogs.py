"""Parse polled catalogs to extract resources, select the single CSV release and track changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import (
    is_success,
    union_by_name,
    with_columns_evaluated_once,
)
from tideline.functions.dates import parse_date, matches_date_pattern
from tideline.functions.json_text import (
    STRING_MARKER,
    is_json,
    quote_numbers,
    mark_strings,
    marked_type,
    may_be_respelled,
    parse_object,
)
from tideline.functions.paths import url_host
from tideline.functions.text import parse_whole_number
from tideline.operators.joins import skew_join
from tideline.operators.ordered import last_before, last_per_key, scan

POLL_COLUMNS = ["poll_id", "dataset_id", "polled_at"]
POLL_ORDER = ["polled_at", "poll_id"]
RESOURCE_FIELDS = (
    "id",
    "url",
    "data_last_updated",
    "name",
    "format",
    "mimetype",
    "size",
)
SOURCE_FAILURES = ("source_error", "invalid_date", "no_csv", "multiple_csv")


def is_csv_link(url: Column) -> Column:
    """Check for an exact `.csv` suffix. Declared formats and media types are too unreliable to use."""
    return url.endswith(".csv")


def dataset_hosts(datasets: DataFrame) -> DataFrame:
    return datasets.select("dataset_id", url_host("source_url").alias("host"))


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return the latest poll for each dataset, without parsing any JSON."""
    return last_per_key(
        polls.select(*POLL_COLUMNS, "http_status", "body", "error"),
        ["dataset_id"],
        POLL_ORDER,
    )


def _parse_resource_list(
    body: Column, entry_schema: str, key_prefix: str = ""
) -> Column:
    result_key = key_prefix + "result"
    resources_key = key_prefix + "resources"
    document = parse_object(
        body, f"`{result_key}` struct<`{resources_key}` array<{entry_schema}>>"
    )
    return F.when(is_success("http_status"), document[result_key][resources_key])


def with_resources(polls: DataFrame, *fields: str) -> DataFrame:
    """Add `resources`, an array of each resource's given fields in listing order; null if the poll is unparseable."""
    entry_schema = "struct<" + ", ".join(f"{field} string" for field in fields) + ">"

    def preserve_number_literals(resources: Column) -> Column:
        needs_reparse = F.exists(
            F.concat(*(resources[field] for field in fields)), may_be_respelled
        )
        return F.when(
            needs_reparse, _parse_resource_list(quote_numbers("body"), entry_schema)
        ).otherwise(resources)

    initial_parse = F.array(_parse_resource_list(F.col("body"), entry_schema))
    return with_columns_evaluated_once(
        polls, resources=F.get(F.transform(initial_parse, preserve_number_literals), 0)
    )


def parse_valid_listings(polls: DataFrame, *fields: str) -> DataFrame:
    """Return the parseable polls with their `resources`. Polls are not deduplicated."""
    return (
        with_resources(polls, *fields)
        .where("resources IS NOT NULL")
        .select(*POLL_COLUMNS, "resources")
    )


def listed_resources(polls: DataFrame, *fields: str) -> DataFrame:
    """Explode parseable polls to one row per entry, with `pos`, `is_object` and `fields`. Does not deduplicate."""
    entries = with_resources(polls, *fields).select(
        *POLL_COLUMNS, F.posexplode_outer("resources").alias("pos", "entry")
    )
    return entries.where("pos IS NOT NULL").select(
        *POLL_COLUMNS, "pos", F.isnotnull("entry").alias("is_object"), "entry.*"
    )


def parse_catalogs(polls: DataFrame) -> DataFrame:
    """Return one row per poll with its `resources`, or the failure `reason` and raw `body` if it is unparseable."""
    is_unparseable = F.col("resources").isNull()
    reason = (
        F.when(~is_success("http_status"), "fetch_failed")
        .when(~is_json("body"), "not_json")
        .otherwise("no_resources")
    )
    parsed = with_resources(polls, *RESOURCE_FIELDS).withColumns(
        {
            "reason": F.when(is_unparseable, reason),
            "body": F.when(is_unparseable, F.col("body")),
        }
    )
    return parsed.dropDuplicates(["poll_id"])


def select_source(polls: DataFrame) -> DataFrame:
    """Select each poll's single CSV release, or report why there is none. Stateless, so it also works on streams.

    The first invalid entry determines the status: `source_error` for a missing URL, or `invalid_date` for a CSV link
    with a malformed date. CSV links are counted only if every entry is valid. Adds `status`; `download_url`,
    `published_date` and `declared_size` if the status is ok; and `bad_date` and `csv_links` to diagnose failures.
    """

    def is_invalid(entry: Column) -> Column:
        return entry["url"].isNull() | (
            is_csv_link(entry["url"])
            & ~matches_date_pattern(entry["data_last_updated"])
        )

    validated = with_columns_evaluated_once(
        with_resources(polls, "url", "data_last_updated", "size"),
        faults=F.filter("resources", is_invalid),
        csv_links=F.filter("resources", lambda entry: is_csv_link(entry["url"])),
    )
    status = F.expr("""
        CASE WHEN resources IS NULL THEN 'source_error'
             WHEN size(faults) > 0 THEN IF(get(faults, 0).url IS NULL, 'source_error', 'invalid_date')
             WHEN size(csv_links) = 0 THEN 'no_csv'
             WHEN size(csv_links) > 1 THEN 'multiple_csv'
             ELSE 'ok' END""")
    release = F.expr("IF(status = 'ok', get(csv_links, 0), NULL)")
    detail_columns = {
        "download_url": release["url"],
        "published_date": release["data_last_updated"],
        "declared_size": parse_whole_number(release["size"]),
        "bad_date": F.expr("get(faults, 0).data_last_updated"),
    }
    return (
        validated.withColumn("status", status)
        .withColumns(detail_columns)
        .drop("body", "resources", "faults")
    )


def poll_statuses(polls: DataFrame, *detail_columns: str) -> DataFrame:
    """Return deduplicated polls with their `status` and the requested `select_source` columns."""
    return (
        select_source(polls).select(*POLL_COLUMNS, "status", *detail_columns).distinct()
    )


def get_release_polls(polls: DataFrame, *detail_columns: str) -> DataFrame:
    """Return the polls that have a release, with the requested `select_source` columns. Polls are not deduplicated."""
    return (
        select_source(polls)
        .where("status = 'ok'")
        .select(*POLL_COLUMNS, *detail_columns)
    )


def explode_resources(polls: DataFrame) -> DataFrame:
    """Return one row per parseable poll and position in its resource list."""
    entries = listed_resources(
        polls, "id", "url", "format", "mimetype", "data_last_updated", "size"
    )
    return entries.select(
        "poll_id",
        "pos",
        "dataset_id",
        F.col("id").alias("resource_id"),
        "url",
        "format",
        "mimetype",
        "data_last_updated",
        parse_whole_number("size").alias("size"),
    ).distinct()


def get_csv_listings(polls: DataFrame) -> DataFrame:
    """Return every listing of a CSV link, regardless of validation errors in the catalog."""
    entries = listed_resources(polls, "url", "data_last_updated").where(
        is_csv_link(F.col("url"))
    )
    return entries.selectExpr(
        *POLL_COLUMNS, "url AS download_url", "data_last_updated AS published_date"
    )


def first_last_seen_aggs() -> list[Column]:
    return [
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
    ]


def csv_resources(polls: DataFrame) -> DataFrame:
    """Return the poll count and the first and last seen times per dataset, CSV link and published date."""
    listings = get_csv_listings(polls).distinct()
    return listings.groupBy("dataset_id", "download_url", "published_date").agg(
        F.count("*").alias("poll_count"), *first_last_seen_aggs()
    )


def validate_dates(polls: DataFrame) -> DataFrame:
    """Return each distinct published date with a format validity flag, its parsed value and its resource count."""
    dates = with_resources(polls, "data_last_updated").selectExpr(
        "poll_id", "array_compact(resources).data_last_updated AS dates"
    )
    counts = (
        dates.distinct()
        .select(F.explode("dates").alias("data_last_updated"))
        .groupBy("data_last_updated")
        .count()
    )
    return counts.select(
        "data_last_updated",
        matches_date_pattern("data_last_updated").alias("well_shaped"),
        parse_date("data_last_updated").alias("calendar_date"),
        F.col("count").alias("resource_count"),
    )


def resource_changes(polls: DataFrame) -> DataFrame:
    """Return the resources added, removed or changed between consecutive parseable polls of each dataset."""
    listings = parse_valid_listings(polls, "id", "url", "data_last_updated")
    with_previous = scan(
        listings,
        ["dataset_id"],
        POLL_ORDER,
        distinct=True,
        previous=last_before("resources"),
    )

    entries = (
        with_previous.where("previous != resources")
        .selectExpr(
            "poll_id",
            "dataset_id",
            "stack(2, false, previous, true, resources) AS (is_new, entries)",
        )
        .selectExpr(
            "poll_id", "dataset_id", "is_new", "posexplode(entries) AS (pos, entry)"
        )
        .where("entry.id IS NOT NULL")
    )
    version_pairs = entries.groupBy(
        "poll_id", "dataset_id", F.col("entry.id").alias("resource_id")
    ).agg(
        F.expr("min_by(entry, pos) FILTER (WHERE NOT is_new) AS old"),
        F.expr("min_by(entry, pos) FILTER (WHERE is_new) AS new"),
    )
    return version_pairs.where("NOT old <=> new").selectExpr(
        "poll_id",
        "resource_id",
        "dataset_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.url AS old_url",
        "new.url AS new_url",
        "old.data_last_updated AS old_date",
        "new.data_last_updated AS new_date",
    )


def merge_listings(
    existing: DataFrame, listings: DataFrame, latest_polls: DataFrame
) -> DataFrame:
    """Return the rows to upsert into the resource table for new `listings` from `parse_valid_listings`.

    `existing` holds the stored versions of the same datasets' resources, and `latest_polls` holds each dataset's latest
    parseable poll, whether or not it is new. A resource is active if that poll lists it.
    """
    entries = listings.selectExpr("*", "posexplode(resources) AS (pos, entry)").where(
        "entry.id IS NOT NULL"
    )
    incoming = entries.selectExpr(
        "dataset_id",
        "entry.id AS resource_id",
        "entry.url",
        "entry.format",
        "entry.data_last_updated",
        "polled_at AS first_seen",
        "polled_at AS last_seen",
        "poll_id AS last_poll_id",
        "-pos AS precedence",
    )
    listing = F.struct(
        "url", "format", "data_last_updated", "last_seen", "last_poll_id"
    )
    state = F.struct("first_seen", "last_poll_id", "active")
    merged = (
        union_by_name(existing, incoming)
        .groupBy("dataset_id", "resource_id")
        .agg(
            F.max_by(
                listing, F.struct("last_seen", "last_poll_id", "precedence")
            ).alias("listing"),
            F.min("first_seen").alias("first_seen"),
            F.max_by(state, "revision").alias("saved_state"),
        )
        .select("*", "listing.*")
    )
    flagged = skew_join(merged, latest_polls, ["dataset_id"]).withColumn(
        "active", F.expr("last_poll_id = poll_id")
    )
    return flagged.where(~state.eqNullSafe(F.col("saved_state"))).drop(
        "listing", "saved_state", "poll_id", "polled_at"
    )


def profile_fields(polls: DataFrame, datasets: DataFrame) -> DataFrame:
    """Profile the field names and JSON types of each host's resources.

    Resources are pre-aggregated by schema (their list of keys and types), since each dataset has only a few schemas.
    """

    def infer_schema(entry: Column) -> Column:
        return F.map_entries(
            F.transform_values(entry, lambda _, value: marked_type(value))
        )

    entries = F.array_compact(
        _parse_resource_list(mark_strings("body"), "map<string, string>", STRING_MARKER)
    )
    schemas = (
        with_columns_evaluated_once(polls, shapes=F.transform(entries, infer_schema))
        .select(*POLL_COLUMNS, "shapes")
        .distinct()
    )
    schema_counts = (
        schemas.select("dataset_id", "polled_at", F.explode("shapes").alias("shape"))
        .groupBy("dataset_id", "shape")
        .agg(F.count("*").alias("resources"), *first_last_seen_aggs())
    )
    dedupe_keys_expr = "filter(shape, (item, i) -> NOT array_contains(slice(shape.key, i + 2, size(shape)), item.key))"
    fields = skew_join(
        schema_counts, dataset_hosts(datasets), ["dataset_id"]
    ).selectExpr("*", f"inline({dedupe_keys_expr}) AS (marked_key, json_type)")
    return fields.groupBy(
        "host", F.expr("substring(marked_key, 2) AS field"), "json_type"
    ).agg(
        F.sum("resources").alias("resource_count"),
        F.count_distinct("dataset_id").alias("dataset_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
