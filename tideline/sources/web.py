"""Fetch a DataFrame of URLs on the executors, or replay recorded responses."""

import re
import string
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException, IncompleteRead
from ipaddress import ip_address
from socket import gaierror, getaddrinfo
from urllib.error import HTTPError
from urllib.parse import quote, unquote, urlsplit
from urllib.request import BaseHandler, HTTPRedirectHandler, build_opener

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import is_success
from tideline.functions.paths import url_host
from tideline.operators.graphs import chain_ends
from tideline.operators.joins import lookup, bloom_prefilter
from tideline.sources.shipping import ship_package
from tideline.sources.staging import stage

RESPONSE_SCHEMA = """
    url string, fetched_at timestamp_ntz, http_status int, content_type string, content string, error string"""

REDIRECT_STATUS_CODES = (301, 302, 303, 307, 308)
TRUNCATED_RESPONSE_ERROR = "the answer was cut off"
REDIRECT_LOOP_ERROR = "the redirects form a loop"

# A single Spark value must be smaller than 2 GiB.
_MAX_VALUE_BYTES = 2**31 - 2**20
_CHUNK_BYTES = 2**20
_MAX_RETRY_DELAY_SECONDS = 120
# Captures the scheme, authority, path and query of a URL, each with its delimiter.
_URL_PARTS = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?]*|)([^?]*)(.*)")


@dataclass(frozen=True)
class FetchOptions:
    """URL fetch settings. URLs come from third-party catalogs, so requests and redirects are restricted to `schemes`,
    and hosts that resolve to private addresses are rejected unless `private_hosts` is set.

    `requests_per_host` limits concurrent requests per host across the cluster. HTTP 429, server errors and connection
    failures are retried up to `retries` times, using exponential backoff or the server's `Retry-After` delay.
    Redirects are followed unless they loop or take longer than `redirect_seconds`.
    `max_bytes` sets an optional response size limit; oversized responses fail and are never truncated.
    `tasks` defaults to the cluster's parallelism. `handlers` adds `urllib` handlers for proxies or authentication.
    """

    schemes: tuple[str, ...] = ("http", "https")
    private_hosts: bool = False
    timeout_seconds: float = 30.0
    requests_per_host: int = 4
    retries: int = 2
    first_pause_seconds: float = 1.0
    redirect_seconds: float = 600.0
    max_bytes: int | None = None
    tasks: int | None = None
    threads_per_task: int = 8
    handlers: tuple[BaseHandler, ...] = ()


def normalize_url(url: str, base_url: str = "") -> str:
    """Strip the URL's fragment and percent-encode spaces, control characters and non-ASCII characters.

    If `base_url` is provided, resolve the URL against it per RFC 3986. Otherwise nothing else is changed.
    """
    url = quote(url.partition("#")[0], safe=string.punctuation)
    if not base_url:
        return url
    scheme, authority, path, query = _URL_PARTS.match(url).groups()
    base_scheme, base_authority, base_path, base_query = _URL_PARTS.match(
        base_url
    ).groups()
    if not scheme and not authority:
        authority = base_authority
        if not path:
            return base_scheme + authority + base_path + (query or base_query)
        if not path.startswith("/"):
            path = f"{base_path.rpartition('/')[0]}/{path}"
    return (scheme or base_scheme) + authority + _remove_dot_segments(path) + query


def fetch_urls(urls: DataFrame, options: FetchOptions) -> DataFrame:
    """Fetch each distinct `url` and return one response row keyed by the original URL. Failures populate `error`.

    Each host's URLs are hashed into queues (`lane`). Each queue is assigned to one task and fetched sequentially.
    Every action on the result repeats the requests, so save or stage it first.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = Client(options)
        for batch in batches:
            for response in fetch_from_queues(
                zip(batch["lane"], batch["url"]), client.fetch, options.threads_per_task
            ):
                yield pd.DataFrame([response], dtype=object)

    ship_package(urls.sparkSession)
    num_partitions = options.tasks or urls.sparkSession.sparkContext.defaultParallelism
    queue_id = F.xxhash64(
        F.lower(url_host("url")), F.pmod(F.hash("url"), options.requests_per_host)
    )
    queued_urls = urls.select("url").distinct().withColumn("lane", queue_id)
    return queued_urls.repartition(num_partitions, "lane").mapInPandas(
        fetch_partition, RESPONSE_SCHEMA
    )


def replay_urls(
    urls: DataFrame, options: FetchOptions, recorded: DataFrame
) -> DataFrame:
    """Simulate `fetch_urls` using the responses in `recorded`, a `portal_answers` table.

    Redirect chains are resolved by pointer doubling, so long chains add little cost. Response bodies are joined last.
    """

    @F.pandas_udf("string")
    def resolve_urls(raw_urls: pd.Series, bases: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _resolve_allowed_url(url, base, options)
                for url, base in zip(raw_urls, bases)
            ],
            dtype=object,
        )

    ship_package(urls.sparkSession)
    recorded = recorded.withColumnRenamed("url", "target")
    redirects = recorded.where(
        F.col("http_status").isin(*REDIRECT_STATUS_CODES) & F.isnotnull("location")
    )
    edges = stage(
        redirects.select(
            F.col("target").alias("node"),
            resolve_urls("location", "target").alias("led_to"),
        )
    )
    edges = lookup(
        edges, edges.selectExpr("node AS led_to", "node AS next"), ["led_to"]
    )
    chains = chain_ends(edges.withColumn("label", F.struct("led_to")))
    requests = (
        urls.select("url")
        .distinct()
        .withColumn("target", resolve_urls("url", F.lit("")))
    )
    resolved = lookup(
        requests,
        chains.selectExpr("node AS target", "label", "label IS NULL AS looped"),
        ["target"],
    )
    resolved = stage(
        resolved.selectExpr(
            "url", "IF(label IS NULL, target, label.led_to) AS target", "looped"
        )
    )
    error = (
        F.when(F.isnull("target"), "the link is not allowed")
        .when(F.col("looped"), REDIRECT_LOOP_ERROR)
        .when(F.isnull("http_status"), "no answer")
        .when(~is_success("http_status"), F.concat(F.lit("HTTP Error "), "http_status"))
        .when(
            F.isnull("body") | (F.col("content_length") > F.octet_length("body")),
            TRUNCATED_RESPONSE_ERROR,
        )
    )
    return lookup(
        resolved, bloom_prefilter(recorded, resolved, ["target"]), ["target"]
    ).select(
        "url",
        F.expr("convert_timezone('UTC', localtimestamp()) AS fetched_at"),
        "http_status",
        F.expr("string(NULL) AS content_type"),
        F.when(error.isNull(), F.col("body")).alias("content"),
        error.alias("error"),
    )


def fetch_from_queues(
    urls: Iterable[tuple[int, str]], fetch: Callable[[str], tuple], threads: int
) -> Iterator[tuple]:
    """Fetch (queue ID, URL) pairs with one in-flight request per queue. Idle threads take the next waiting queue."""
    queues = defaultdict(deque)
    for queue, url in urls:
        queues[queue].append(url)
    waiting, in_flight = deque(queues.values()), {}
    with ThreadPoolExecutor(threads) as pool:
        while waiting or in_flight:
            while waiting and len(in_flight) < threads:
                queue = waiting.popleft()
                in_flight[pool.submit(fetch, queue.popleft())] = queue
            for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                if queue := in_flight.pop(future):
                    waiting.append(queue)
                yield future.result()


class Client(HTTPRedirectHandler):
    """Fetches individual URLs. Also acts as a `urllib` handler to validate each request and control redirects."""

    def __init__(self, options: FetchOptions):
        self._options = options
        self._opener = build_opener(self, *options.handlers)

    def fetch(self, url: str) -> tuple:
        """Fetch a URL with retries and return a row matching `RESPONSE_SCHEMA`."""
        for attempt in range(self._options.retries + 1):
            *response, retry_delay = self._try(
                url, self._options.first_pause_seconds * 2**attempt
            )
            if retry_delay is None or attempt == self._options.retries:
                break
            time.sleep(min(retry_delay, _MAX_RETRY_DELAY_SECONDS))
        return url, datetime.now(timezone.utc).replace(tzinfo=None), *response

    def default_open(self, request) -> None:
        if request.type not in self._options.schemes:
            raise ValueError(f"the scheme {request.type} is not allowed")
        if request.type != "file" and not self._options.private_hosts:
            addresses = getaddrinfo(urlsplit(request.full_url).hostname, None)
            if not all(ip_address(address[4][0]).is_global for address in addresses):
                raise ValueError(f"the private host {request.host} is not allowed")

    def http_error_302(self, *_args) -> None:
        """Let redirects propagate as `HTTPError` so that `_open` can follow them."""

    http_error_301 = http_error_303 = http_error_307 = http_error_308 = http_error_302

    def _open(self, url: str):
        """Follow redirects and return the final response."""
        visited = set()
        deadline = time.monotonic() + self._options.redirect_seconds
        while url not in visited:
            visited.add(url)
            try:
                return self._opener.open(
                    _encode_idna_host(url), timeout=self._options.timeout_seconds
                )
            except HTTPError as exc:
                if (
                    exc.code not in REDIRECT_STATUS_CODES
                    or (location := exc.headers.get("Location")) is None
                ):
                    raise
                exc.close()
            if time.monotonic() > deadline:
                raise ValueError("the redirects did not end in time")
            # Headers are decoded as Latin-1 regardless of their actual encoding.
            url = normalize_url(quote(location, string.punctuation, "latin-1"), url)
            if url.lower().startswith("file:"):
                raise ValueError("a redirect cannot lead to a file")
        raise ValueError(REDIRECT_LOOP_ERROR)

    def _try(self, url: str, retry_delay: float) -> tuple:
        """Fetch once and return (status, content type, content, error, retry delay). A None delay means no retry."""
        try:
            with self._open(normalize_url(url)) as response:
                content = self._read(response).decode("utf-8", errors="replace")
                return (
                    response.status or 200,
                    response.headers.get("Content-Type"),
                    content,
                    None,
                    None,
                )
        except HTTPError as exc:
            retry_after = exc.headers.get("Retry-After", "")
            retry_delay = int(retry_after) if retry_after.isdecimal() else retry_delay
            return (
                exc.code,
                None,
                None,
                str(exc),
                retry_delay if exc.code == 429 or exc.code >= 500 else None,
            )
        except IncompleteRead:
            return None, None, None, TRUNCATED_RESPONSE_ERROR, retry_delay
        except (OSError, ValueError, HTTPException) as error:
            is_permanent = isinstance(
                getattr(error, "reason", error),
                (ValueError, gaierror, FileNotFoundError, str),
            )
            return (
                None,
                None,
                None,
                f"{type(error).__name__}: {error}",
                None if is_permanent else retry_delay,
            )

    def _read(self, response) -> bytearray:
        body = bytearray()
        limit = self._options.max_bytes or _MAX_VALUE_BYTES
        while chunk := response.read(_CHUNK_BYTES):
            body += chunk
            if len(body) > limit:
                raise ValueError(f"the answer is longer than {limit} bytes")
        content_length = response.headers.get("Content-Length", "")
        if content_length.isdecimal() and len(body) < int(content_length):
            raise IncompleteRead(b"")
        return body


def _resolve_allowed_url(
    raw_url: str, base_url: str, options: FetchOptions
) -> str | None:
    url = normalize_url(raw_url, base_url)
    scheme, authority, *_ = _URL_PARTS.match(url).groups()
    return url if scheme[:-1].lower() in options.schemes and authority else None


def _remove_dot_segments(path: str) -> str:
    first, *segments = path.split("/")
    resolved = []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment != ".":
            resolved.append(segment)
    return "/".join(
        [first, *resolved, ""] if path.endswith(("/.", "/..")) else [first, *resolved]
    )


def _encode_idna_host(url: str) -> str:
    """IDNA-encode a non-ASCII host for DNS lookup."""
    scheme, authority, path, query = _URL_PARTS.match(url).groups()
    host = unquote(authority[2:])
    return (
        url
        if host.isascii()
        else f"{scheme}//{host.encode('idna').decode()}{path}{query}"
    )
