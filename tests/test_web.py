"""Test URL fetching. A stub handler returns synthetic portal responses, so no network access is needed."""

import time
from collections import Counter
from email.message import Message
from io import BytesIO
from threading import Lock
from urllib.request import HTTPHandler
from urllib.response import addinfourl

import pytest

from tests.tables import assert_same_rows, write_rows
from tideline.sources.web import (
    TRUNCATED_RESPONSE_ERROR,
    REDIRECT_LOOP_ERROR,
    Client,
    FetchOptions,
    fetch_urls,
    fetch_from_queues,
    replay_urls,
    normalize_url,
)

SITE = "http://portal.example"


class StubPortal(HTTPHandler):
    """HTTP handler that returns the given (status, headers, body) responses in order and records requested URLs."""

    def __init__(self, *responses: tuple[int, dict, bytes]):
        super().__init__()
        self.answers, self.asked = list(responses), []

    def http_open(self, request):
        self.asked.append(request.full_url.removeprefix(SITE))
        (status, header_fields, body), headers = self.answers.pop(0), Message()
        for name, value in header_fields.items():
            headers[name] = value
        response = addinfourl(BytesIO(body), headers, request.full_url, status)
        response.msg = "stub"
        return response

    def fetch(self, path: str = "/a.csv", **options) -> tuple:
        """Fetch `path`, assert that all stub responses were consumed, and return (status, content, error)."""
        client = Client(
            FetchOptions(
                private_hosts=True, first_pause_seconds=0, handlers=(self,), **options
            )
        )
        url, _, status, _, content, error = client.fetch(SITE + path)
        assert url == SITE + path and not self.answers
        return status, content, error


def test_urls_are_percent_encoded_once_and_redirects_are_followed():
    portal = StubPortal(
        (302, {"Location": "../new place.csv"}, b""), (200, {}, "é".encode())
    )
    assert portal.fetch("/old/données 1%20.csv?q=a b#top") == (200, "é", None)
    assert portal.asked == ["/old/donn%C3%A9es%201%20.csv?q=a%20b", "/new%20place.csv"]
    assert (
        normalize_url("HTTP://a.example/{b}|\t/../?") == "HTTP://a.example/{b}|%09/../?"
    )


def test_non_ascii_host_is_idna_encoded():
    portal = StubPortal((200, {}, b""))
    Client(FetchOptions(private_hosts=True, handlers=(portal,))).fetch(
        "http://münchen.example/a"
    )
    assert portal.asked == ["http://xn--mnchen-3ya.example/a"]


@pytest.mark.parametrize(
    ("location", "expected"),
    [
        ("g", "http://a/b/c/g"),
        ("", "http://a/b/c/d?q"),
        ("?y#s", "http://a/b/c/d?y"),
        ("..", "http://a/b/"),
        ("../../../g/.", "http://a/g/"),
        ("g//h?", "http://a/b/c/g//h?"),
        ("//g", "http://g"),
        ("https://g/x/../y", "https://g/y"),
    ],
)
def test_redirect_location_is_resolved_against_request_url(location, expected):
    assert normalize_url(location, "http://a/b/c/d?q") == expected


def test_redirects_are_followed_unless_they_loop_time_out_or_target_a_file():
    redirects = [(302, {"Location": f"/{index}"}, b"") for index in range(40)]
    assert StubPortal(*redirects, (200, {}, b"id")).fetch() == (200, "id", None)
    assert REDIRECT_LOOP_ERROR in StubPortal(*redirects, redirects[3]).fetch()[2]
    assert (
        "did not end in time" in StubPortal(redirects[0]).fetch(redirect_seconds=0)[2]
    )
    assert (
        "cannot lead to a file"
        in StubPortal((302, {"Location": "file:///a"}, b"")).fetch(
            schemes=("http", "file")
        )[2]
    )


def test_only_transient_failures_are_retried():
    truncated = (200, {"Content-Length": "9"}, b"id")
    rate_limited = (429, {"Retry-After": "0"}, b"")
    assert StubPortal((400, {}, b"")).fetch() == (400, None, "HTTP Error 400: stub")
    assert StubPortal(rate_limited, truncated, (200, {}, b"id")).fetch() == (
        200,
        "id",
        None,
    )
    assert StubPortal(*[(503, {}, b"")] * 3).fetch()[:2] == (503, None)
    assert StubPortal(truncated).fetch(retries=0) == (
        None,
        None,
        TRUNCATED_RESPONSE_ERROR,
    )


def test_response_size_is_unlimited_unless_max_bytes_is_set():
    large_response = (200, {}, bytes(257 * 2**20))
    assert len(StubPortal(large_response).fetch()[1]) == 257 * 2**20
    assert "longer than 3 bytes" in StubPortal(large_response).fetch(max_bytes=3)[2]


def test_redirect_to_disallowed_scheme_is_rejected():
    assert (
        "scheme ftp is not allowed"
        in StubPortal((301, {"Location": "ftp://portal.example/a"}, b"")).fetch()[2]
    )


@pytest.mark.parametrize(
    ("url", "error"),
    [("file:///a", "scheme file"), ("http://127.0.0.1/a", "private host")],
)
def test_disallowed_urls_produce_error_rows(spark, url, error):
    response = fetch_urls(
        spark.sql("SELECT ? AS url", [url]), FetchOptions(tasks=1)
    ).first()
    assert response.content is None and error in response.error


def test_each_queue_fetches_serially_without_blocking_other_queues():
    in_flight = Counter()
    max_in_flight = Counter()
    lock = Lock()

    def fetch(url: str) -> str:
        with lock:
            in_flight[url] += 1
            max_in_flight[url] = max(max_in_flight[url], in_flight[url])
        time.sleep(0.5 if url == "slow" else 0.001)
        with lock:
            in_flight[url] -= 1
        return url

    responses = list(
        fetch_from_queues(
            [(0, "slow")] * 2 + [(1, "quick"), (2, "brisk")] * 10, fetch, threads=2
        )
    )
    assert (
        len(responses) == 22
        and responses[-1] == "slow"
        and set(max_in_flight.values()) == {1}
    )


def test_replay_urls_uses_recorded_responses(spark, tmp_path):
    responses = {
        "/a%20b": {"http_status": 301, "location": "sub/c#part"},
        "/sub/c": {"http_status": 307, "location": "../é"},
        "/%C3%A9": {"http_status": 200, "content_length": 2, "body": "é"},
        "/cut": {"http_status": 200, "content_length": 3, "body": "é"},
        "/loop": {"http_status": 302, "location": "loop"},
        "/gone": {"http_status": 404, "body": "sorry"},
        **{
            f"/{index}": {"http_status": 308, "location": str(index + 1)}
            for index in range(40)
        },
        "/40": {"http_status": 200, "body": "far"},
    }
    write_rows(
        tmp_path / "answers",
        "portal_answers",
        [{"url": SITE + path, **row} for path, row in responses.items()],
    )
    paths = ["/a b", "/cut", "/loop", "/gone", "/new", "/0"]
    urls_df = spark.sql("SELECT explode(?) AS url", [[SITE + path for path in paths]])
    replayed_df = replay_urls(
        urls_df, FetchOptions(), spark.read.parquet(str(tmp_path / "answers"))
    )
    errors = [
        TRUNCATED_RESPONSE_ERROR,
        REDIRECT_LOOP_ERROR,
        "HTTP Error 404",
        "no answer",
    ]
    expected = [("é", None), ("far", None), *((None, error) for error in errors)]
    assert_same_rows(replayed_df.select("content", "error"), expected)
