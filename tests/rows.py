"""Factories for single input rows with sensible defaults. The portal and repo names are fictional."""

from tests.tables import at

REPO = "town/site"


def make_request(
    req_id: int, kind: str, branch: str | None = None, **overrides
) -> dict:
    return {
        "request_id": req_id,
        "requested_at": at(req_id),
        "kind": kind,
        "repo": REPO,
        "branch": branch,
        **overrides,
    }


def dataset(dataset_id: int, **settings) -> dict:
    return {
        "dataset_id": dataset_id,
        "source_url": "https://portal.example/parks",
        "repo": "town/data",
        "branch": "main",
        "data_dir": f"set{dataset_id}",
        "file_prefix": "parks_",
        "pointer_template": '{"fileName": "$filename"}\n',
        **settings,
    }


def make_resource(name: str, last_updated: str | None = "2020-11-24") -> dict:
    return {
        "url": f"https://portal.example/{name}",
        "data_last_updated": last_updated,
        "format": "CSV",
    }


def make_poll(
    poll_id: int, dataset_id: int, body: str | None, http_status: int = 200
) -> dict:
    timestamps = {"polled_at": at(poll_id), "landed_at": at(poll_id)}
    return {
        "poll_id": poll_id,
        "dataset_id": dataset_id,
        "http_status": http_status,
        "body": body,
        **timestamps,
    }


def make_download(
    download_id: int, resource_name: str, content: str | None, http_status: int = 200
) -> dict:
    return {
        "download_id": download_id,
        "url": make_resource(resource_name)["url"],
        "fetched_at": at(30),
        "http_status": http_status,
        "content": content,
    }
