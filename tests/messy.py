"""Generate random test tables with name collisions, timestamp ties, gaps, cycles, nulls and duplicate rows.

All data is synthetic, including the malformed JSON and base64.
"""

import base64
import json
from random import Random

from tests.tables import StoreBuilder, at, make_catalog_json, sha

REPOS = ["ann/park", "bob/park", "cat/park", "ann/tram", "solo"]
BRANCHES = ["main", "dev", "Dev", "fix/1"]
NEW_BRANCHES = ["n1", "n2", "n3"]
PATHS = [
    "a",
    "a/b",
    "a/b/c.TXT",
    "a/b/d.md",
    "d1/x",
    "d10/x",
    "/lead",
    "tail/",
    "two//slashes",
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
RELEASE_PATHS = [
    "data/latest.json",
    "other/latest.json",
    "data/p_2025_04_07.csv",
    "data/p_2025_4_7.csv",
    "data/p_2025_05_01.csv",
    "data/p_ 2024_12_31\t.csv",
    "data/p_2025_13_45.csv",
    "data/p_2025-06-01.csv",
    "data/p_12025_06_01.csv",
    "other/p_2025_04_07.csv",
    "other/p_0001_1_1.csv",
]
CONTENTS = [
    "",
    "\n",
    "h\n1\n2\n",
    "h\r\n2\r\n1\r",
    "\N{ZERO WIDTH NO-BREAK SPACE}h\n1\n1\n\n3",
    "g\né\r\r\n\U0001f600",
    '{"fileName": "p_2025_04_07.csv"}',
    '{"fileName": "p_2025_05_01.csv"} and more',
    '{"fileName": 7}',
    '{"fileName": "p_ 2024_12_31\t.csv"}',
]
NEW_CONTENTS = ["one", "two", "", "h\n1\n2\n"]
DATES = [
    "2025-04-07",
    "2025-4-7",
    "2025-05-01",
    " 2024-12-31\t",
    "2025-13-45",
    "2025-06-02",
    "2025-06-09",
    "\N{NO-BREAK SPACE}0000-1-1",
]
BAD_DATES = [None, "", "Nov 24, 2020", "2025-04-07\x85", 20250407]
CSV_URLS = ["http://x/a.csv", "http://x/b.csv", 'http://x/"q"\\.csv']
NON_CSV_URLS = [
    "http://x/a.CSV",
    "http://x/a.csv?dl=1",
    "http://x/a.csv ",
    "http://x/a.pdf",
]
MALFORMED_CATALOGS = [
    None,
    "",
    "null",
    "{}",
    "<html>",
    '{"result": {"resources": null}}',
    '{"result": {"resources": [7]}}',
    '{"result": {"resources": {"url": "http://x/a.csv"}}}',
    '{"result": {"resources": []}} trailing',
    "{'result': {'resources': []}}",
    '[{"result": {"resources": []}}]',
    '{"result": {"resources": []}, "cut": ',
]
TEMPLATES = ['{"fileName": "$filename"}', "$0 \\ $filename and $filename", "fixed"]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = _generate_store(rng)
    log_tables = {
        "catalog_polls": _polls(rng),
        "downloads": _generate_downloads(rng),
        "file_changes": tables["file_changes"],
        "read_requests": _generate_read_requests(rng, tables["commits"]),
        "write_requests": _generate_write_requests(rng),
        "branch_requests": _generate_branch_requests(rng),
        "content_responses": _generate_responses(rng),
    }
    for rows in log_tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    return {**tables, **log_tables, "datasets": _generate_datasets(rng)}


def _choose_with_edge_cases(
    rng: Random, common_values: list, edge_cases: list, edge_case_rate: float = 0.1
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else common_values)


def _generate_store(rng: Random) -> dict[str, list[dict]]:
    store = StoreBuilder()
    for repo, default_branch in zip(
        [*REPOS[1:], "ann/empty", REPOS[0]],
        ["main", "gone", "dev", "main", "main", "main"],
    ):
        store.repo(repo, default_branch)
    files_by_branch: dict[tuple[str, str], dict[str, str]] = {}
    for _ in range(260):
        repo, branch = _choose_with_edge_cases(
            rng, REPOS, REPOS[:1], 0.3
        ), _choose_with_edge_cases(rng, BRANCHES, ["main"], 0.4)
        candidate_bases = [key for key in files_by_branch if key[0].endswith(repo[-4:])]
        if (
            (repo, branch) not in files_by_branch
            and candidate_bases
            and rng.random() < 0.85
        ):
            base_repo, base_branch = rng.choice(candidate_bases)
            store.branch(
                repo, branch, base_branch, None if base_repo == repo else base_repo
            )
            files_by_branch[repo, branch] = dict(
                files_by_branch[base_repo, base_branch]
            )
            continue
        files = files_by_branch.setdefault((repo, branch), {})
        edits = {
            rng.choice(PATHS + RELEASE_PATHS): _choose_with_edge_cases(
                rng, CONTENTS, [None], 0.2
            )
            for _ in range(rng.randrange(5))
        }
        if (old_path := rng.choice(PATHS)) in files:
            edits.update({old_path: None, rng.choice(PATHS): files[old_path]})
        store.commit(
            repo,
            branch,
            edits,
            author_date=at(-1440 * rng.randrange(-20, 200)),
            author_name=rng.choice([None, "Ann"]),
        )
        store.commits[-1]["seq"] += _choose_with_edge_cases(
            rng, [0], [1, 70, 5000, 300_000]
        )
        files_by_branch[repo, branch] = {
            path: text for path, text in {**files, **edits}.items() if text is not None
        }

    for repo in REPOS:
        commit_ids = [row["commit_id"] for row in store.commits if row["repo"] == repo]
        for tag in ["v1.9", "v1.10", "v2", "v3", "v4", "dev", rng.choice(commit_ids)]:
            store.tag(repo, tag, _choose_with_edge_cases(rng, commit_ids, ["lost"]))

    tables = store.tables()
    tables["commits"] = [row for row in store.commits if rng.random() > 0.03]
    for row in rng.sample(tables["commits"], 14):
        row[rng.choice(["parent_id", "commit_id"])] = rng.choice(
            store.history(row["repo"], row["branch"])
        )["commit_id"]
    for row in tables["file_changes"]:
        if row["commit_id"].endswith("7"):
            row["size"] = None
    missing_blob, binary_blob, truncated_blob = rng.sample(tables["blobs"], 3)
    tables["blobs"].remove(missing_blob)
    tables["blobs"].append({"blob_sha": sha("unused"), "size": 6, "content": "unused"})
    binary_blob["content"], truncated_blob["content"] = None, "cut"
    return tables


def _generate_datasets(rng: Random) -> list[dict]:
    return [
        {
            "dataset_id": dataset_id,
            "source_url": rng.choice(
                ["https://one.example/", "https://two.example", "no-scheme/"]
            )
            + str(rng.randrange(9)),
            "repo": _choose_with_edge_cases(rng, REPOS[:2], ["nobody/park"]),
            "branch": _choose_with_edge_cases(rng, BRANCHES[:2], ["gone"]),
            "data_dir": rng.choice(["data", "data", "other"]),
            "file_prefix": rng.choice(["p_", "p_", "p_ ", "p_1", "q-"]),
            "pointer_template": rng.choice(TEMPLATES),
        }
        for dataset_id in range(1, 41)
    ]


def _generate_resource(rng: Random, urls: list[str]) -> dict | None:
    resource = {
        "id": rng.choice(["r1", "r2", "r3", None, 4]),
        "url": _choose_with_edge_cases(rng, urls, [None], 0.03),
        "data_last_updated": _choose_with_edge_cases(rng, DATES, BAD_DATES),
        "size": rng.choice([6, "6", 0, "06", -6, 6.5, "6 kB", "9" * 19, None]),
        "format": rng.choice(["CSV", " csv", "PDF", "", None]),
        rng.choice(["extra", "Extra", 'a."b']): rng.choice(
            [True, None, 1.5, "12", "true", [1], {"url": 'x\\"'}]
        ),
    }
    return _choose_with_edge_cases(rng, [resource], [None, {}], 0.03)


def _polls(rng: Random) -> list[dict]:
    polls = []
    for poll_id in rng.sample(range(1000), 260):
        dataset_id = _choose_with_edge_cases(rng, list(range(3, 44)), [3], 0.3)
        csv_urls = (
            CSV_URLS
            if dataset_id < 30
            else [f"http://x/{dataset_id + rng.randrange(2)}.csv"]
        )
        resources = [
            _generate_resource(rng, csv_urls)
            for _ in range(_choose_with_edge_cases(rng, [1], [0, 2, 3], 0.25))
        ]
        resources += [
            _generate_resource(rng, NON_CSV_URLS) for _ in range(rng.randrange(3))
        ]
        rng.shuffle(resources)
        offset_minutes = (
            1440 * rng.choice([0, 6, 70])
            + 20 * rng.randrange(12)
            + rng.choice([0, 0, 1e-6])
        )
        polls.append(
            {
                "poll_id": poll_id,
                "dataset_id": dataset_id,
                "polled_at": at(offset_minutes),
                "landed_at": at(offset_minutes + rng.randrange(200_000)),
                "http_status": _choose_with_edge_cases(
                    rng, [200, 299], [None, 199, 300, 500]
                ),
                "body": _choose_with_edge_cases(
                    rng, [make_catalog_json(*resources)], MALFORMED_CATALOGS, 0.12
                ),
            }
        )
    return polls


def _generate_downloads(rng: Random) -> list[dict]:
    return [
        {
            "download_id": download_id,
            "url": rng.choice(CSV_URLS),
            "fetched_at": at(
                1440 * rng.choice([0, 6, 70])
                + 20 * rng.randrange(14)
                + rng.choice([0, 0, 1e-6])
            ),
            "http_status": _choose_with_edge_cases(rng, [200], [None, 404], 0.3),
            "content_type": rng.choice(
                ["text/csv", "text/csv", None, "Text/HTML; charset=utf-8"]
            ),
            "content": _choose_with_edge_cases(rng, [*CONTENTS[:6], "fresh"], [None]),
        }
        for download_id in rng.sample(range(1000), 70)
    ]


def _requests(rng: Random, count: int, kinds: list[str]) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": at(3 * rng.randrange(60)),
            "kind": _choose_with_edge_cases(rng, kinds, ["unknown"], 0.02),
            "repo": _choose_with_edge_cases(
                rng, REPOS[:2], [*REPOS, "Ann/park", "ann/empty"], 0.3
            ),
        }
        for request_id in rng.sample(range(1000), count)
    ]


def _generate_read_requests(rng: Random, commits: list[dict]) -> list[dict]:
    requests = _requests(
        rng, 600, ["file", "dir", "dir", "last_commit", "branch_ref", "branches"]
    )
    for request in requests:
        commit_ids = [
            row["commit_id"] for row in commits if row["repo"] == request["repo"]
        ] or ["c1"]
        request["ref"] = _choose_with_edge_cases(
            rng, [None, "", "v2", "v1.9", *BRANCHES], commit_ids, 0.5
        )
        request["path"] = _choose_with_edge_cases(
            rng, PATHS, [None, "", "/", "a/", "d1", "two", "two/", "tail", "data"], 0.4
        )
    return requests


def _generate_write_requests(rng: Random) -> list[dict]:
    def generate_file_entry() -> dict:
        return {
            "path": _choose_with_edge_cases(
                rng, ["a", "a/b", "new"], [None, "", *PATHS, *RELEASE_PATHS], 0.4
            ),
            "content": _choose_with_edge_cases(rng, NEW_CONTENTS, [None], 0.06),
            "operation": rng.choice([None, None, "delete", "DELETE"]),
        }

    requests = _requests(rng, 700, ["create", "update", "update", "delete", "commit"])
    for request in requests:
        request.update(
            generate_file_entry(),
            branch=_choose_with_edge_cases(
                rng, ["main", "dev", *NEW_BRANCHES], [None, ""], 0.04
            ),
            message=rng.choice([None, "please"]),
            author_name=rng.choice([None, "Ann", "Bob", "Cat", "Dan"]),
            sha=_choose_with_edge_cases(
                rng,
                [sha(text) for text in NEW_CONTENTS],
                [None, "", sha("one").upper(), *map(sha, CONTENTS)],
                0.3,
            ),
            files=_choose_with_edge_cases(
                rng,
                [[generate_file_entry() for _ in range(rng.randrange(1, 4))]],
                [None, [], [None]],
            ),
        )
    return requests


def _generate_branch_requests(rng: Random) -> list[dict]:
    requests = _requests(rng, 260, ["create", "create", "delete", "pull", "pull"])
    for request in requests:
        request.update(
            branch=_choose_with_edge_cases(rng, BRANCHES + NEW_BRANCHES, [None, ""]),
            base_branch=_choose_with_edge_cases(
                rng, BRANCHES[:2] + NEW_BRANCHES, [None, "", "v2"]
            ),
            issuer=_choose_with_edge_cases(rng, ["ann", "bob", "cat"], [None, "zed"]),
            title=rng.choice([None, 'say "hi"']),
        )
    return requests


def _generate_responses(rng: Random) -> list[dict]:
    raw_payloads = [text.encode() for text in CONTENTS] + [
        b"\xff",
        b"a\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x90\x80a",
        b"x" * 200,
    ]
    encoded_payloads = [
        base64.encodebytes(payload).decode() for payload in raw_payloads
    ] + ["YQ", "Y Q==", "!!!!", "YQ==YQ==", "YW\r\nJj"]
    edge_case_bodies = [
        None,
        "[]",
        '{"content": 5}',
        '{"content": null}',
        '{"content": "YQ==',
        '{"content": "YQ=="}}',
        '{"message": "not found"}',
    ]
    return [
        {
            "response_id": response_id,
            "fetched_at": at(rng.randrange(20)),
            "repo": rng.choice(REPOS[:2]),
            "ref": rng.choice([None, "", "main"]),
            "path": rng.choice(PATHS[:4]),
            "http_status": rng.choice([200, 200, 200, 404, 500, None]),
            "body": _choose_with_edge_cases(
                rng,
                [
                    json.dumps(
                        {
                            "sha": f"s{response_id}",
                            "content": rng.choice(encoded_payloads),
                        }
                    ),
                    '{"message": "Not Found"}',
                ],
                edge_case_bodies,
            ),
        }
        for response_id in range(300)
    ]
