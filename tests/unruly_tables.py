"""Generate random, synthetic edge-case input tables that guarantee little beyond valid keys and required columns."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from changescope.sources import schemas
from changescope.sources.inputs import table_path
from tests.builders import (
    RULES,
    at,
    day,
    make_landed_payload,
    outcome,
    run,
    make_observation,
    table,
)

DAY_OFFSETS = range(-70, 40)
REPO_NAMES = [
    "a/one",
    "A/One",
    "a/two",
    "b/three",
    "é/vier",
    "noslash",
    "c/d/e",
    "/lead",
    "z/ last ",
    "𝒳/wide",
    "\uffee/x",
]
REPO_IDS = [-5, 0, 1, 2, 3, 10, 2**40, 2**63 - 1]
ORDERS_SCHEMA = schemas.TableSchema(
    "orders",
    "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_orderstatus string, o_orderpriority string",
)

# Candidate values for each column, sampled as a repository changes over time.
DRIFT_VALUES_BY_COLUMN = {
    "repo_full_name": REPO_NAMES,
    "api_name": REPO_NAMES,
    "category": ["orchestration", "mcp-servers", "Mcp-Servers", "", None],
    "priority": ["high", "high", "normal", "HIGH", None],
    "license_spdx": ["MIT", "mit", "", None],
    "is_archived": [True, False, None],
    "is_fork": [True, False, None],
    "default_branch": ["main", "it's", None],
    "description": ["x", "x ", 'say "hi"\\', "tab\tline\n", "", None],
    "topics": [["a", "b"], ["b", "a", "a"], ["a,b"], ["c", None], [""], [], None],
    "repo_pushed_at": [
        at(-600),
        at(-400, 23.99),
        at(-200, 0),
        at(-170),
        at(-20),
        at(5),
        at(90),
        None,
    ],
    "latest_release_tag": [
        *(
            "v1.0.0",
            "1.0.1",
            "V1.1.0",
            "v2.0.0",
            "v2.0.0-rc.1",
            "x-1.2.3",
            "x-v1.2.4",
            "1.2.3.4.5.6",
        ),
        *("2026.1.1", "v1.0.99999999999", " v1.0.0", "", None),
    ],
    "latest_release_body": [
        *(
            "fine",
            "fix!: a",
            "top\r\n## Migration\r\n",
            "\n# migration\n# migration 2",
            "  * It NO LONGER works.  ",
        ),
        *("é" * 350 + " no longer available", "", None),
    ],
    "latest_release_published_at": [at(-3, 0.123456), at(20), None],
    "payload": [
        {},
        {"has_wiki": None},
        {"full_name": None},
        *({"parent": {"id": parent}} for parent in (*REPO_IDS[:5], 777)),
    ],
}


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    for repo_id in (*REPO_IDS, *REPO_IDS[:2], None):
        state = {
            column: rng.choice(options)
            for column, options in DRIFT_VALUES_BY_COLUMN.items()
        }
        stars = 0
        observation_rate = rng.choice([1, 0.97, 0.95, 0.3])
        for day_offset in DAY_OFFSETS:
            for column, options in DRIFT_VALUES_BY_COLUMN.items():
                if rng.random() < (0.3 if column == "latest_release_tag" else 0.05):
                    state[column] = rng.choice(options)
            stars += rng.choice([0, 0, 1, 1, -1, 2] * 4 + [400])
            if rng.random() < observation_rate and not -34 <= day_offset <= -26:
                rows.append(
                    make_observation(
                        repo_id,
                        day_offset,
                        stars=rng.choice([stars] * 20 + [None]),
                        **state,
                    )
                )
    rng.shuffle(rows)
    return [row | {"id": 3 * index - 50} for index, row in enumerate(rows)]


def _generate_landed_payloads(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(90):
        repo_payload = {
            "license": rng.choice([{"spdx_id": "MIT"}, None]),
            "archived": rng.choice([True, False, None]),
        }
        repo_payload |= {
            "topics": rng.choice(DRIFT_VALUES_BY_COLUMN["topics"]),
            "stargazers_count": rng.choice([5, "many", 2**31]),
        }
        release_payload = {
            "tag_name": rng.choice(DRIFT_VALUES_BY_COLUMN["latest_release_tag"]),
            "body": rng.choice(DRIFT_VALUES_BY_COLUMN["latest_release_body"]),
        }
        row = make_landed_payload(
            7 * index,
            rng.choice([*REPO_IDS, 99]),
            rng.choice([-80, -30, 0, 38, 39, 41, 42]),
            repo_payload,
            repo_full_name=rng.choice(REPO_NAMES),
            run_id=rng.choice([1, 900, 5000, None]),
            release_json=rng.choice(
                [json.dumps(release_payload, indent=1)] * 6 + ["{}", "null", "{", None]
            ),
        )
        invalid_fields = rng.choice(
            [{}] * 8 + [{"observed_at": None}, {"repo_json": "[]"}]
        )
        rows += [row | invalid_fields] * rng.choice([1, 1, 3])
    return rows


def write_edge_case_tables(spark: SparkSession, folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    choice = rng.choice
    names = [*REPO_NAMES, None]
    tags = DRIFT_VALUES_BY_COLUMN["latest_release_tag"]
    run_overrides = [
        {},
        {},
        {"finished_at": None},
        {"repos_failed": 2},
        {"rate_limit_hit": True},
        {"repos_succeeded": 12},
    ]
    statuses = ["ok", "failed", "skipped", "not_found", "OK"]
    order_times = [
        None,
        *(
            at(day_offset, hour).replace(tzinfo=None)
            for day_offset in range(30)
            for hour in (0, 23.9)
        ),
    ]
    rows_by_schema = {
        ORDERS_SCHEMA: [
            (
                index,
                choice([1, 2, None]),
                choice(order_times),
                choice(["O", None]),
                choice(["1", ""]),
            )
            for index in range(150)
        ],
        schemas.OBSERVATIONS: _generate_observations(rng),
        schemas.LANDED_PAYLOADS: _generate_landed_payloads(rng),
        schemas.RUNS: [
            run(choice([*DAY_OFFSETS, 39, 45]), run_id=index, **choice(run_overrides))
            for index in range(150)
        ],
        schemas.FETCH_OUTCOMES: [
            outcome(
                choice([1, 900, 5000]),
                choice(REPO_NAMES),
                choice(statuses),
                choice([38, 41, 42]),
                remaining=choice([50, 100, None]),
            )
            for _ in range(40)
        ],
        schemas.WATCHLIST: [
            (
                -index,
                choice([*names, " a/one\t", ""]),
                choice(DRIFT_VALUES_BY_COLUMN["category"]),
                choice(DRIFT_VALUES_BY_COLUMN["priority"]),
            )
            for index in range(25)
        ],
        schemas.RULES: [
            *RULES,
            ("Unsorted", "fix", None, ""),
            ("invalid", "(", "prose", "never compiles"),
        ],
        schemas.STATE_LOOKUPS: [
            (index, choice(names), choice([None, *map(day, range(-80, 50))]))
            for index in range(300)
        ],
        schemas.RELEASE_REVIEWS: [
            (
                index,
                choice(names),
                choice(tags),
                choice([True, False, None]),
                at(choice([1, 2])),
            )
            for index in range(200)
        ],
    }
    for schema, rows in rows_by_schema.items():
        pq.write_table(
            table(spark, schema.ddl, rows).toArrow(), table_path(str(folder), schema)
        )
    return str(folder)
