"""Detect structural faults in chat transcripts and repair them with minimum-cost edits.

Each conversation is repaired by one task after a single shuffle (see :mod:`edit_trails`). Very long conversations are
sorted across the cluster and split into parts. Each part is solved for every possible entry state, and those small
results determine the states at the part boundaries. The parts are then repaired independently, which gives the same
result as repairing the whole conversation at once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changescope.llm import edit_trails as trails
from changescope.llm.edit_trails import EditCosts
from changescope.llm.frames import map_groups, sanitize_utf8
from changescope.operators.keyed import union_all
from changescope.operators.ranking import number_rows
from changescope.operators.skew import salted_join
from changescope.sources.scratch import materialize

REPAIR_METRICS = ("gaps", *trails.FAULTS, "illegal", "cost")

_ORDER = ["turn", "role", "text"]
_PART_KEY = ["conv", "part"]
_WHITE_SPACE = " \t\n\x0b\f\r"
_VALID_TRANSITIONS = ("su", "ua", "au")
_NEIGHBOUR_SCHEMA = "struct<turn: long, role: string>"
_ROUTE_SCHEMA = (
    f"struct<n_parts: long, entry: int, exit: int, previous: {_NEIGHBOUR_SCHEMA}>"
)
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in REPAIR_METRICS) + ", audit string"
)


def _get_roles_and_faults(messages: list[dict]) -> list[tuple[str, str | None]]:
    """Return each message's role initial and first fault, the only features that affect the choice of edits."""
    roles_and_faults, seen = [], set()
    for message in messages:
        dedup_key = (message["role"], message["text"])
        last_char = message["text"].rstrip(_WHITE_SPACE)[-1:]
        if not last_char:
            fault = trails.BLANK
        elif dedup_key in seen or message["is_repeat"]:
            fault = trails.DUPLICATE
        else:
            fault = None if last_char in ".!?" else trails.TRUNCATED
        seen.add(dedup_key)
        roles_and_faults.append((message["role"][:1], fault))
    return roles_and_faults


def _apply_edits(messages: list[dict], audit: str, state: int) -> Iterator[dict]:
    message_iter = iter(messages)
    for edit in audit:
        message = (
            {"turn": None, "text": ""} if edit == trails.INSERT else next(message_iter)
        )
        if edit != trails.DELETE:
            role = (
                message["role"] if edit == trails.KEEP else trails.EXPECTED_ROLE[state]
            )
            state = trails.NEXT_STATE[state, role[0]]
            yield {"turn": message["turn"], "role": role, "text": message["text"]}


def _repair_part(rows: Iterator[dict], costs: EditCosts) -> Iterator[dict]:
    messages = list(rows)
    roles_and_faults = _get_roles_and_faults(messages)
    route = messages[0]["route"]
    paths = trails.find_min_cost_paths(
        roles_and_faults, route["entry"] if route else trails.START, costs
    )
    if route is None:
        entry_state, exit_state = trails.find_min_cost_route(
            [[trails.sort_exits_by_audit(paths)]], costs
        )
        route = {
            "n_parts": 1,
            "entry": entry_state,
            "exit": exit_state,
            "previous": None,
        }
    cost, edit_path = paths[route["exit"]]
    n_closing_inserts = (
        trails.CLOSING_INSERTS[route["exit"]]
        if messages[0]["part"] == route["n_parts"] - 1
        else 0
    )
    audit = str(edit_path) + trails.INSERT * n_closing_inserts
    adjacent_pairs = list(pairwise(filter(None, [route["previous"], *messages])))
    fault_counts = Counter(fault for _, fault in roles_and_faults)
    yield {
        "n_parts": route["n_parts"],
        "gaps": sum(
            max(b["turn"] - a["turn"] - 1, 0)
            for a, b in adjacent_pairs
            if a["turn"] is not None
        ),
        **{fault: fault_counts[fault] for fault in trails.FAULTS},
        "illegal": sum(
            a["role"][:1] + b["role"][:1] not in _VALID_TRANSITIONS
            for a, b in adjacent_pairs
        ),
        "cost": cost + n_closing_inserts * costs.insert,
        "audit": audit,
        "messages": list(_apply_edits(messages, audit, route["entry"])),
    }


def _compute_part_transitions(rows: Iterator[dict], costs: EditCosts) -> Iterator[dict]:
    messages = list(rows)
    roles_and_faults = _get_roles_and_faults(messages)
    exits = [
        trails.sort_exits_by_audit(
            trails.find_min_cost_paths(roles_and_faults, state, costs)
        )
        for state in trails.STATES
    ]
    yield {"exits": exits, "last": messages[-1]}


def _route_parts(rows: Iterator[dict], costs: EditCosts) -> Iterator[dict]:
    exits, last_messages = zip(*((row["exits"], row["last"]) for row in rows))
    for part, (entry_state, exit_state) in enumerate(
        pairwise(trails.find_min_cost_route(exits, costs))
    ):
        previous = last_messages[part - 1] if part else None
        yield {
            "part": part,
            "route": {
                "n_parts": len(exits),
                "entry": entry_state,
                "exit": exit_state,
                "previous": previous,
            },
        }


def _split_into_parts(rows: DataFrame, costs: EditCosts, part_rows: int) -> DataFrame:
    """Add each message's ``part``, that part's ``route``, and an ``is_repeat`` flag for duplicates of earlier messages."""
    numbered = number_rows(rows, _ORDER, "place", within=["conv"]).selectExpr(
        "*",
        f"(place - 1) div {part_rows} AS part",
        "struct(conv, role, unhex(sha2(text, 256)) AS text) AS content",
    )
    numbered = materialize(numbered, "long-conversations")
    duplicates = numbered.groupBy("content").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    duplicates = materialize(duplicates.filter("copies > 1"), "repeated-messages")
    flagged = salted_join(numbered, duplicates, ["content"], "place").withColumn(
        "is_repeat", F.expr("place > first")
    )
    flagged = flagged.select(*_PART_KEY, *_ORDER, "is_repeat")
    output_schema = f"exits array<array<array<long>>>, last {_NEIGHBOUR_SCHEMA}"
    transitions = map_groups(
        flagged,
        _PART_KEY,
        _ORDER,
        partial(_compute_part_transitions, costs=costs),
        output_schema,
    )
    routes = map_groups(
        transitions,
        ["conv"],
        ["part"],
        partial(_route_parts, costs=costs),
        f"part long, route {_ROUTE_SCHEMA}",
    )
    return flagged.join(materialize(routes, "routes"), _PART_KEY)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_rows: int = 16_384,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Repair every conversation, returning one row per ``part`` of up to ``part_rows`` messages (usually just one).

    Each row has the id, a zero-based ``part``, ``n_parts``, the repaired ``messages`` as ``(turn, role, text)``, the
    repair ``cost``, and the ``audit`` string: one letter per edit for Keep, Rerole, Delete and Insert. It also counts
    missing turn numbers (``gaps``), ``illegal`` role transitions, and each message's first fault among ``blank``,
    ``duplicate`` (same role and text as an earlier message) and ``truncated`` (no closing ``.``, ``!`` or ``?``). Blank
    and duplicate messages are always deleted. Inserted messages have empty text and a null turn. Roles are identified
    by their first letter.

    Messages are ordered by turn (nulls first), then role, then text. Among equal-cost repairs, the one with the
    smallest audit string is chosen. A null role or text is treated as a single space, and rows with a null id form one
    conversation. Repeated rows count as duplicates. Texts are compared in full regardless of length. Empty input gives
    an empty result, and other columns are ignored. ``part_rows`` bounds task memory and does not affect the repairs.
    """
    if part_rows < 1:
        raise ValueError("part_rows must be positive")
    rows = turns.select(
        F.struct(F.col(id_col).alias("id")).alias("conv"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(sanitize_utf8(role_col), F.lit(" ")).alias("role"),
        F.coalesce(sanitize_utf8(text_col), F.lit(" ")).alias("text"),
    )
    single_part_exprs = [
        "0L AS part",
        "false AS is_repeat",
        f"CAST(NULL AS {_ROUTE_SCHEMA}) AS route",
    ]
    long_conv_ids = materialize(
        rows.groupBy("conv").count().filter(F.col("count") > part_rows).drop("count"),
        "long-ids",
    )
    if long_conv_ids.isEmpty():
        parts = rows.selectExpr("*", *single_part_exprs)
    else:
        salted = rows.withColumn("spread", F.xxhash64(*_ORDER))
        short, long = (
            salted_join(salted, long_conv_ids, ["conv"], "spread", how).drop("spread")
            for how in ("anti", "semi")
        )
        parts = union_all(
            [
                short.selectExpr("*", *single_part_exprs),
                _split_into_parts(long, costs, part_rows),
            ]
        )
    output_schema = f"n_parts long, {_METRICS_SCHEMA}, messages array<struct<turn: long, role: string, text: string>>"
    repaired = map_groups(
        parts, _PART_KEY, _ORDER, partial(_repair_part, costs=costs), output_schema
    )
    return repaired.select(F.col("conv.id").alias(id_col), *repaired.columns[1:])


def _merge_parts(parts: Iterator[dict]) -> Iterator[dict]:
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for part in parts:
        totals.update({name: part[name] for name in REPAIR_METRICS})
        audits.append(part["audit"])
        if part["transcript"]:
            digest.update(separator + part["transcript"].encode())
            separator = b"\n"
    yield {
        **totals,
        "audit": "".join(audits),
        "repaired_sha256": part["sha256"] or digest.hexdigest(),
    }


def summarize_repairs(parts: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Aggregate the output of :func:`repair_conversations` to one row per conversation.

    Each row has the fault counts, cost, audit and ``repaired_sha256``, the hash of the repaired ``role:text`` lines.
    Text is only shuffled for multi-part conversations. SHA-256 cannot be computed in parallel, so their parts are
    streamed sequentially through a single task.
    """
    transcript_expr = r"array_join(transform(messages, message -> message.role || ':' || message.text), '\n')"
    projected = parts.selectExpr(
        "* EXCEPT (messages)",
        f"if(n_parts = 1, sha2({transcript_expr}, 256), NULL) AS sha256",
        f"if(n_parts > 1, {transcript_expr}, NULL) AS transcript",
    )
    return map_groups(
        projected,
        [id_col],
        ["part"],
        _merge_parts,
        f"{_METRICS_SCHEMA}, repaired_sha256 string",
    )
