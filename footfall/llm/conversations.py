"""Repair conversation structure so that roles alternate and blank or duplicate turns are dropped.

Conversations are repaired in parts of bounded size, and nearly all fit in a single part. Longer
ones are split using a distributed sort. Each part first computes its transition costs between all
pairs of states, and a pass over these small matrices selects the states at the part boundaries.
Each part then finds its edits independently; the result is identical to an unsplit repair.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm import edit_paths
from footfall.llm.edit_paths import EditCosts, Transition, PathFinder
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

PART_BYTES = 2**21
REPAIR_METRICS = ("gaps", *edit_paths.FAULTS, "illegal", "cost")

_TURN_BYTES = 256
_MAX_LONG = 2**63 - 1
_WHITE_SPACE, _SENTENCE_ENDS = " \t\n\v\f\r", (".", "!", "?")
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_PART, _ORDER = ["conv_id", "part"], ["turn", "role", "text"]
_METRIC_FIELDS = ", ".join(f"{name} bigint" for name in REPAIR_METRICS)
_MESSAGES_TYPE = "array<struct<turn: bigint, role: string, text: string>>"
_LAST_TURN_TYPE = "struct<turn: bigint, role: string>"
_TRANSITION_MATRIX_TYPE = "array<array<struct<cost: bigint, label: int, state: int>>>"
# A part's entry and exit states, and the preceding turn. The last part has no fixed exit state.
_ROUTE_TYPE = f"struct<entry: int, exit: int, before: {_LAST_TURN_TYPE}>"
_SINGLE_PART_ROUTE = {"entry": edit_paths.START, "exit": None, "before": None}

Rows = Iterable[dict]


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair turns (``conv_id``, ``turn``, ``role``, ``text``) and return one row per ``part``.

    Ordered by ``part``, ``messages`` forms the repaired conversation and ``audit`` holds one letter
    per edit: K (keep), R (reassign role), D (delete), I (insert). Cost ties are broken by the ASCII
    order of the audit string. Inserted messages have a null turn and empty text.

    Each turn is counted under its first matching fault: ``blank`` (whitespace only), ``duplicate``
    (role and text seen before) or ``truncated`` (not ending in ``.``, ``!`` or ``?``). Blank and
    duplicate turns are deleted. Roles are matched by first letter. ``gaps`` counts missing turn
    numbers and ``illegal`` counts invalid role transitions, both before repair. These metrics and
    ``cost`` are additive across parts.

    A null role or text becomes a single space. Null turns sort first, and ties are broken by role
    and text. Rows with a null ``conv_id`` are dropped. Texts are compared in full, regardless of
    length. Empty input produces no rows, and extra columns are ignored.
    """
    cleaned = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        *(
            f"make_valid_utf8(coalesce(string({name}), ' ')) AS {name}"
            for name in ("role", "text")
        ),
    ).where("conv_id IS NOT NULL")
    oversized = materialize(
        cleaned.groupBy("conv_id")
        .agg(
            expr(f"sum(octet_length(text) + {_TURN_BYTES}) AS size"),
            expr("count(*) AS n"),
        )
        .where(f"size > {part_bytes:d} AND n > 1")
        .selectExpr("conv_id", f"ceil(n / size * {part_bytes:d}) AS part_rows")
    )
    routed_turns = join_lookup(cleaned, oversized, ["conv_id"], "left_anti").selectExpr(
        "*",
        "0L AS part",
        "false AS seen_before",
        f"CAST(NULL AS {_ROUTE_TYPE}) AS route",
    )
    if not oversized.isEmpty():
        split_turns = _split_into_parts(join_lookup(cleaned, oversized, ["conv_id"]))
        routed_turns = routed_turns.unionByName(
            join_lookup(split_turns, _compute_routes(split_turns, costs), _PART)
        )
    repair = partial(_repair_part, costs=costs, finder=PathFinder(costs.moves))
    fields = f"{_METRIC_FIELDS}, audit string, messages {_MESSAGES_TYPE}"
    return _map_sorted_groups(routed_turns, _PART, _ORDER, repair, fields)


def summarise_repairs(parts: DataFrame) -> DataFrame:
    """Return one row per repaired conversation with its metrics, audit and ``repaired_sha256``.

    The digest covers the ``role:text`` lines and is computed incrementally, one part at a time.
    """
    lines_expr = "transform(messages, m -> concat(m.role, ':', m.text))"
    serialised = parts.selectExpr(
        *_PART, *REPAIR_METRICS, "audit", f"array_join({lines_expr}, '\\n') AS lines"
    )
    fields = f"{_METRIC_FIELDS}, audit string, repaired_sha256 string"
    return _map_sorted_groups(
        serialised, ["conv_id"], ["part"], _summarise_conversation, fields
    )


def _split_into_parts(turns: DataFrame) -> DataFrame:
    """Assign part numbers in turn order and flag turns duplicated from an earlier part."""
    partitioned = materialize(
        turns.withColumn("origin", spark_partition_id())
        .repartitionByRange("conv_id", *_ORDER, "origin")
        .sortWithinPartitions("conv_id", *_ORDER)
        .selectExpr(
            "conv_id",
            *_ORDER,
            "monotonically_increasing_id() div part_rows AS part",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    dedup_keys = ["conv_id", "role", "digest"]
    cross_part_duplicates = materialize(
        partitioned.groupBy(*dedup_keys)
        .agg(expr("min(part) AS first_part"), expr("max(part) AS last_part"))
        .where("first_part < last_part")
    )
    return join_lookup(
        partitioned, cross_part_duplicates, dedup_keys, "left"
    ).selectExpr(*_PART, *_ORDER, "coalesce(first_part < part, false) AS seen_before")


def _compute_routes(split_turns: DataFrame, costs: EditCosts) -> DataFrame:
    compute_transitions = partial(
        _compute_part_transitions, finder=PathFinder(costs.moves)
    )
    fields = f"last_turn {_LAST_TURN_TYPE}, crossings {_TRANSITION_MATRIX_TYPE}"
    transitions = _map_sorted_groups(
        split_turns, _PART, _ORDER, compute_transitions, fields
    )
    choose_route = partial(_choose_route, costs=costs)
    fields = f"part bigint, route {_ROUTE_TYPE}"
    return materialize(
        _map_sorted_groups(transitions, ["conv_id"], ["part"], choose_route, fields)
    )


def _classify_turns(turns: list[dict]) -> list[tuple[str, str | None]]:
    """Return each turn's role initial and first matching fault, if any."""
    seen, steps = set(), []
    for turn in turns:
        dedup_key = (turn["role"], turn["text"])
        stripped_text = turn["text"].rstrip(_WHITE_SPACE)
        if not stripped_text:
            fault = edit_paths.BLANK
        elif turn["seen_before"] or dedup_key in seen:
            fault = edit_paths.DUPLICATE
        else:
            fault = (
                None if stripped_text.endswith(_SENTENCE_ENDS) else edit_paths.TRUNCATED
            )
        seen.add(dedup_key)
        steps.append((turn["role"][:1], fault))
    return steps


def _compute_part_transitions(part: Rows, finder: PathFinder) -> Rows:
    steps = _classify_turns(turns := list(part))
    transitions = [finder.crossings(steps, state) for state in edit_paths.STATES]
    yield {"last_turn": turns[-1], "crossings": transitions}


def _choose_route(outlines: Rows, costs: EditCosts) -> Rows:
    """Choose each part's entry and exit states with the shortest-path search used for turns."""
    parts = list(outlines)

    def get_transitions(part_index: int, state: int) -> Iterator[Transition]:
        return (
            Transition(**transition)
            for transition in parts[part_index]["crossings"][state]
        )

    route = _SINGLE_PART_ROUTE
    path = PathFinder(get_transitions).walk(
        range(len(parts)), edit_paths.START, costs.closing
    )
    for part, transition in zip(parts, path, strict=True):
        exit_state = None if part is parts[-1] else transition.state
        yield {"part": part["part"], "route": route | {"exit": exit_state}}
        route = {"entry": transition.state, "before": part["last_turn"]}


def _repair_part(part: Rows, costs: EditCosts, finder: PathFinder) -> Rows:
    steps = _classify_turns(turns := list(part))
    route = turns[0]["route"] or _SINGLE_PART_ROUTE
    is_last_part = route["exit"] is None
    terminal_costs = (
        costs.closing if is_last_part else edit_paths.terminal_costs_for(route["exit"])
    )
    path = list(finder.walk(steps, route["entry"], terminal_costs))
    if is_last_part:
        state = path[-1].state
        path.append(
            Transition(terminal_costs[state], edit_paths.CLOSING_EDITS[state], state)
        )

    context = [route["before"], *turns] if route["before"] else turns
    turn_numbers = {turn["turn"] for turn in context} - {None} or {0}
    role_pairs = pairwise(turn["role"][:1] for turn in context)
    fault_counts = Counter(fault for _, fault in steps)
    yield {
        "gaps": min(
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), _MAX_LONG
        ),
        **{fault: fault_counts[fault] for fault in edit_paths.FAULTS},
        "illegal": sum(pair not in _VALID_ROLE_TRANSITIONS for pair in role_pairs),
        "cost": sum(transition.cost for transition in path),
        "audit": "".join(transition.label for transition in path),
        "messages": list(_apply_edits(turns, path, route["entry"])),
    }


def _apply_edits(
    turns: list[dict], path: list[Transition], state: int
) -> Iterator[tuple]:
    for index, transition in enumerate(path):
        for edit in transition.label.removesuffix("D"):
            expected_role, state = edit_paths.get_expected_role(state)
            if edit == "I":
                yield None, expected_role, ""
            else:
                turn = turns[index]
                yield turn["turn"], (
                    expected_role if edit == "R" else turn["role"]
                ), turn["text"]
        state = transition.state


def _summarise_conversation(parts: Rows) -> Rows:
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = ""
    for part in parts:
        totals.update({name: part[name] for name in REPAIR_METRICS})
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(f"{separator}{part['lines']}".encode())
            separator = "\n"
    metrics = {name: min(totals[name], _MAX_LONG) for name in REPAIR_METRICS}
    yield {**metrics, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _map_sorted_groups(
    df: DataFrame,
    group_keys: list[str],
    sort_keys: list[str],
    func: Callable[[Rows], Rows],
    fields: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``func``; return the group keys and ``fields``."""
    schema = StructType(
        [*df.select(*group_keys).schema, *StructType.fromDDL(fields)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, batches_read, last_flush_batch = [], 0, 1

        def iter_rows() -> Rows:
            nonlocal batches_read
            for batch in batches:
                batches_read += 1
                yield from batch.to_pylist()

        for key_values, group in groupby(
            iter_rows(), lambda row: [row[name] for name in group_keys]
        ):
            results += [
                dict(zip(group_keys, key_values, strict=True)) | row
                for row in func(group)
            ]
            if batches_read > last_flush_batch:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, last_flush_batch = [], batches_read
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return (
        df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *sort_keys)
        .mapInArrow(apply, schema)
    )
