"""Detect faults in conversations and repair their structure with minimum-cost edits.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Each turn is assigned
the first fault that applies: *blank* if its text is all ASCII whitespace, *duplicate* if the same
role and text appear earlier in the conversation, and *truncated* if it doesn't end in ``.``, ``!``
or ``?``. The edits are defined in :mod:`loadlens.llm.turn_grammar`.

Turns are ordered by turn number, nulls first, then by role and text. A null role or text is treated
as a single space, and rows with a null ``conv_id`` form one conversation. Repeated rows count as
duplicates. Texts are never truncated, extra columns are ignored, and empty input yields no rows.

No task holds more than one *part* of a conversation. Long conversations are split into parts, each
part is solved from every start state, and a small summary per part then determines the boundary
states between them. The result does not depend on the part size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    rpad,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    try_add,
    try_subtract,
    unhex,
    when,
    zeroifnull,
)

from loadlens.execution import materialize, materialize_with_cleanup
from loadlens.llm import turn_grammar
from loadlens.llm.audit_trails import Transition
from loadlens.llm.turn_grammar import (
    BLANK,
    DUPLICATE,
    END,
    FAULTS,
    START,
    TRUNCATED,
    EditCosts,
)
from loadlens.operators.joins import look_up

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_DEFAULT_COSTS = EditCosts()
_NEIGHBOUR_TYPE = "struct<turn: bigint, role: string>"
_SUMMARIES_PER_BATCH = 4096


def repair_conversations(
    turns: DataFrame, costs: EditCosts = _DEFAULT_COSTS, max_part_size: int = 1024
) -> DataFrame:
    """Repair conversations, returning one row per ``conv_id`` and zero-based ``part``.

    Each part covers at most ``max_part_size`` input turns. ``repaired`` lists the ``role`` and
    ``text`` of each turn after applying the edits in ``audit``. The :data:`COUNT_COLUMNS` can be
    summed over a conversation's parts. They hold the number of skipped turn numbers (null on bigint
    overflow), the number of turns with each fault, the number of illegal role transitions between
    adjacent turns, and the edit cost.
    """
    if max_part_size < 1:
        raise ValueError("a part must hold at least one turn")
    keyed_turns = turns.select(
        # Wrap the key in a struct so that comparisons are null-safe.
        struct("conv_id").alias("key"),
        col("turn").cast("bigint"),
        *(coalesce(name, lit(" ")).alias(name) for name in ("role", "text")),
    )
    long_keys = materialize(
        keyed_turns.groupBy("key")
        .count()
        .filter(col("count") > max_part_size)
        .drop("count")
    )
    parts = _group_short_conversations(
        look_up(keyed_turns, long_keys, ["key"], "left_anti")
    )
    if not long_keys.isEmpty():
        long_conversations = look_up(keyed_turns, long_keys, ["key"], "left_semi")
        parts = parts.unionByName(
            _resolve_boundary_states(long_conversations, costs, max_part_size)
        )
    return _apply_edits(parts, costs)


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode repaired parts into one row per turn, renumbered from 0 within each conversation."""
    preceding_parts = (
        Window.partitionBy("key")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keyed_parts = parts.withColumn("key", struct("conv_id"))
    sizes = keyed_parts.select("key", "part", size("repaired").alias("size"))
    offsets = sizes.select(
        "key", "part", zeroifnull(F.sum("size").over(preceding_parts)).alias("first")
    )
    return (
        keyed_parts.join(offsets, ["key", "part"])
        .select("conv_id", "first", posexplode("repaired").alias("place", "said"))
        .select("conv_id", (col("first") + col("place")).alias("turn"), "said.*")
    )


def summarise_repairs(parts: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` with :data:`COUNT_COLUMNS`, ``audit`` and ``repaired_sha256``.

    ``repaired_sha256`` is the digest of the repaired turns formatted as ``role:text`` lines. Partial
    digests can't be merged, so a conversation's parts are streamed through the hash in order.
    """
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    transcript = array_join(lines, "\n").cast("binary")
    count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    key_type = parts.schema["conv_id"].dataType.simpleString()
    return (
        parts.select(
            "conv_id", "part", *COUNT_COLUMNS, "audit", transcript.alias("transcript")
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
        .mapInArrow(
            _summarise_batches,
            f"conv_id {key_type}, {count_fields}, audit string, repaired_sha256 string",
        )
    )


def _ordered_turn_columns(is_duplicate: Column) -> tuple[Column, Column]:
    """Return a turn's ``entry`` struct, with its fault, and an aggregate of the sorted entries."""
    trimmed = btrim("text", lit(" \t\n\x0b\x0c\r"))
    has_end_punctuation = (
        trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    )
    fault = (
        when(trimmed == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~has_end_punctuation, TRUNCATED)
    )
    entry = struct(
        "turn", "role", "text", is_duplicate.alias("is_repeat"), fault.alias("fault")
    )
    return entry.alias("entry"), sort_array(collect_list("entry")).alias("turns")


def _group_short_conversations(turns: DataFrame) -> DataFrame:
    """Group conversations that fit in one part, using a single shuffle."""
    duplicate_window = Window.partitionBy("key", "role", "text").orderBy("turn")
    entry, sorted_entries = _ordered_turn_columns(col("occurrence") > 1)
    boundary_columns = {"part": lit(0), "source": lit(START), "target": lit(END)}
    return (
        turns.repartition("key")
        .withColumn("occurrence", row_number().over(duplicate_window))
        .select("key", entry)
        .groupBy("key")
        .agg(sorted_entries)
        .withColumns({**boundary_columns, "before": lit(None).cast(_NEIGHBOUR_TYPE)})
    )


def _split_into_parts(turns: DataFrame, max_part_size: int) -> DataFrame:
    """Sort the turns globally and split them into parts by position.

    The partition ID is part of the sort key so that even identical rows spread across tasks.
    """
    sorted_turns = turns.withColumn("task", spark_partition_id()).orderBy(
        *turns.columns, "task"
    )
    indexed_turns = materialize(
        sorted_turns.withColumn("place", monotonically_increasing_id())
    )
    indexed_turns = indexed_turns.withColumn("words", unhex(sha2("text", 256)))
    dedup_keys = ["key", "role", "words"]
    first_occurrences = indexed_turns.groupBy(*dedup_keys).agg(
        F.min("place").alias("first_place")
    )
    entry, sorted_entries = _ordered_turn_columns(col("place") > col("first_place"))
    return (
        look_up(indexed_turns, first_occurrences, dedup_keys)
        .select("key", expr(f"place div {max_part_size}").alias("stretch"), entry)
        .groupBy("key", "stretch")
        .agg(sorted_entries)
    )


def _resolve_boundary_states(
    turns: DataFrame, costs: EditCosts, max_part_size: int
) -> DataFrame:
    """Split long conversations into parts and find each part's optimal source and target states."""

    @arrow_udf("array<struct<source: int, target: int, cost: bigint, letters: string>>")
    def compute_transitions(patterns: pa.Array) -> pa.Array:
        transition_type = pa.struct(
            zip(Transition._fields, (pa.int32(), pa.int32(), pa.int64(), pa.string()))
        )
        transitions = [
            turn_grammar.compute_segment_transitions(pattern, costs)
            for pattern in patterns.to_pylist()
        ]
        return pa.array(transitions, pa.list_(transition_type))

    def assign_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("stretch")
        transitions = [
            [Transition(**fields) for fields in part]
            for part in summaries["moves"].to_pylist()
        ]
        states = pa.array(
            turn_grammar.find_boundary_states(transitions, costs), pa.int32()
        )
        last_turns = summaries["last"].combine_chunks()
        return pa.table(
            {
                "key": summaries["key"],
                "stretch": summaries["stretch"],
                "part": pa.array(range(len(transitions)), pa.int32()),
                "source": states[:-1],
                "target": states[1:],
                "before": pa.concat_arrays(
                    [pa.nulls(1, last_turns.type), last_turns[:-1]]
                ),
            }
        )

    parts = materialize_with_cleanup(
        turns.sparkSession, lambda: _split_into_parts(turns, max_part_size)
    )
    last_turn = _neighbour_struct(element_at("turns", -1)).alias("last")
    schema = (
        f"key {turns.schema['key'].dataType.simpleString()}, stretch bigint, "
        f"part int, source int, target int, before {_NEIGHBOUR_TYPE}"
    )
    summaries = parts.select(
        "key",
        "stretch",
        compute_transitions(_encode_turn_pattern()).alias("moves"),
        last_turn,
    )
    boundary_states = summaries.groupBy("key").applyInArrow(assign_states, schema)
    return parts.join(boundary_states, ["key", "stretch"]).drop("stretch")


def _apply_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Count each part's faults and apply its minimum-cost edits.

    Only the encoded turn patterns are sent to Python; the texts stay in the JVM.
    """

    @arrow_udf(
        "cost bigint, audit string, left array<struct<place: int, role: string>>"
    )
    def find_edits(problems: pa.Array) -> pa.Array:
        encoded = problems.dictionary_encode()
        solutions = []
        for problem in encoded.dictionary.to_pylist():
            source = int(problem[0])
            target = int(problem[1])
            pattern = problem[2:]
            *_, cost, audit = turn_grammar.find_min_cost_edits(
                pattern, costs, source, target
            )
            solutions.append(
                (cost, audit, turn_grammar.outcome(pattern, audit, source))
            )
        turn_refs_type = pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}))
        solution_type = pa.struct(
            {"cost": pa.int64(), "audit": pa.string(), "left": turn_refs_type}
        )
        return pa.array(solutions, solution_type).take(encoded.indices)

    def build_repaired_turn(turn_ref: Column) -> Column:
        turn = get("turns", turn_ref["place"])
        role = coalesce(turn_ref["role"], turn["role"])
        text = coalesce(turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def count_skipped(turn: Column, index: Column) -> Column:
        previous_number = col("befores")[index]["turn"]
        return when(
            previous_number < turn["turn"],
            try_subtract(turn["turn"] - 1, previous_number),
        ).otherwise(0)

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        initials = concat(_role_initial(col("befores")[index]), _role_initial(turn))
        return ~initials.isin("su", "ua", "au")

    def filter_by_fault(fault: str) -> Column:
        return F.filter("turns", lambda turn: turn["fault"] == fault)

    previous_turns = concat(array("before"), transform("turns", _neighbour_struct))
    flagged_turns = {fault: filter_by_fault(fault) for fault in FAULTS}
    flagged_turns["illegal"] = F.filter("turns", is_illegal_transition)
    gaps = aggregate(transform("turns", count_skipped), lit(0).cast("bigint"), try_add)
    problem = concat_ws("", "source", "target", _encode_turn_pattern())
    return parts.withColumns(
        {"edits": find_edits(problem), "befores": previous_turns}
    ).select(
        "key.conv_id",
        "part",
        gaps.alias("gaps"),
        *(
            size(turns).cast("bigint").alias(name)
            for name, turns in flagged_turns.items()
        ),
        "edits.cost",
        "edits.audit",
        transform("edits.left", build_repaired_turn).alias("repaired"),
    )


def _neighbour_struct(turn: Column) -> Column:
    return struct(turn["turn"].alias("turn"), turn["role"].alias("role"))


def _role_initial(turn: Column) -> Column:
    return rpad(turn["role"], 1, " ")


def _encode_turn_pattern() -> Column:
    def encode_turn(turn: Column) -> Column:
        return concat(
            _role_initial(turn), coalesce(substring(turn["fault"], 1, 1), lit("."))
        )

    return array_join(transform("turns", encode_turn), "")


def _summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    output_types: list[pa.DataType] = []

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            output_types[:] = [*batch.schema.types[:-1], pa.string()]
            yield from zip(*(column.to_pylist() for column in batch.columns))

    summaries = (
        _summarise_conversation(*group) for group in groupby(iter_rows(), itemgetter(0))
    )
    while chunk := list(islice(summaries, _SUMMARIES_PER_BATCH)):
        columns = [
            pa.array(values, data_type)
            for values, data_type in zip(zip(*chunk), output_types)
        ]
        yield pa.record_batch(
            columns, ["conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"]
        )


def _summarise_conversation(conv_id: object, parts: Iterator[tuple]) -> tuple:
    counts = []
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for _, *part_counts, audit, transcript in parts:
        counts.append(part_counts)
        audits.append(audit)
        if transcript:
            digest.update(separator + transcript)
            separator = b"\n"
    totals = (
        None if None in values or sum(values) >= 2**63 else sum(values)
        for values in zip(*counts)
    )
    return conv_id, *totals, "".join(audits), digest.hexdigest()
