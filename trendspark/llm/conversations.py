"""Find the minimum-cost edits that make each conversation well-formed, using Viterbi decoding over its messages.

The decoder works on digests rather than message text. Messages are numbered globally and split into fixed-size
blocks to handle skewed conversation lengths. Conversations that span blocks are still decoded exactly, in three
passes: compute each segment's state-to-state costs, decode these summaries to resolve the state at each block
boundary, then decode the segments in parallel.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendspark.llm.survivors import Transition, SurvivorPaths
from trendspark.llm.turn_grammar import (
    BLANK,
    CLOSED,
    DUPLICATE,
    EMPTY,
    FAULTS,
    VALID_ROLE_PAIRS,
    OTHER_ROLE,
    STATES,
    TRUNCATED,
    Edit,
    EditCosts,
)
from trendspark.operators.ordering import with_row_number
from trendspark.sources.scratch import materialize

BLOCK_SIZE = 4096

# Reserve steps for an insertion before the message, its own edit, and two insertions that close the conversation.
_STEPS_PER_MESSAGE = 4
_PREFIX_LENGTH = 32
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"

_NUMBER = pa.int64()
_TEXT = pa.string()
_NUMBERS = pa.list_(pa.list_(pa.int64()))
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    {"conv_id": _NUMBER, "block": _NUMBER, "exits": _NUMBERS, "costs": _NUMBERS}
)
_BLOCK_BOUNDARY_SCHEMA = pa.schema(
    {"conv_id": _NUMBER, "block": _NUMBER, "entry": _NUMBER, "exit": _NUMBER}
)
_EDIT_SCHEMA = pa.schema(
    {
        "conv_id": _NUMBER,
        "step": _NUMBER,
        "edit": _TEXT,
        "cost": _NUMBER,
        "new_role": _TEXT,
    }
    | {"turn": _NUMBER, "role": _TEXT, "fault": _TEXT, "digest": pa.binary()}
)


def plan_repairs(
    messages: DataFrame, costs: EditCosts = EditCosts(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Plan the edits that repair messages with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    The result is materialized in the shared folder. It has one row per edit, with ``conv_id``, a ``step`` sort key,
    a one-letter ``edit`` code, ``cost`` and ``new_role``. Except for insertions, rows also include the message's
    ``turn``, ``role``, ``digest`` and first matching ``fault``: blank, duplicate (same role and text as an earlier
    message), or truncated (not ending in ``.``, ``!`` or ``?``). Blank and duplicate messages are always deleted.
    Ties between equal-cost repairs are broken by the lexicographic order of their edit codes.

    Messages are ordered by turn (nulls first), then role, text prefix and digest, so repeated rows become adjacent
    duplicates. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Texts may have any length, other columns are ignored, and empty input returns no rows.
    ``block_size`` affects only partitioning, not the result.
    """
    blocks = materialize(
        _detect_faults(messages).withColumn(
            "block", F.expr(f"position DIV {block_size:d}")
        ),
        "messages",
    )
    decoder = _Decoder(costs)
    by_block = blocks.groupBy("block")
    projected = blocks.select(
        "conv_id", "block", "position", "initial", "fault"
    ).groupBy("block")
    summaries = projected.applyInArrow(
        lambda block: decoder.report(block), from_arrow_schema(_BLOCK_SUMMARY_SCHEMA)
    )
    ordered = summaries.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    boundaries = ordered.mapInArrow(
        decoder.settle_edges, from_arrow_schema(_BLOCK_BOUNDARY_SCHEMA)
    ).groupBy("block")
    edits = by_block.cogroup(boundaries).applyInArrow(
        lambda a, b: decoder.decode(a, b), from_arrow_schema(_EDIT_SCHEMA)
    )
    return materialize(edits, "edits")


def apply_repairs(messages: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits and return ``conv_id``, ``step``, ``role`` and ``text``. Inserted messages have empty text."""
    texts = _with_digest(messages).groupBy("digest").agg(F.first("text").alias("text"))
    retained = edits.where(F.col("edit").isin("K", "R")).join(texts, "digest")
    inserted = edits.where(F.col("edit") == "I").withColumn("text", F.lit(""))
    return retained.unionByName(inserted).select(
        "conv_id", "step", F.col("new_role").alias("role"), "text"
    )


def build_repair_report(edits: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Report turn ``gaps``, fault counts, ``illegal`` role pairs, ``cost`` and ``audit`` for each ``conv_id``.

    ``audit`` concatenates the edit codes in order. Edits are pre-aggregated by block to handle long conversations.
    """

    def concat_ordered(sort_key: str, codes: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(sort_key, codes.alias("letters"))))[
                "letters"
            ],
            "",
        )

    role_initial = F.when(F.col("edit") != "I", _role_initial())
    # Turns are sorted, so only a block's first turn can also appear in the previous block.
    turn_ranges = F.sort_array(
        F.collect_list(F.when(F.col("n_turns") > 0, F.struct("block", "first", "last")))
    )
    shared_turns = F.filter(
        "edges",
        lambda turn_range, index: turn_range["first"]
        == F.get("edges", index - 1)["last"],
    )
    gaps = F.try_subtract("last", "first") - (
        F.col("n_turns") - F.size(shared_turns) - 1
    )
    n_valid = F.regexp_count("initials", F.lit(f"(?={'|'.join(VALID_ROLE_PAIRS)})"))
    block_stats = edits.groupBy(
        "conv_id",
        F.expr(f"step DIV {_STEPS_PER_MESSAGE * block_size:d}").alias("block"),
    ).agg(
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.size(F.collect_set("turn")).alias("n_turns"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        F.sum("cost").alias("cost"),
        concat_ordered("step", role_initial).alias("initials"),
        concat_ordered("step", F.col("edit")).alias("audit"),
    )
    conv_stats = block_stats.groupBy("conv_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        turn_ranges.alias("edges"),
        *(F.sum(name).alias(name) for name in ("n_turns", *FAULTS, "cost")),
        *(
            concat_ordered("block", F.col(name)).alias(name)
            for name in ("initials", "audit")
        ),
    )
    n_invalid = (F.length("initials") - 1 - n_valid).cast("long").alias("illegal")
    return conv_stats.select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *FAULTS,
        n_invalid,
        "cost",
        "audit",
    )


def _with_digest(messages: DataFrame) -> DataFrame:
    """Normalize the message columns and add a SHA-256 ``digest`` of the conversation ID, role and full text."""
    key_cols = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    normalized = messages.select(
        *key_cols,
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    content = F.concat(F.to_json(F.struct("conv_id", "role")), "text")
    return normalized.withColumn("digest", F.unhex(F.sha2(content, 256)))


def _role_initial() -> Column:
    initial = F.substring("role", 1, 1)
    return F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)


def _detect_faults(messages: DataFrame) -> DataFrame:
    """Add each message's global ``position``, role ``initial`` and ``fault``, and replace its text with a digest."""
    text = F.col("text")
    # Fast path: most texts end in terminal punctuation, which can be checked without decoding or a regex scan.
    fast_path = F.when(
        text.endswith(".") | text.endswith("!") | text.endswith("?"), None
    )
    text_fault = fast_path.when(~text.rlike(_NON_WHITESPACE_PATTERN), BLANK).when(
        ~text.rlike(_SENTENCE_END_PATTERN), TRUNCATED
    )
    derived_cols = {
        "opening": F.substring(text, 1, _PREFIX_LENGTH),
        "fault": text_fault,
    }
    projected = _with_digest(messages).withColumns(derived_cols).drop("text")
    numbered = with_row_number(
        projected, ["conv_id", "turn", "role", "opening", "digest"], "position"
    ).drop("opening")
    numbered = materialize(numbered, "positions")
    first_seen = numbered.groupBy("digest").agg(
        F.min("position").alias("position"), F.lit(True).alias("is_first")
    )
    is_duplicate = F.isnull("is_first") & ~F.col("fault").eqNullSafe(BLANK)
    flagged = numbered.join(first_seen.drop("digest"), "position", "left")
    fault = F.when(is_duplicate, DUPLICATE).otherwise(F.col("fault"))
    return flagged.withColumns({"initial": _role_initial(), "fault": fault}).drop(
        "is_first"
    )


class _Decoder:
    """Three-pass Viterbi decoder. Each pass runs on the executors."""

    def __init__(self, costs: EditCosts):
        self._moves = costs.message_moves()
        self._closing = costs.closing_moves()
        self._slack = costs.slack

    def report(self, block: pa.Table) -> pa.Table:
        """Summarize a block's first and last segments as the reachable exit states and costs per entry state."""
        segments, summaries = _stretches(block), []
        for segment in segments[:1] + segments[1:][-1:]:
            survivors_by_entry = [SurvivorPaths(entry, self._slack) for entry in STATES]
            for message in segment:
                for survivors in survivors_by_entry:
                    survivors.advance(self._moves[message["initial"], message["fault"]])
            exits, costs = zip(
                *(zip(*survivors.costs().items()) for survivors in survivors_by_entry)
            )
            summaries.append(segment[0] | {"exits": exits, "costs": costs})
        return pa.Table.from_pylist(summaries, _BLOCK_SUMMARY_SCHEMA)

    def settle_edges(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Resolve each segment's optimal entry and exit states from summaries sorted by conversation and block."""
        buffer = []
        for _, summaries in groupby(
            (row for batch in batches for row in batch.to_pylist()), _get_conv_id
        ):
            for boundary in self._edges(summaries):
                buffer.append(boundary)
                if len(buffer) == BLOCK_SIZE:
                    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_BOUNDARY_SCHEMA)
                    buffer = []
        yield pa.RecordBatch.from_pylist(buffer, _BLOCK_BOUNDARY_SCHEMA)

    def decode(self, block: pa.Table, boundaries: pa.Table) -> pa.Table:
        """Decode a block into edits. Conversations without a boundary row are fully contained in the block."""
        boundary_states = {
            row["conv_id"]: (row["entry"], row["exit"])
            for row in boundaries.to_pylist()
        }
        rows = []
        for segment in _stretches(block):
            conv_id = _get_conv_id(segment[0])
            messages = iter(segment)
            edits = self._edits(segment, *boundary_states.get(conv_id, (EMPTY, CLOSED)))
            for step, (kind, role, cost) in enumerate(
                edits, start=_STEPS_PER_MESSAGE * segment[0]["position"]
            ):
                message = {"conv_id": conv_id} if kind == "I" else next(messages)
                new_role = message["role"] if kind == "K" else role
                rows.append(
                    message
                    | {"step": step, "edit": kind, "cost": cost, "new_role": new_role}
                )
        return pa.Table.from_pylist(rows, _EDIT_SCHEMA)

    def _edits(
        self, segment: Iterable[dict], entry_state: int, exit_state: int
    ) -> Iterator[Edit]:
        survivors = SurvivorPaths(entry_state, self._slack)
        for message in segment:
            for edits in survivors.advance(
                self._moves[message["initial"], message["fault"]]
            ):
                yield from edits
        for edits in (
            survivors.advance(self._closing)
            if exit_state == CLOSED
            else survivors.finish(exit_state)
        ):
            yield from edits

    def _edges(self, summaries: Iterable[dict]) -> Iterator[dict]:
        """Yield boundary states, treating each segment as one Viterbi step.

        The last segment's exit state is ``CLOSED``, so its closing edits are chosen when it is decoded.
        """
        survivors = SurvivorPaths(EMPTY, self._slack)
        resolved = deque()
        for summary in summaries:
            key = {name: summary[name] for name in ("conv_id", "block")}
            transitions = {
                entry: [
                    Transition(key | {"entry": entry, "exit": state}, state, cost)
                    for state, cost in zip(*outcomes)
                ]
                for entry, *outcomes in zip(STATES, summary["exits"], summary["costs"])
            }
            resolved += survivors.advance(transitions)
            while len(resolved) > 1:
                yield resolved.popleft()
        *preceding, last, _ = *resolved, *survivors.advance(self._closing)
        yield from (*preceding, last | {"exit": CLOSED})


def _get_conv_id(row: dict) -> int | None:
    return row["conv_id"]


def _stretches(block: pa.Table) -> list[list[dict]]:
    return [
        list(segment)
        for _, segment in groupby(block.sort_by("position").to_pylist(), _get_conv_id)
    ]
