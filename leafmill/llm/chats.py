"""Chat formatting for logs that store a new snapshot of a conversation each time it grows.

Each turn extends a rolling hash of the preceding turns. If a conversation's full hash equals a prefix hash of another
conversation, it is an earlier snapshot and is removed by an anti-join. Only built-in functions are used. Hashes are
computed from turn digests, so the text is shuffled only for rendering.

The input has one row per turn: ``conv_id, turn, role, text``. Turn numbers are used only for ordering, so gaps are
allowed. Other columns are ignored. Edge cases:

- rows with a null ``conv_id`` are dropped, and duplicate rows count once;
- a null role becomes ``unknown`` and null text becomes an empty string; text is never truncated;
- a turn with a null turn number sorts last;
- distinct turns with the same turn number are all kept, ordered by digest.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.llm.ordering import assign_range_buckets, add_prefix_sums
from leafmill.operators.skew import lookup_join
from leafmill.sources.staging import materialize, measure

_TURN_KEY = ["conv_id", "turn", "digest"]
_PART_KEY = ["conv_id", "part"]
_NULL_TURN_SENTINEL = 2**63 - 1
_TURNS_PER_PART = 1024

# The rolling hash consists of two independent sums of 64-bit hashes.
_HASH_LANES = ("first", "second")


class ChatTemplate(NamedTuple):
    """A turn is rendered as ``before_role + role + after_role + text + after_text``."""

    before_role: str
    after_role: str
    after_text: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")
PLAIN = ChatTemplate("", ": ", "\n\n")


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, n_copies`` for conversations that are not a prefix of a longer conversation.

    Among identical conversations, the smallest id is kept and ``n_copies`` is the total number of copies.
    """
    return _deduplicate_by_prefix(
        _add_prefix_hashes(
            _assign_parts(_normalize_turns(turns), _TURNS_PER_PART), _TURNS_PER_PART
        )
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = _TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate conversations and render them as ``conv_id, part, n_turns, n_copies, text, trained_spans``.

    Each conversation produces one row with ``part`` 0. Conversations longer than ``turns_per_part`` turns are split
    across additional rows, so an unbounded log never has to fit in a single value. ``trained_spans`` holds the
    zero-based ``start`` and ``end`` character offsets in ``text`` of each ``trained_role`` message, including its
    closing marker.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn.")
    turns_with_parts = _assign_parts(_normalize_turns(turns), turns_per_part)
    hashed_turns = _add_prefix_hashes(turns_with_parts, turns_per_part)
    deduplicated_parts = (
        hashed_turns.filter(F.col("position") % turns_per_part == 0)
        .select(*_PART_KEY)
        .join(_deduplicate_by_prefix(hashed_turns), "conv_id")
    )

    # Digests don't compress, so recompute them instead of shuffling them with the text.
    def with_digest(turn: Column) -> Column:
        digest = _turn_digest(turn.role, turn.text).alias("digest")
        return F.struct(
            turn.turn.alias("turn"),
            digest,
            turn.role.alias("role"),
            turn.text.alias("text"),
        )

    sorted_turns = F.sort_array(
        F.transform(F.collect_set(F.struct("turn", "role", "text")), with_digest)
    )
    parts = (
        turns_with_parts.groupBy(*_PART_KEY)
        .agg(sorted_turns.alias("turns"))
        .join(deduplicated_parts, _PART_KEY)
    )
    text, spans = _render_turns(F.col("turns"), template, trained_role)
    n_turns = F.size("turns").cast("bigint").alias("n_turns")
    return parts.select(
        "conv_id",
        "part",
        n_turns,
        "n_copies",
        text.alias("text"),
        spans.alias("trained_spans"),
    )


def _render_turns(
    turns: Column, template: ChatTemplate, trained_role: str
) -> tuple[Column, Column]:
    def render_body(turn: Column) -> Column:
        return F.concat(turn.text, F.lit(template.after_text))

    def append_end_offset(offsets: Column, rendered_turn: Column) -> Column:
        return F.array_append(
            offsets,
            F.zeroifnull(F.try_element_at(offsets, F.lit(-1)))
            + F.length(rendered_turn),
        )

    def build_span(turn: Column, end: Column) -> Column:
        start = end - F.length(render_body(turn))
        return F.when(
            turn.role == trained_role, F.struct(start.alias("start"), end.alias("end"))
        )

    role_prefix = F.lit(template.before_role)
    role_suffix = F.lit(template.after_role)
    rendered_turns = F.transform(
        turns,
        lambda turn: F.concat(role_prefix, turn.role, role_suffix, render_body(turn)),
    )
    end_offsets = F.aggregate(
        rendered_turns, F.array().cast("array<int>"), append_end_offset
    )
    return F.concat_ws("", rendered_turns), F.array_compact(
        F.zip_with(turns, end_offsets, build_span)
    )


def _turn_digest(role: Column, text: Column) -> Column:
    """Return the first 16 bytes of a turn's SHA-256 hash."""
    return F.unhex(
        F.left(
            F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256),
            F.lit(32),
        )
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "turn"
        ),
        _turn_digest(role, text).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` number to each turn. Only conversations with more rows than fit in one part need ranking."""
    long_conv_ids = measure(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .drop("count")
    )
    short_conv_turns = lookup_join(
        turns, long_conv_ids, ["conv_id"], "left_anti", spread_by=_TURN_KEY
    ).withColumn("part", F.lit(0))
    long_conv_turns = lookup_join(
        turns, long_conv_ids, ["conv_id"], "left_semi", spread_by=_TURN_KEY
    )
    bucketed = assign_range_buckets(
        long_conv_turns.select(*_TURN_KEY).distinct(), _TURN_KEY
    )
    ranked = add_prefix_sums(
        bucketed, ["conv_id"], "stretch", ["turn", "digest"], position=F.lit(1)
    )
    parts = ranked.select(
        *_TURN_KEY, F.floor(F.col("position") / turns_per_part).alias("part")
    )
    return short_conv_turns.unionByName(
        lookup_join(long_conv_turns, parts, _TURN_KEY, spread_by=["digest"])
    )


def _add_prefix_hashes(turns_with_parts: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute each turn's ``position`` and, per hash lane, its hash term and exclusive prefix sum."""
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "digest")))
    parts = turns_with_parts.groupBy(*_PART_KEY).agg(
        sorted_turns["digest"].alias("digests")
    )
    position = F.col("part") * turns_per_part + F.col("place")
    terms = (
        F.xxhash64(F.lit(lane), position, "digest")
        .cast("decimal(20)")
        .alias(f"{lane}_term")
        for lane in _HASH_LANES
    )
    indexed_turns = parts.select(
        *_PART_KEY, F.posexplode("digests").alias("place", "digest")
    ).select(*_PART_KEY, position.alias("position"), *terms)
    lane_terms = {lane: F.col(f"{lane}_term") for lane in _HASH_LANES}
    return materialize(
        add_prefix_sums(indexed_turns, ["conv_id"], "part", ["position"], **lane_terms)
    )


def _deduplicate_by_prefix(hashed_turns: DataFrame) -> DataFrame:
    prefix_key = ["position", *_HASH_LANES]
    # Match the prefix hash types so the anti-join needs no cast and can reuse the existing partitioning.
    lane_sums = (
        F.sum(f"{lane}_term").cast(hashed_turns.schema[lane].dataType).alias(lane)
        for lane in _HASH_LANES
    )
    conv_hashes = hashed_turns.groupBy("conv_id").agg(
        F.count("*").alias("position"), *lane_sums
    )
    # Deduplicate both sides by hash before the join to avoid skew when many conversations share a prefix.
    unique_convs = conv_hashes.groupBy(*prefix_key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefix_hashes = (
        hashed_turns.filter(F.col("position") > 0).select(*prefix_key).distinct()
    )
    return unique_convs.join(prefix_hashes, prefix_key, "left_anti").select(
        "conv_id", "n_copies"
    )
