"""Deduplicate cumulative conversation snapshots and render them with a chat template.

Chat services often log the whole conversation again after each turn, under a new id. A rolling hash over the turns
identifies every conversation prefix. An anti-join then keeps the conversations that are not a proper prefix of
another, and only those are rendered. Only DataFrame operations are used, and prefix matching shuffles no text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tripflow.llm.tables import stored, text_or_empty

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_PART_KEYS = ["conv_id", "part"]
_HASH_COLUMNS = ("high", "low")
_PREFIX_KEYS = ["n_turns", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role``, role, ``after_role``, text, ``after_text``. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation is dropped if its sequence of roles and texts is a prefix of a longer one. Among exact duplicates,
    the smallest ``conv_id`` is kept. Turn numbers are used for ordering and need not match across snapshots.

    Returns conv_id, part, n_turns and n_copies (both for the whole conversation), text, and trained_spans: the
    half-open code point ranges in ``text`` covering each trained role's message and its end marker. Each row covers
    ``turns_per_part`` turn numbers, so no task has to hold a very long conversation in full. A typical conversation
    is a single row with part 0. For longer ones, concatenating the parts in order gives the full text.

    Duplicate rows count once, and ties on turn number are ordered by role and text. Null turn numbers default to 0,
    null roles to ``unknown`` and null texts to an empty string. A null id is treated as a regular id. Texts are never
    escaped or truncated, so locate turns by their spans rather than by markers. Other columns are ignored, and
    empty input produces empty output.
    """
    parts = stored(_group_turns_into_parts(turns, turns_per_part), "conversation-parts")
    prefixes = stored(_compute_prefix_hashes(parts), "turn-prefixes")
    full_hashes = (
        prefixes.groupBy("conv_id")
        .agg(F.max(struct(*_PREFIX_KEYS)).alias("last"))
        .select("conv_id", "last.*")
    )
    deduplicated = full_hashes.groupBy(*_PREFIX_KEYS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    # XORing a turn's term out of the rolling hash gives the hash of the preceding prefix.
    proper_prefixes = prefixes.filter(col("n_turns") > 1).select(
        (col("n_turns") - 1).alias("n_turns"),
        *(
            col(column).bitwiseXOR(col(f"{column}_term")).alias(column)
            for column in _HASH_COLUMNS
        ),
    )
    maximal = deduplicated.join(
        proper_prefixes.distinct(), _PREFIX_KEYS, "left_anti"
    ).select("conv_id", "n_turns", "n_copies")
    part_numbers = parts.select(
        *_PART_KEYS,
        (row_number().over(_conversation_window()) - 1).alias("part_number"),
    )
    return parts.join(
        stored(part_numbers.join(maximal, "conv_id"), "maximal-parts"), _PART_KEYS
    ).select(
        col("conv_id.id").alias("conv_id"),
        col("part_number").alias("part"),
        "n_turns",
        "n_copies",
        _render_messages(template).alias("text"),
        _compute_training_spans(template).alias("trained_spans"),
    )


def _group_turns_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    turn = zeroifnull(col("turn").cast("long"))
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    # Wrap the id in a struct to make it a null-safe join key.
    messages = turns.select(
        struct(col("conv_id").alias("id")).alias("conv_id"),
        call_function("div", turn, lit(turns_per_part)).alias("part"),
        struct(
            turn.alias("turn"), role.alias("role"), text_or_empty().alias("text")
        ).alias("message"),
    )
    parts = messages.groupBy(*_PART_KEYS).agg(
        sort_array(collect_set("message")).alias("messages")
    )

    def hash_message(message: Column) -> Column:
        serialized = concat_ws(
            ":",
            length(message["role"]).cast("string"),
            message["role"],
            message["text"],
        )
        return unhex(sha2(serialized, 256))

    return parts.withColumn("digests", transform("messages", hash_message))


def _compute_prefix_hashes(parts: DataFrame) -> DataFrame:
    """Compute the length and 128-bit hash of the conversation prefix ending at each turn.

    The hash is the XOR of one term per turn, derived from the turn's digest and position. It can therefore be
    computed as a running XOR within each part and then combined with the XOR of all preceding parts.
    """
    preceding_window = _conversation_window().rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.select(*_PART_KEYS, size("digests").alias("size"))
    offsets = sizes.select(
        *_PART_KEYS, zeroifnull(F.sum("size").over(preceding_window)).alias("offset")
    )
    part_digests = parts.select(*_PART_KEYS, "digests").join(offsets, _PART_KEYS)
    n_turns = col("offset") + col("index") + 1
    terms = part_digests.select(
        *_PART_KEYS, "offset", posexplode("digests").alias("index", "digest")
    ).select(
        *_PART_KEYS,
        n_turns.alias("n_turns"),
        *(
            xxhash64(lit(column), n_turns, "digest").alias(f"{column}_term")
            for column in _HASH_COLUMNS
        ),
    )
    part_hashes = terms.groupBy(*_PART_KEYS).agg(
        *(bit_xor(f"{column}_term").alias(column) for column in _HASH_COLUMNS)
    )
    preceding_hashes = part_hashes.select(
        *_PART_KEYS,
        *(
            zeroifnull(bit_xor(column).over(preceding_window)).alias(column)
            for column in _HASH_COLUMNS
        ),
    )
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("n_turns")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return terms.join(preceding_hashes, _PART_KEYS).withColumns(
        {
            column: col(column).bitwiseXOR(
                bit_xor(f"{column}_term").over(running_window)
            )
            for column in _HASH_COLUMNS
        }
    )


def _conversation_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy("part")


def _render_turn_header(message: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), message["role"], lit(template.after_role))


def _render_messages(template: ChatTemplate) -> Column:
    def render_turn(message: Column) -> Column:
        return concat(
            _render_turn_header(message, template),
            message["text"],
            lit(template.after_text),
        )

    return array_join(transform("messages", render_turn), "")


def _compute_training_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(_render_turn_header(message, template))
        stop = start + length(message["text"]) + len(template.after_text)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(message["role"].isin(*template.trained_roles), appended).otherwise(
            acc["spans"]
        )
        return struct(stop.alias("length"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, stop: int>>>"
    )
    return aggregate("messages", initial, accumulate_spans, lambda acc: acc["spans"])
