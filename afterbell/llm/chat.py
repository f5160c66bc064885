r"""Format conversations as training examples: one per assistant turn, with prior turns as context.

The chat template is::

    <s>[SYS]system text[/SYS][INST]user text[/INST][REPLY]assistant text</s>
    [ROLE]any other role[TEXT]its text[/TEXT]

with no separator between turns. Text and roles are escaped by doubling backslashes and inserting a
backslash after the first character of each control string, as in ``[\INST]``. This prevents text
from injecting a turn. Unescaping drops the leading backslash of each escape sequence.
"""

import hashlib
import re
from collections.abc import Iterable
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from afterbell.execution import stage
from afterbell.llm.batches import Batches, slice_batches
from afterbell.llm.expressions import text_or_empty
from afterbell.operators.ordered import MAX_GROUP_ROWS, SUM, OrderedGroups
from afterbell.operators.skew import salted_join

TURNS_PER_PART = 64

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_TEXT = "[/TEXT]"
CONTROL_STRINGS = (BOS_TOKEN, *chain(*ROLE_MARKERS.values()), _ROLE, _TEXT, _END_TEXT)

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
    }
)
_DIGESTS_PER_BATCH = 4096


def escape(text: Column) -> Column:
    """Reversibly escape backslashes and control strings in ``text``."""
    first_char_patterns = (
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_STRINGS
    )
    return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_conversations(
    turns: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Build formatted examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``example`` is the zero-based position of an example's last turn. To bound row size, an example
    with more than ``turns_per_part`` turns is split into consecutive rows numbered by ``part``.
    Only the final reply is trainable: ``loss_start`` and ``loss_end`` are its code point offsets in
    the last part, and are null in other parts. The example containing all turns is flagged
    ``is_complete``. If a conversation does not end with a reply, its complete example is an extra
    one with no loss span.

    Turns are ordered by turn number (nulls last), then by role and text. Duplicate rows count as
    separate turns, null roles and text are treated as empty, and rows with a null id form one
    conversation.
    """
    parts = stage(
        _group_turns_into_parts(turns, turns_per_part, max_group_rows),
        "conversation-parts",
    )
    end_turns = parts.select(
        "*", posexplode("is_reply").alias("place", "trains")
    ).withColumns(
        {
            "example": col("part") * turns_per_part + col("place"),
            "is_complete": col("is_final") & (col("place") == size("marked") - 1),
        }
    )
    end_turns = end_turns.where(col("trains") | col("is_complete"))
    example_cols = ["conversation", "example", "is_complete"]

    prefix_len, suffix_len = map(len, ROLE_MARKERS["assistant"])
    reply_start = length("text") - length(col("marked")[col("place")]) + prefix_len
    last_parts = end_turns.withColumn("text", _part_text(col("place") + 1)).select(
        *example_cols,
        "part",
        "text",
        when(col("trains"), reply_start).alias("loss_start"),
        when(col("trains"), length("text") - suffix_len).alias("loss_end"),
    )
    preceding_part = explode(sequence(lit(0), col("part") - 1)).alias("part")
    context_parts = salted_join(
        end_turns.where(col("part") > 0).select(*example_cols, preceding_part),
        parts.where(~col("is_final")).select(
            "conversation", "part", _part_text(size("marked")).alias("text")
        ),
        ["conversation", "part"],
        spread_by=["example"],
    )
    return last_parts.unionByName(context_parts, allowMissingColumns=True).select(
        "conversation.conv_id",
        "example",
        "part",
        "is_complete",
        "text",
        "loss_start",
        "loss_end",
    )


def read_turns(examples: DataFrame) -> DataFrame:
    """Parse each turn's ``role`` and ``text``; ``part`` and ``place`` give the turn order."""
    prefix_patterns = [
        *(re.escape(prefix) for prefix, _ in ROLE_MARKERS.values()),
        _generic_role_pattern(".*?"),
    ]
    suffix_patterns = map(
        re.escape, [*(suffix for _, suffix in ROLE_MARKERS.values()), _END_TEXT]
    )
    turn_pattern = lit(
        f"(?s)({'|'.join(prefix_patterns)})(.*?)(?:{'|'.join(suffix_patterns)})"
    )
    matches = arrays_zip(
        regexp_extract_all("text", turn_pattern, 1).alias("opener"),
        regexp_extract_all("text", turn_pattern, 2).alias("body"),
    )
    prefix = col("found.opener")
    known_roles = (
        when(prefix == marker, role) for role, (marker, _) in ROLE_MARKERS.items()
    )
    role = coalesce(
        *known_roles,
        unescape(regexp_extract(prefix, _generic_role_pattern("((?s).*)"), 1)),
    )
    return (
        examples.where("is_complete")
        .select("conv_id", "part", posexplode(matches).alias("place", "found"))
        .select(
            "conv_id",
            "part",
            "place",
            role.alias("role"),
            col("found.body").alias("text"),
        )
        .withColumn("text", unescape(col("text")))
    )


def read_targets(examples: DataFrame) -> DataFrame:
    """Return the unescaped ``text`` under the loss mask of each ``example`` that has one."""
    start = col("loss_start")
    end = col("loss_end")
    target = unescape(substring("text", start + 1, end - start))
    return examples.where(start.isNotNull()).select(
        "conv_id", "example", target.alias("text")
    )


def compute_audit_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests for validating the examples against their source.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` turns, and
    ``loss_sha256`` hashes the ``loss_chars`` trainable code points in order. ``formatted_chars`` is
    the total length of all ``n_examples`` examples. Partial SHA-256 digests cannot be merged, so
    each conversation is streamed through a single task, one batch at a time.
    """
    turns = read_turns(examples).select(
        "conv_id",
        "part",
        "place",
        concat_ws("\n", "role", "text", lit("")).alias("text"),
    )
    segments = turns.unionByName(read_targets(examples), allowMissingColumns=True)
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example", "part", "place"
    )
    digests = sorted_segments.mapInArrow(
        _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    )
    sizes = examples.groupBy(col("conv_id").alias("sized")).agg(
        F.sum(length("text")).alias("formatted_chars"),
        count_if(col("part") == 0).alias("n_examples"),
    )
    return digests.join(sizes, col("conv_id").eqNullSafe(col("sized"))).drop("sized")


def _generic_role_pattern(name_pattern: str) -> str:
    return re.escape(_ROLE) + name_pattern + re.escape(_TEXT)


def _format_turn(role: Column, text: Column) -> Column:
    known_roles = (
        when(role == name, concat(lit(prefix), escape(text), lit(suffix)))
        for name, (prefix, suffix) in ROLE_MARKERS.items()
    )
    fallback = concat(
        lit(_ROLE), escape(role), lit(_TEXT), escape(text), lit(_END_TEXT)
    )
    return coalesce(*known_roles, fallback)


def _part_text(n_turns: Column) -> Column:
    return concat_ws(
        "", when(col("part") == 0, BOS_TOKEN), F.slice("marked", 1, n_turns)
    )


def _group_turns_into_parts(
    turns: DataFrame, turns_per_part: int, max_group_rows: int
) -> DataFrame:
    """Return one row per part, with arrays of formatted turns (``marked``) and ``is_reply`` flags."""
    keyed_turns = turns.select(
        # Wrap the id in a struct so that null ids still match as join keys.
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    groups = OrderedGroups.of(
        keyed_turns,
        ["conversation"],
        keyed_turns.columns[1:],
        max_group_rows=max_group_rows,
    )
    numbered_turns = groups.preceding("before", SUM, lit(1)).rows
    position = coalesce("before", lit(0))
    turn = struct(
        position.alias("position"),
        (col("role") == "assistant").alias("is_reply"),
        _format_turn(col("role"), col("text")).alias("marked"),
    )
    parts = numbered_turns.groupBy(
        "conversation", floor(position / turns_per_part).alias("part")
    ).agg(sort_array(collect_list(turn)).alias("turns"))
    final_parts = keyed_turns.groupBy("conversation").agg(
        floor((count("*") - 1) / turns_per_part).alias("part"),
        lit(True).alias("is_final"),
    )
    return parts.join(final_parts, ["conversation", "part"], "left").select(
        "conversation",
        "part",
        isnotnull("is_final").alias("is_final"),
        "turns.is_reply",
        "turns.marked",
    )


def _digest_conversations(batches: Batches) -> Batches:
    def compute_digest(conv_id: int | None, segments: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        for segment in segments:
            if segment["example"] is None:
                turns_hash.update(segment["text"].encode())
                n_turns += 1
            else:
                loss_hash.update(segment["text"].encode())
                loss_chars += len(segment["text"])
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
        )
        return dict(zip(_DIGEST_SCHEMA.names, values, strict=True))

    segments = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "text")
    )
    digests = (
        compute_digest(*conversation)
        for conversation in groupby(segments, itemgetter("conv_id"))
    )
    for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(digest_batch), _DIGEST_SCHEMA)
