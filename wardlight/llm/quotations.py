"""Reconstruct conversation threads from quoted text in email or forum messages, and format them as chats.

1. Each line's quote level is its number of leading ``>``. Lines at the same level are joined, split into sentences
   and normalised, so matching ignores wrapping, case and trimming by the replier. Each sentence (passage) is hashed.
2. A quoted passage is matched to the latest earlier message containing it unquoted. This as-of join runs as one
   ordered scan per hash, which avoids a row explosion when many messages write and quote the same passage.
3. A message's parent is the source of most of its quoted text at the shallowest quote level that has a match.
4. Roots and depths are computed by pointer jumping, in a number of iterations logarithmic in the maximum depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from wardlight.llm.documents import WHITE_SPACE, let, text_or_empty
from wardlight.operators.lookup import (
    lookup_join,
    lookup_join_with_skew_detection,
    lookup_join_materialized,
)
from wardlight.operators.ordered import row_number, running_max, with_window_columns
from wardlight.sources.scratch import IterationCheckpoint, materialize, temporary_tables

MIN_QUOTED_CHARS = 20
MESSAGES_PER_CHAT = 256

_QUOTE_MARKS = "> \t"
_ATTRIBUTION_PATTERN = r"(wrote|writes|schrieb.{0,80}|a écrit|escribió)\s*:\s*$"
# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"
_SENTENCE_BOUNDARY_PATTERN = r" (?<=[.!?] )"
_MIN_TIMESTAMP = -(2**63)


def link_replies(
    messages: DataFrame, min_quoted_chars: int = MIN_QUOTED_CHARS
) -> DataFrame:
    """Link each reply to its parent message and group the messages into conversations.

    ``messages`` needs an integer ``message_id``, ``sent_at`` (timestamp or numeric), ``role`` and ``text``.

    Returns one row per message: ``conversation_id`` (the root message's id), ``turn`` (0-based, ordered by depth,
    time and id), ``depth``, ``message_id``, ``parent_id``, the ``quote_level`` that matched the parent, ``role``,
    and ``text`` with quotes and attribution lines removed. A parent must account for at least ``min_quoted_chars``
    characters of the quoted text, or at least half of it. A message with no parent starts a conversation.

    Null text is treated as empty, and null timestamps sort first. Rows are deduplicated by id, keeping the
    earliest. A null id is replaced with a hash of the row's content.
    """
    with temporary_tables(messages.sparkSession) as persist_result:
        parsed = _deduplicate_messages(materialize(_parse_messages(messages)))
        parents = materialize(_find_parents(parsed, min_quoted_chars))
        threads = _assign_threads(
            parsed.select("message_id", "sent").join(parents, "message_id", "left")
        )
        ordered = with_window_columns(
            threads,
            ["conversation_id"],
            ["depth", "sent", "message_id"],
            {"place": row_number()},
        )
        linked = lookup_join(
            parsed.select("message_id", "role", "text"),
            ordered.drop("sent"),
            "message_id",
            "inner",
        )
        thread_columns = ("conversation_id", "place - 1 as turn", "depth")
        return persist_result(
            linked.selectExpr(
                *thread_columns,
                "message_id",
                "parent_id",
                "quote_level",
                "role",
                "text",
            )
        )


def format_chats(
    linked: DataFrame, messages_per_chat: int = MESSAGES_PER_CHAT
) -> DataFrame:
    """Format the output of ``link_replies`` as ChatML.

    Returns ``conversation_id``, ``part`` (0-based), ``n_messages`` and ``chat``. Long conversations are split into
    parts to bound row size. A null role defaults to ``user``. ChatML markers inside a message are escaped with a
    space so that the message cannot inject another turn.
    """
    content = concat(coalesce("role", lit("user")), lit("\n"), "text")
    escaped = replace(content, lit("<|im_"), lit("<| im_"))
    message = concat(lit("<|im_start|>"), escaped, lit("<|im_end|>\n"))
    sorted_messages = sort_array(collect_list(struct("turn", message.alias("message"))))
    return linked.groupBy(
        "conversation_id", expr(f"turn div {messages_per_chat}").alias("part")
    ).agg(
        count("*").alias("n_messages"),
        concat_ws("", sorted_messages["message"]).alias("chat"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each row into ``message_id``, numeric ``sent``, ``role``, unquoted ``text`` and ``passages``."""
    is_numeric = isinstance(messages.schema["sent_at"].dataType, NumericType)
    sent = (
        col("sent_at").cast("bigint")
        if is_numeric
        else unix_micros(col("sent_at").try_cast("timestamp"))
    )
    content_hash = xxhash64("sent_at", "role", "text")

    def build_message_struct(lines: Column) -> Column:
        unquoted_lines = F.filter(lines, lambda line: line["level"] == 0)["text"]
        return struct(
            coalesce(sent, lit(_MIN_TIMESTAMP)).alias("sent"),
            col("role").cast("string").alias("role"),
            btrim(concat_ws("\n", unquoted_lines), lit(WHITE_SPACE)).alias("text"),
            _extract_passages(lines).alias("passages"),
        )

    return messages.select(
        coalesce(col("message_id").cast("bigint"), content_hash).alias("message_id"),
        inline(transform(array(_parse_lines(text_or_empty())), build_message_struct)),
    )


def _deduplicate_messages(parsed: DataFrame) -> DataFrame:
    """Keep the earliest materialized row per ``message_id``. Texts are compared only for duplicate ids."""
    duplicate_ids = materialize(
        parsed.groupBy("message_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return parsed
    unique_messages = lookup_join_materialized(
        parsed, duplicate_ids, "message_id", "left_anti", uses="count"
    )
    earliest = (
        lookup_join_materialized(
            parsed, duplicate_ids, "message_id", "left_semi", uses="count"
        )
        .groupBy("message_id")
        .agg(F.min(struct("sent", "role", "text", "passages")).alias("message"))
    )
    return materialize(
        unique_messages.unionByName(earliest.select("message_id", "message.*"))
    )


def _parse_lines(text: Column) -> Column:
    """Parse lines into structs of quote ``level`` and ``text`` with the quote prefix stripped.

    Attribution lines such as "On Monday, Kim wrote:" are dropped.
    """

    def parse_line(line: Column) -> Column:
        def build_line_struct(prefix: Column) -> Column:
            level = octet_length(prefix) - octet_length(replace(prefix, lit(">")))
            unquoted = when(level > 0, ltrim(line, lit(_QUOTE_MARKS))).otherwise(line)
            return struct(level.alias("level"), unquoted.alias("text"))

        return let(
            left(
                line, octet_length(line) - octet_length(ltrim(line, lit(_QUOTE_MARKS)))
            ),
            build_line_struct,
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            max_level = greatest(
                line["level"],
                get(lines, index + 1)["level"],
                get(lines, index + 2)["level"],
            )
            return (max_level == line["level"]) | ~line["text"].rlike(
                _ATTRIBUTION_PATTERN
            )

        return F.filter(lines, should_keep)

    return let(transform(split(text, r"\r?\n"), parse_line), drop_attributions)


def _extract_passages(lines: Column) -> Column:
    """Return one struct per sentence: ``level``, ``passage`` (its hash) and ``chars`` (its length)."""

    def is_paragraph_start(index: Column) -> Column:
        line = lines[index]
        previous_line = get(lines, index - 1)
        is_blank = ltrim(line["text"], lit(WHITE_SPACE)) == ""
        return (index == 0) | (line["level"] != previous_line["level"]) | is_blank

    def split_paragraphs(starts: Column) -> Column:
        def hash_sentences(start: Column, paragraph_index: Column) -> Column:
            line_count = coalesce(get(starts, paragraph_index + 1), size(lines)) - start
            joined = concat_ws(" ", F.slice(lines, start + 1, line_count)["text"])
            normalised = trim(
                regexp_replace(lower(joined), _IRREGULAR_WHITESPACE_PATTERN, " ")
            )
            return transform(
                array_remove(split(normalised, _SENTENCE_BOUNDARY_PATTERN), ""),
                lambda sentence: struct(
                    lines[start]["level"].alias("level"),
                    xxhash64(sentence).alias("passage"),
                    length(sentence).alias("chars"),
                ),
            )

        return flatten(transform(starts, hash_sentences))

    return let(
        F.filter(sequence(lit(0), size(lines) - 1), is_paragraph_start),
        split_paragraphs,
    )


def _find_parents(parsed: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Return the ``message_id``, ``parent_id`` and ``quote_level`` of each reply."""
    # Within a message, quoted passages sort before unquoted ones, so a message never matches itself.
    passages = parsed.select("message_id", "sent", inline("passages")).withColumn(
        "is_own", expr("int(level = 0)")
    )
    latest_source = running_max(when(col("level") == 0, struct("sent", "message_id")))
    quotes = with_window_columns(
        passages,
        ["passage"],
        ["sent", "message_id", "is_own"],
        {"writer": latest_source},
    ).filter("level > 0")
    best_match = F.max(struct((-col("level")).alias("shallowness"), "chars", "writer"))
    # A message's passages come from one row and so fit in one task. All three groupings reuse a single shuffle.
    return (
        quotes.select("message_id", "level", "writer", "chars")
        .repartition("message_id")
        .groupBy("message_id", "level", "writer")
        .agg(F.sum("chars").alias("chars"))
        .withColumn(
            "quoted", F.sum("chars").over(Window.partitionBy("message_id", "level"))
        )
        .filter(
            f"writer is not null and (chars >= {min_quoted_chars} or 2 * chars >= quoted)"
        )
        .groupBy("message_id")
        .agg(
            best_match["writer"]["message_id"].alias("parent_id"),
            (-best_match["shallowness"]).alias("quote_level"),
        )
    )


def _assign_threads(messages: DataFrame) -> DataFrame:
    """Add ``conversation_id`` and ``depth``. A parent always precedes its reply, so there are no cycles."""
    checkpoint = IterationCheckpoint(messages.sparkSession)
    state = checkpoint.replace(
        messages.selectExpr(
            "*",
            "coalesce(parent_id, message_id) as ancestor",
            "bigint(parent_id is not null) as depth",
            "parent_id is null as at_root",
        )
    )
    while not (unresolved := state.filter("not at_root")).isEmpty():
        ancestors = state.selectExpr(
            "message_id as ancestor", "struct(ancestor, depth, at_root) as up"
        )
        updated = lookup_join_with_skew_detection(
            unresolved, ancestors, "ancestor", "inner"
        ).withColumns(
            {
                "ancestor": col("up.ancestor"),
                "depth": expr("depth + up.depth"),
                "at_root": col("up.at_root"),
            }
        )
        state = checkpoint.replace(
            state.filter("at_root").unionByName(updated.select(state.columns))
        )
    return state.withColumnRenamed("ancestor", "conversation_id").drop("at_root")
