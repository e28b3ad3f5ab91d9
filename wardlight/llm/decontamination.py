"""Finding benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

1. Every ``gram`` consecutive words are hashed. A window of ``span`` words is represented by the least hash in it,
   and neighbouring windows mostly share that fingerprint, so few are kept.
2. The fingerprints of the documents are joined with the distinct fingerprints of the benchmark. Equal windows have
   equal fingerprints, so no shared passage of ``span`` words is missed.
3. Each hit is extended to the whole windows that it stands for. These are compared word for word, so a collision
   of hashes or a shorter overlap changes nothing, and windows that match are merged into passages.

An item with fewer than ``span`` words is one window, and the documents are winnowed for its length as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardlight.llm.documents import (
    let,
    lower_ascii,
    row_key,
    text_or_empty,
    window_starts,
    without,
    split_on_separators,
)
from wardlight.operators.lookup import lookup_join, lookup_join_with_skew_detection
from wardlight.sources.scratch import materialize

WINDOW_SIZE = 10
NGRAM_SIZE = 5

# Words are digits, letters and everything beyond ASCII, so punctuation and case do not hide a passage.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# A long text is winnowed in overlapping stretches of this many windows, which bounds the size of a row.
_CHUNK_SIZE = 1024


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = WINDOW_SIZE,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``passages`` and ``item_ids``.

    ``passages`` are the longest runs of words that lie in benchmark windows, each with ``start`` and ``end`` (word
    numbers from 0, end exclusive). ``item_ids`` are the sorted distinct ids of the items that have those windows.
    Both are empty for a clean document, and so for all documents if the benchmark is empty.

    ``benchmark`` has ``item_id`` and ``text``. An item without words matches nothing. An item with a null id
    marks passages but is not listed. ``gram`` affects only the cost.
    """
    counted = docs.select(
        row_key(),
        size(split_on_separators(text_or_empty(), _SEPARATORS))
        .cast("bigint")
        .alias("n_words"),
    )
    return lookup_join(
        counted, _find_matches(docs, benchmark, span, gram), "row_key"
    ).select(
        "row_key.doc_id",
        "n_words",
        coalesce("passages", array()).alias("passages"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = WINDOW_SIZE,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """The rows in which ``find_contamination`` finds no passage, with all their columns."""
    return without(docs, _find_matches(docs, benchmark, span, gram), row_key())


def winnow(texts: DataFrame, spans: Sequence[int], gram: int = NGRAM_SIZE) -> DataFrame:
    """The fingerprints of rows of ``row_key`` and ``text``, for windows of each length in ``spans``.

    A fingerprint row has ``row_key``, ``span``, ``fingerprint`` and ``start``, the first window that it stands for.
    It is recorded again when its gram leaves the window and an equal one takes over. So it never stands for more
    consecutive windows than a window has grams.
    """
    span, place = col("span"), col("place")
    most_grams = max(gram + 1, *spans, 0) - gram + 1

    def gram_hash(step: int) -> Column:
        return xxhash64(
            *(
                when(span > word, get("hashes", place + (step + word)))
                for word in range(gram)
            )
        )

    def least_from(first: int) -> Column:
        steps = range(most_grams)
        return F.least(
            *(
                when(_ngrams_per_window(span, gram) > step, col(f"gram_{first + step}"))
                for step in steps
            )
        )

    # One row per window keeps the work in generated code. ``gram_0`` is the gram that has just left the window.
    least, least_before = least_from(1), least_from(0)
    word_hashes = transform(_tokenize_text(), lambda word: xxhash64(word))
    return (
        texts.select(
            "row_key",
            inline(let(word_hashes, lambda hashes: _chunk_hashes(hashes, spans))),
        )
        .select(
            "*", posexplode(window_starts(col("hashes"), span)).alias("place", "first")
        )
        .withColumns(
            {f"gram_{step + 1}": gram_hash(step) for step in range(-1, most_grams)}
        )
        .withColumn(
            "fingerprint",
            when(
                (place == 0) | (least != least_before) | (least == col("gram_0")), least
            ),
        )
        .select(
            "row_key",
            "span",
            (col("offset") + place).alias("start"),
            _pushdown_barrier("fingerprint"),
        )
        .filter("fingerprint is not null")
    )


def _pushdown_barrier(name: str) -> Column:
    """The column itself. Exploding it keeps a filter on it from being pushed down, which would compute it twice."""
    return explode(array(name)).alias(name)


def _chunk_hashes(hashes: Column, spans: Sequence[int]) -> Column:
    def for_span(span: Column) -> Column:
        def stretch(offset: Column) -> Column:
            part = F.slice(hashes, offset + 1, _CHUNK_SIZE + span - 1)
            return struct(
                span.alias("span"), offset.alias("offset"), part.alias("hashes")
            )

        return transform(
            sequence(lit(0), greatest(size(hashes) - span, lit(0)), lit(_CHUNK_SIZE)),
            stretch,
        )

    return flatten(transform(array(*map(lit, spans)).cast("array<int>"), for_span))


def _ngrams_per_window(span: Column, gram: int) -> Column:
    return greatest(span - gram + 1, lit(1))


def _tokenize_text() -> Column:
    return split_on_separators(lower_ascii(text_or_empty()), _SEPARATORS)


def _build_benchmark_windows(benchmark: DataFrame, span: int) -> DataFrame:
    """The distinct windows of each item: ``item_id``, the ``window`` as text and its ``span``."""

    def windows(words: Column) -> Column:
        width = F.least(size(words), lit(span))
        return transform(
            window_starts(words, width),
            lambda _, start: F.slice(words, start + 1, width),
        )

    return (
        benchmark.select(
            "item_id", explode(let(_tokenize_text(), windows)).alias("words")
        )
        .select(
            "item_id",
            concat_ws(" ", "words").alias("window"),
            size("words").alias("span"),
        )
        .distinct()
    )


def _find_fingerprint_hits(docs: DataFrame, windows: DataFrame, gram: int) -> DataFrame:
    """``row_key`` and ``hits``, the ``span`` and ``start`` of each fingerprint shared with the benchmark."""
    spans = sorted(row.span for row in windows.select("span").distinct().collect())
    wanted = winnow(
        windows.selectExpr("span as row_key", "window as text"), spans, gram
    ).filter("row_key = span")
    offered = winnow(docs.select(row_key(), "text"), spans, gram)
    shared = lookup_join(
        offered, wanted.select("fingerprint").distinct(), "fingerprint", "left_semi"
    )
    return shared.groupBy("row_key").agg(
        collect_set(struct("span", "start")).alias("hits")
    )


def _expand_hit_to_windows(words: Column, hit: Column, gram: int) -> Column:
    """The windows for which a hit may stand, as structs of ``start`` and ``window``."""
    span, first = hit["span"], hit["start"]
    last = F.least(first + _ngrams_per_window(span, gram) - 1, size(words) - span)
    return transform(
        sequence(first, last),
        lambda start: struct(
            start.alias("start"),
            concat_ws(" ", F.slice(words, start + 1, span)).alias("window"),
        ),
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, span: int, gram: int
) -> DataFrame:
    """``row_key``, ``passages`` and ``item_ids`` for the contaminated documents."""
    windows = materialize(_build_benchmark_windows(benchmark, span))
    suspects = lookup_join(
        docs.select(row_key(), "text"),
        _find_fingerprint_hits(docs, windows, gram),
        "row_key",
        "inner",
    )
    extended = let(
        _tokenize_text(),
        lambda words: flatten(
            transform("hits", lambda hit: _expand_hit_to_windows(words, hit, gram))
        ),
    )
    # One leaked passage may account for nearly all suspects, so its windows are hot keys.
    matched = lookup_join_with_skew_detection(
        suspects.select("row_key", inline(extended)), windows, "window", "inner"
    )
    per_document = matched.groupBy("row_key").agg(
        collect_set(struct("start", "span")).alias("windows"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    covered = transform(
        "windows",
        lambda window: sequence(window["start"], window["start"] + window["span"] - 1),
    )
    passages = let(sort_array(array_distinct(flatten(covered))), _consecutive_ranges)
    return per_document.select("row_key", passages.alias("passages"), "item_ids")


def _consecutive_ranges(numbers: Column) -> Column:
    """The runs of consecutive values among sorted distinct numbers, as structs of ``start`` and ``end``."""
    firsts = F.filter(
        numbers, lambda number, rank: ~get(numbers, rank - 1).eqNullSafe(number - 1)
    )
    lasts = F.filter(
        numbers, lambda number, rank: ~get(numbers, rank + 1).eqNullSafe(number + 1)
    )
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
