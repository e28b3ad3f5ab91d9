import random

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_matches_sql, rows
from wardlight.llm import expected_sql, queries
from wardlight.llm.decontamination import drop_contaminated, find_contamination, winnow

BENCHMARK_WORDS = generate_text(30, "item").split()


def test_detects_ten_word_overlap_at_any_offset_but_not_nine(spark):
    ten_words = " ".join(BENCHMARK_WORDS[7:17])
    nine_words = " ".join(BENCHMARK_WORDS[7:16])
    offsets = [*range(8), *range(1012, 1028), 150_000]
    corpus = [
        (
            offset,
            f"{generate_text(offset, offset)} {ten_words} {generate_text(offset % 3, 1)}",
        )
        for offset in offsets
    ]
    corpus += [
        (-1, f"{nine_words} other {nine_words}"),
        (-2, ", ".join(BENCHMARK_WORDS).upper() + f" and {ten_words}!"),
    ]
    overlap_df = find_contamination(
        documents(spark, corpus),
        benchmark(spark, [(1, " ".join(BENCHMARK_WORDS)), (2, ten_words)]),
    )
    assert {
        row.doc_id: (list(map(tuple, row.passages)), row.item_ids)
        for row in overlap_df.collect()
    } == {
        -2: ([(0, 30), (31, 41)], [1, 2]),
        -1: ([], []),
        **{offset: ([(offset, offset + 10)], [1, 2]) for offset in offsets},
    }


def test_handles_repetitive_texts_short_items_and_edge_case_rows(
    spark, tmp_path, as_if_large
):
    # A two-word vocabulary produces frequent hash ties, which is where winnowing can go wrong.
    rng = random.Random(2)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices("ab", (5, 1), k=n_words))

    items = [
        (item_id, generate_repetitive_text(rng.randint(7, 14)))
        for item_id in range(5, 14)
    ]
    items += [(20, "b b b"), (3, "Éa"), (4, "ID other")]
    items += [(21, None), (22, "..."), (None, "without an"), (20, "b b b")]
    corpus = [
        *(
            (doc_id, generate_repetitive_text(rng.randint(0, 80)))
            for doc_id in range(150)
        ),
        *EDGE_CASE_ROWS,
    ]
    corpus_dir = write_corpus(tmp_path, corpus, items)
    assert_matches_sql(
        queries.benchmark_overlap(spark, corpus_dir),
        expected_sql.BENCHMARK_OVERLAP,
        corpus_dir,
    )


def test_winnowing_selects_about_two_in_seven_ngrams(spark):
    texts_df = spark.createDataFrame(
        [(1, generate_text(7000, 1))], "row_key int, text string"
    )
    assert 1850 < winnow(texts_df, [10]).count() < 2150


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(
        spark,
        [
            (1, " ".join(BENCHMARK_WORDS)),
            (1, "clean"),
            (None, " ".join(BENCHMARK_WORDS[3:])),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    )
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id", "text") == [(1, "clean"), (2, None), (2, None)]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 5


def test_sample_corpus_matches_reference_sql(spark, small_folder):
    overlap_df = queries.benchmark_overlap(spark, small_folder)
    assert_matches_sql(overlap_df, expected_sql.BENCHMARK_OVERLAP, small_folder)
    assert not overlap_df.filter("contaminated").isEmpty()
