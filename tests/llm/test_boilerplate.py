from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import assert_matches_sql, rows
from wardlight.llm import expected_sql, queries
from wardlight.llm.boilerplate import (
    remove_boilerplate,
    strip_boilerplate,
    find_boilerplate_hashes,
)

COOKIE_NOTICE = "We use cookies."


def test_removes_lines_shared_by_enough_distinct_sites(spark, as_if_large):
    corpus = [
        (
            site,
            f"{COOKIE_NOTICE}\nown {site}\n---\nfour sites\n  {COOKIE_NOTICE}\r",
            f"s{site}",
        )
        for site in range(4)
    ]
    corpus += [
        (4, f"own 4\n---\n{COOKIE_NOTICE}", "s4"),
        (5, f"{COOKIE_NOTICE}\nfour sites", None),
        (6, COOKIE_NOTICE, "s0"),
    ]
    corpus += [(7, "one site\n" * 50, "s0"), (8, None, "s0")]
    assert rows(remove_boilerplate(documents(spark, corpus))) == [
        *((site, f"own {site}\n---\nfour sites", 5, 2) for site in range(4)),
        (4, "own 4\n---", 3, 1),
        (5, "four sites", 2, 1),
        (6, "", 1, 1),
        (7, "one site\n" * 50, 51, 0),
        (8, None, 0, 0),
    ]


def test_site_counts_are_exact_near_threshold(spark):
    site_counts = [1, 20, *range(190, 211), 5000]
    lines_df = spark.createDataFrame(
        [(n_sites,) for n_sites in site_counts], "line_hash long"
    ).selectExpr(
        "line_hash",
        "explode(transform(sequence(1, line_hash), site -> concat(line_hash, '-', site))) as site",
    )
    actual = rows(
        find_boilerplate_hashes(lines_df, min_sites=200, sketch_bits=7),
        "line_hash",
        "n_sites",
        "exact",
    )
    assert actual[:-1] == [(n_sites, n_sites, True) for n_sites in range(200, 211)]
    assert (actual[-1][0], actual[-1][2]) == (5000, False)


def test_strip_boilerplate_preserves_rows_schema_and_mirrored_pages(spark):
    page = f"{generate_text(20, 1)}\n\n{generate_text(20, 2)}"
    corpus = [(site, f"own {site}\n{COOKIE_NOTICE}", f"s{site}") for site in range(5)]
    corpus += [(10 + site, page, f"s{site}") for site in range(5)]
    docs = documents(spark, corpus).selectExpr("*", "0L as n_chars")
    stripped_df = strip_boilerplate(docs)
    assert stripped_df.schema.simpleString() == docs.schema.simpleString()
    assert rows(stripped_df, "doc_id", "text", "n_chars") == [
        *((site, f"own {site}", 5) for site in range(5)),
        *((10 + site, page, len(page)) for site in range(5)),
    ]


def test_handles_edge_case_rows_and_text_with_many_lines(spark, tmp_path):
    long_text = "\n".join(f"line {i}\n{COOKIE_NOTICE}" for i in range(30_000))
    corpus = [
        *((site, f"twice\n{COOKIE_NOTICE}", f"s{site}") for site in range(5)),
        (7, long_text, "s0"),
        *EDGE_CASE_ROWS,
    ]
    corpus_dir = write_corpus(tmp_path, corpus)
    assert_matches_sql(
        queries.texts_without_boilerplate(spark, corpus_dir),
        expected_sql.TEXTS_WITHOUT_BOILERPLATE,
        corpus_dir,
    )


def test_sample_corpus_matches_reference_sql(spark, medium_folder):
    cleaned_df = queries.texts_without_boilerplate(spark, medium_folder)
    assert_matches_sql(
        cleaned_df, expected_sql.TEXTS_WITHOUT_BOILERPLATE, medium_folder
    )
