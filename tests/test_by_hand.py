"""Test jobs on small synthetic tables against manually computed expected rows."""

import json
import math

import pytest

from quillstat.jobs import JOBS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    write_tables,
)

STOP_WORDS = [(word, "en") for word in ("the", "of", "by")] + [("king", "qaa")]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects its sorted rows."""

    def run_job(name, **tables):
        data_dir = write_tables(tmp_path / name, stop_words=STOP_WORDS, **tables)
        return collect_sorted_rows(JOBS[name](spark, data_dir))

    return run_job


def make_book_lines(*books):
    return [
        (book_id, line_no, value, timestamp_at(0))
        for book_id, lines in enumerate(books, 1)
        for line_no, value in enumerate(lines, 1)
    ]


def make_catalog_row(book_id, rank, title, *authors, media_type="text/plain"):
    author_structs = [{"name": name} for name in authors]
    return (
        book_id,
        rank,
        title,
        author_structs,
        None,
        "en",
        {media_type: f"doc:{book_id}"},
    )


def make_two_author_tables(text_a, text_b):
    """Build tables with one text each for ``al a`` and ``bo b`` and one request to compare them."""

    def make_response(response_id, first_name, last_name):
        book = {
            "authors": [{"name": f"{last_name}, {first_name}"}],
            "formats": {"text/plain": last_name},
        }
        return (
            response_id,
            f"{first_name} {last_name}",
            timestamp_at(0),
            200,
            json.dumps({"count": 1, "results": [book]}),
        )

    return {
        "author_requests": [(1, 1, timestamp_at(0), "al a, bo b")],
        "catalog_responses": [make_response(1, "al", "a"), make_response(2, "bo", "b")],
        "book_downloads": [
            (1, "a", timestamp_at(0), 200, text_a),
            (2, "b", timestamp_at(0), 200, text_b),
        ],
    }


CATALOG = {
    "catalog_books": [
        make_catalog_row(1, 5, "Works, Complete", "Reed, Ann"),
        make_catalog_row(2, 1, "Poems", "Reed, Ann"),
        make_catalog_row(3, 1, "The Complete Works of Bo Ng, explained", "Critic, Cy"),
        make_catalog_row(4, None, "Tales", "Ng, Bo"),
        make_catalog_row(5, 1, "Letters", "Reeder, Anna", "Ng, Bo"),
        make_catalog_row(
            6, 2, "Complete Works", "Fox, Di", media_type="text/plain; charset=utf-8"
        ),
        make_catalog_row(7, 1, "Odes", "Fox, Di"),
        make_catalog_row(8, 1, "More Odes", "Fox, Di"),
    ],
    "author_requests": [
        (1, 1, timestamp_at(0), "ann reed, bo ng"),
        (2, 1, timestamp_at(1), "Di Fox, di fox"),
    ],
}


@pytest.mark.parametrize(
    ("job", "chunks"),
    [
        ("split_words", ["love", "hate", "", "it's", "a\tb–c", "“x”", "act12٣²."]),
        (
            "strip_punctuation",
            ["love", "hate", "", "it s", "a\tb–c", "“x”", "act12٣² "],
        ),
        ("strip_digits", ["love", "hate", "", "it s", "a\tb–c", "“x”", "act ² "]),
    ],
)
def test_cleaning_steps(run, job, chunks):
    lines = make_book_lines(["Love—hate  it's a\tb–c “x” act12٣².", None])
    assert run(job, book_lines=lines * 2) == [
        (1, 1, *chunk) for chunk in enumerate(chunks, 1)
    ]


def test_only_em_dash_is_replaced_with_space(run):
    assert run("replace_em_dash", book_lines=make_book_lines(["A—b–c-d——e"])) == [
        (1, 1, "a b–c-d  e")
    ]


def test_search_matches_whole_terms_and_orders_by_rank_then_id(run):
    fox_hits = [(1, 6, 1), (2, 6, 3), (2, 7, 1), (2, 8, 2)]
    assert run("catalog_search", **CATALOG) == [
        *(("Di", "Fox", *hit) for hit in fox_hits),
        *(("ann", "reed", *hit) for hit in [(1, 1, 1), (2, 1, 2), (2, 2, 1)]),
        *(("bo", "ng", *hit) for hit in [(1, 3, 1), (2, 3, 1), (2, 4, 2)]),
        *(("di", "fox", *hit) for hit in fox_hits),
    ]


def test_first_hit_is_selected_regardless_of_author(run):
    first_hits = {"Di": (6, 7), "ann": (1, 2), "bo": (3, 3), "di": (6, 7)}
    expected = [
        (name, *hit)
        for name, book_ids in first_hits.items()
        for hit in enumerate(book_ids, 1)
    ]
    assert [
        (row[0], *row[2:4]) for row in run("catalog_first_hit", **CATALOG)
    ] == expected


def test_first_hit_is_rejected_for_wrong_author_case_mismatch_or_missing_format(run):
    assert run("resolve_author_work", **CATALOG) == [
        (1, 1, "complete", 1, "Works, Complete", "doc:1"),
        (1, 2, "unresolved", None, None, None),
        (2, 1, "unresolved", None, None, None),
        (2, 2, "partial", 7, "Odes", "doc:7"),
    ]


def test_lenient_resolution_matches_co_authors_and_ignores_case(run):
    assert run("resolve_author_lenient", **CATALOG) == [
        (1, 1, 2, "complete", 1, "doc:1"),
        (1, 2, 2, "partial", 5, "doc:5"),
        (2, 1, 2, "partial", 7, "doc:7"),
        (2, 2, 2, "partial", 7, "doc:7"),
    ]


def test_unresolved_author_gets_first_applicable_reason(run):
    def make_response_body(count, author, formats):
        book = {"authors": [{"name": author}], "formats": formats}
        return json.dumps({"count": count, "results": [book]})

    text_formats = {"text/plain": "doc"}
    responses = [
        ("al a", 503, make_response_body(1, "A, Al", text_formats)),
        ("bo b", 200, make_response_body(0, "B, Bo", text_formats)),
        ("cy c", 200, make_response_body(1, "C, Cy", text_formats)),
        ("cy c", 200, make_response_body(1, "Critic, Cy", {})),
        ("di d", 200, make_response_body(1, "D, Di", {"text/html": "doc"})),
        ("complete works ed e", 200, make_response_body(1, "E, Ed", text_formats)),
    ]
    raw_inputs = ["al a, bo b", "cy c, di d", "ed e, ed e", "al a"]
    assert run(
        "unresolved_authors",
        author_requests=[
            (n, 1, timestamp_at(0), raw) for n, raw in enumerate(raw_inputs)
        ],
        catalog_responses=[
            (n, search, timestamp_at(0), *rest)
            for n, (search, *rest) in enumerate(responses)
        ],
    ) == [
        (0, 1, "al", "a", "no_response"),
        (0, 2, "bo", "b", "no_hits"),
        (1, 1, "cy", "c", "other_author"),
        (1, 2, "di", "d", "no_text_url"),
    ]


def test_session_ends_at_first_accepted_request(run):
    attempts = [
        (9, 1, timestamp_at(0), "al a"),
        (1, 1, timestamp_at(1), "al a, no body"),
        (3, 1, timestamp_at(2), "al a, bo b"),
        (2, 1, timestamp_at(2), "bo b, al a"),
        (4, 2, timestamp_at(0), None),
        (4, 2, timestamp_at(0), None),
        (5, None, timestamp_at(0), "al a, bo b"),
    ]
    sessions = run(
        "request_sessions",
        **make_two_author_tables("x", "") | {"author_requests": attempts},
    )
    assert sessions == [(1, 2, 3, 1, 1, "b", "a"), (2, None, 1, 1, 0, None, None)]


def test_revision_is_compared_with_previous_successful_download(run):
    downloads = [
        (4, "doc", timestamp_at(0), 200, "king king queen"),
        (1, "doc", timestamp_at(1), 503, "busy"),
        (2, "doc", timestamp_at(2), 200, "\ufeffKING page\r\nqueen"),
        (3, "doc", timestamp_at(2), 200, "the page"),
    ]
    assert run("text_revision_diff", book_downloads=downloads) == [
        (2, "king ", 4, "doc", 2, 1),
        (2, "page ", 4, "doc", 0, 1),
        (3, "king ", 2, "doc", 1, 0),
        (3, "queen ", 2, "doc", 1, 0),
    ]


def test_sentences_span_lines_and_end_after_closing_punctuation(run):
    lines = make_book_lines(
        ["The a.b king", "", "came!”) Mr.", None, "12. Who goes 3", "there? No one"]
    )
    assert run("sentence_lengths", book_lines=lines) == [(1, 4, 10, 2.5, 2.5, 4)]


def test_textbook_readability_counts_syllables_from_first_pronunciation(run):
    pronunciations = [("idea", 2, ["AY1"]), ("idea", 1, ["AY0", "D", "IY1", "AH0"])]
    pronunciations += [("someone", 1, ["AH1"])]
    lines = make_book_lines(["Someone's idea.", "Someone, go!"])
    scores = (
        0.4 * (2 + 50),
        5.88 * 21 / 4 - 29.6 / 2 - 15.8,
        1.043 * math.sqrt(30) + 3.1291,
    )
    actual = run(
        "textbook_readability", book_lines=lines, pronunciations=pronunciations
    )
    assert_same_rows(actual, [(1, 2, 4, 21, 2, *scores)])


def test_style_distance_is_scaled_by_stddev_over_all_texts(run):
    tables = make_two_author_tables("the the of x", "of x x x")
    tables["book_downloads"] += [
        (3, "c", timestamp_at(0), 200, "the of x x"),
        (4, "d", timestamp_at(0), 200, "12"),
    ]
    # "the" is the only stop word whose relative frequency varies: 1/2, 0 and 1/4.
    assert_same_rows(
        run("pair_style_distance", **tables), [("a", "b", 1, 0.5 / math.sqrt(1 / 24))]
    )


def test_longer_text_is_scaled_to_size_of_shorter_text(run):
    def compute_expected_scores(distinct_words, complex_words, chars):
        fog = 0.4 * (2 / distinct_words + 50 * complex_words)
        smog = math.sqrt(30 * complex_words / distinct_words) + 3
        return (
            2,
            distinct_words,
            fog,
            5.8 * chars / 2 - 29.6 * 2 / distinct_words - 16,
            smog,
        )

    actual = run(
        "pair_equal_size_scores",
        **make_two_author_tables("king king king richard", "the sea sky"),
    )
    longer_scores = compute_expected_scores(7 / 8 + 1 / 2, 1 / 2, 23 / 2)
    shorter_scores = compute_expected_scores(2.0, 0, 8)
    assert_same_rows(
        actual, [("a", "b", "a", *longer_scores), ("a", "b", "b", *shorter_scores)]
    )


def test_style_outliers_use_leave_one_out_author_totals(run):
    lines = make_book_lines(
        ["the the the"], ["the of of of"], ["by-the-by"], ["king"], ["the"], ["of"]
    )
    catalog = [
        make_catalog_row(book_id, 1, "", "Reed" if book_id < 5 else "Ng")
        for book_id in range(1, 7)
    ]
    expected = [
        (1, "Reed", 2 / math.sqrt(17), 3),
        (2, "Reed", 4 / math.sqrt(10 * 20), 1),
        (3, "Reed", 4 / math.sqrt(5 * 25), 2),
    ]
    actual = run("author_style_outliers", book_lines=lines, catalog_books=catalog)
    assert_same_rows(actual, expected)


def test_chapters_are_detected_between_first_begin_and_end_markers(run):
    begin_marker = "=== TEXT BEGINS ==="
    end_marker = "=== TEXT ENDS ==="
    marked_lines = [
        end_marker,
        "ACT 1.",
        begin_marker,
        "Act 1.",
        "ACT 1.",
        "ACT 2. ",
        begin_marker,
        "ACT 2.",
    ]
    marked_lines += [end_marker, "ACT 3."]
    texts = {
        "a": "\r\n".join(marked_lines),
        "b": "BOOK 10.\n\nthe",
        "c": end_marker,
        "d": "",
    }
    downloads = [
        (n, url, timestamp_at(0), 200, text)
        for n, (url, text) in enumerate(texts.items())
    ]
    assert run("book_chapters", book_downloads=downloads) == [
        ("a", 1, "front", None, 1, 3, 5),
        ("a", 2, "opening", None, 4, 4, 1),
        ("a", 3, "chapter", "ACT 1.", 5, 7, 4),
        ("a", 4, "chapter", "ACT 2.", 8, 8, 1),
        ("a", 5, "back", None, 9, 10, 3),
        ("b", 1, "chapter", "BOOK 10.", 1, 3, 1),
        ("c", 1, "back", None, 1, 1, 2),
    ]


def test_proper_names_require_90_percent_mid_line_capitalisation(run):
    lines = [
        "Verse " + "Éva " * 9 + "éva Two",
        "Verse " + "Rose " * 8 + "rose Two",
        "Verse",
        "Two",
    ]
    actual = run(
        "proper_names",
        book_lines=make_book_lines([*lines, "éva"], ["12 Bo-of half-Bo x—Bo"]),
    )
    assert actual == [(1, "éva ", 11, 11 / 26, 1, 5), (2, "bo ", 3, 3 / 4, 1, 1)]
