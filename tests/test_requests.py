"""Tests for resolving requests to books. All names, URLs and malformed responses are synthetic."""

import json
from statistics import median

import pytest
from pyspark.sql.functions import col, spark_partition_id

from quillstat import Library
from quillstat.__main__ import main
from quillstat.functions import names
from quillstat.operators import requests, responses
from quillstat.plans.catalog import catalog_scan
from quillstat.plans.requests import (
    author_corpus,
    compare_authors,
    comparison_report,
    parse_author_requests,
    request_answers,
)
from quillstat.sources.outputs import Output
from tests.support import (
    LARGE_DATA_SETTINGS,
    append_rows,
    timestamp_at,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    spelled,
    write_tables,
)


def make_response_body(*books):
    results = [
        {
            "id": i,
            "title": title,
            "authors": [{"name": author}],
            "formats": {"text/plain": url},
        }
        for i, (title, author, url) in enumerate(books)
    ]
    return json.dumps({"count": len(results), "results": results})


@pytest.fixture
def data_dir(tmp_path):
    searches = {
        "complete works ann reed": make_response_body(
            ("Complete Works", "Reed, Ann", "doc:1")
        ),
        "ann reed": make_response_body(("Poems", "Reed, Ann", "doc:2")),
        "complete works bo ng": make_response_body(("On Bo Ng", "Critic, Cy", "doc:2")),
        "bo ng": make_response_body(("Tales", "Ng, Bo", "doc:3")),
        "di fox": make_response_body(
            ("On Di Fox", "Critic, Cy", "doc:2"), ("Odes", "Fox, Di", "doc:3")
        ),
        "ed gray": make_response_body(("Lost", "Gray, Ed", "doc:4")),
        "complete works ed gray": "<html>",
    }
    raw_requests = [
        "ann reed, bo ng",
        "bo ng, di fox",
        "bo ng, ed gray",
        "ann reed",
        "bo ng, bo ng",
    ]
    return write_tables(
        tmp_path / "input",
        author_requests=[
            (i, 1, timestamp_at(i), raw) for i, raw in enumerate(raw_requests)
        ],
        catalog_responses=[
            (i, s, timestamp_at(0), 200, b) for i, (s, b) in enumerate(searches.items())
        ],
        book_downloads=[
            (1, "doc:1", timestamp_at(0), 200, "\ufeffThe king\r\nand king"),
            (2, "doc:1", timestamp_at(1), 503, "Service unavailable"),
            (3, "doc:2", timestamp_at(0), 200, "unused"),
            (4, "doc:3", timestamp_at(0), 200, ""),
            (5, "doc:4", timestamp_at(0), 404, "Not found"),
        ],
        stop_words=[("the", "en"), ("and", "en")],
    )


def test_parse_requests_extracts_author_names(spark):
    expected = {
        "ann reed, bo ng": (("ann", "reed"), ("bo", "ng")),
        " Ann\xa0reed bo\tng. ": (("Ann", "ree"), ("bo", "ng.")),
        "ann , bo ng": (("ann", ""), ("bo", "ng")),
        "ann reed,bo ng": (None, None),
        "ann marie reed, bo ng": (None, None),
        None: (None, None),
    }
    requests_df = spark.createDataFrame(
        list(enumerate(expected)), "request_id INT, raw STRING"
    )
    assert {
        r.raw: (r.name_1, r.name_2)
        for r in requests.parse_requests(requests_df).collect()
    } == expected


def test_matches_author_with_and_without_ignore_case(spark):
    cases = [
        ("Reed, Ann", "ann", "reed", True, True),
        ("Reed, Ann", "Ann", "Reed", False, True),
        ("Reed, Ann Marie", "ann", "reed", True, True),
        ("Reed Ann", "ann", "reed", False, False),
        ("Reed,", "ann", "reed", False, False),
        (None, "ann", "reed", False, False),
    ]
    df = spark.createDataFrame(
        [case[:3] for case in cases], ["author", "first", "last"]
    )
    requested_name = names.name(col("first"), col("last"))
    checks = (
        names.matches_author("author", requested_name, ignore_case)
        for ignore_case in (False, True)
    )
    assert df.select("*", *checks).collect() == cases


def test_decode_requires_single_json_object_matching_schema(spark):
    valid = [
        '{"results": []}',
        ' {"count": null, "results": [null, {}], "next": {"title": 3}}\n',
        '{"results": [{"title": null, "authors": [null, {"name": null}], "formats": {"a": null}}]}',
    ]
    without_results = ["{}", '{"results": null}', "null"]
    malformed = [
        *(
            "",
            " ",
            "7",
            '"text"',
            '{"results": [',
            "{'results': []}",
            '[{"results": []}]',
        ),
        *(
            '{"results": []} x',
            '{"results": []}{}',
            '{"results": []}, {}',
            '{"results": []}]}',
        ),
        *(
            '{"count": "2", "results": []}',
            '{"count": 1.5, "results": []}',
            '{"results": {}}',
        ),
        *(
            '{"results": [3]}',
            '{"results": [{"id": "x"}]}',
            '{"results": [{"title": 1984}]}',
        ),
        *(
            '{"results": [{"authors": [{"name": []}]}]}',
            '{"results": [{"authors": "Ng"}]}',
        ),
        *('{"results": [{"formats": {"a": true}}]}', '{"results": [], "next": NaN}'),
    ]
    expected = (
        dict.fromkeys(valid)
        | dict.fromkeys(without_results, "no_results")
        | dict.fromkeys(malformed, "malformed_body")
        | {None: "no_body"}
    )
    df = spark.createDataFrame(
        [(200, body) for body in expected], "http_status INT, body STRING"
    )
    assert dict(responses.decode(df).select("body", "defect").collect()) == expected


def test_comparison_falls_back_to_single_works_and_records_refusal_reasons(
    spark, data_dir, tmp_path
):
    result_df = compare_authors(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(
        result_df.select("request_id", "slot", "coverage", "title", "total_words")
    ) == [
        (0, 1, "complete", "Complete Works", 2),
        (0, 2, "partial", "Tales", 0),
        (4, 1, "partial", "Tales", 0),
        (4, 2, "partial", "Tales", 0),
    ]
    assert collect_sorted_rows(
        Output(spark, str(tmp_path / "out")).read("refused_requests")
    ) == [
        (1, "bo ng, di fox", "unresolved"),
        (2, "bo ng, ed gray", "no_text"),
        (3, "ann reed", "malformed"),
    ]


def test_author_corpus_stores_full_texts_without_duplicates(spark, data_dir, tmp_path):
    author_corpus(spark, data_dir, str(tmp_path / "out"))
    texts_df = (
        Output(spark, str(tmp_path / "out")).read("texts").select("text_url", "text")
    )
    assert collect_sorted_rows(texts_df) == [
        ("doc:1", "The king\r\nand king"),
        ("doc:3", ""),
    ]


def test_invalid_input_is_quarantined(spark, data_dir, tmp_path):
    parse_author_requests(spark, data_dir, str(tmp_path / "requests"))
    malformed_df = Output(spark, str(tmp_path / "requests")).read("malformed_requests")
    assert collect_sorted_rows(malformed_df.select("request_id", "raw", "n_parts")) == [
        (3, "ann reed", 2)
    ]

    catalog_scan(spark, data_dir, str(tmp_path / "responses"))
    unusable_df = Output(spark, str(tmp_path / "responses")).read("unusable_responses")
    assert collect_sorted_rows(unusable_df.select("body", "defect")) == [
        ("<html>", "malformed_body")
    ]


def test_cli_rerun_replaces_previous_result(spark, data_dir, tmp_path, capsys):
    command = [
        "compare_authors",
        "--input",
        data_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    main(command)
    assert "Complete Works" in capsys.readouterr().out

    append_rows(
        data_dir, "book_downloads", [(6, "doc:4", timestamp_at(5), 200, "found again")]
    )
    main(command)
    stored_df = Output(spark, str(tmp_path / "out")).read("comparisons")
    assert collect_sorted_rows(stored_df.select("request_id")) == [
        (0,),
        (0,),
        (2,),
        (2,),
        (4,),
        (4,),
    ]


def test_cli_accepts_single_request(spark, data_dir, tmp_path):
    path_args = ["--input", data_dir, "--output", str(tmp_path / "out")]
    main(["comparison_report", *path_args, "--request", "bo ng, ann reed"])
    report_df = Output(spark, str(tmp_path / "out")).read("comparison_report")
    assert collect_sorted_rows(report_df.filter("section = 'all'")) == [
        (
            0,
            2,
            "ann reed",
            "complete",
            "Complete Works",
            "doc:1",
            "all",
            1,
            "king ",
            2,
            None,
        )
    ]
    assert report_df.filter("section = 'scores'").count() == 6


def test_capitalized_names_are_refused_with_reason_unless_case_is_ignored(
    spark, data_dir, tmp_path
):
    refused_df = comparison_report(spark, data_dir, request="bo ng, Ann Reed")
    assert collect_sorted_rows(
        refused_df.select("slot", "author_name", "section", "label")
    ) == [(2, "Ann Reed", "refused", "not_found")]
    path_args = ["--input", data_dir, "--output", str(tmp_path / "out")]
    main(
        ["request_answers", *path_args, "--request", "bo ng, Ann Reed", "--ignore-case"]
    )
    answers_df = Output(spark, str(tmp_path / "out")).read("request_answers")
    assert collect_sorted_rows(answers_df)[-1][2] == "accepted"


def test_request_answers_reports_outcome_of_each_request(spark, data_dir):
    append_rows(
        data_dir, "author_requests", [(5, 1, timestamp_at(5), "ed gray, ann reed")]
    )
    assert collect_sorted_rows(
        request_answers(spark, data_dir).filter("request_id IN (0, 1, 3, 5)")
    ) == [
        (0, 1, "found_complete", 1, "ann reed", None, "doc:1"),
        (0, 2, "no_complete_works", 2, "bo ng", None, None),
        (0, 3, "found_partial", 2, "bo ng", "Tales", "doc:3"),
        (0, 4, "accepted", None, None, None, None),
        (1, 1, "no_complete_works", 1, "bo ng", None, None),
        (1, 2, "found_partial", 1, "bo ng", "Tales", "doc:3"),
        (1, 3, "no_complete_works", 2, "di fox", None, None),
        (1, 4, "not_found", 2, "di fox", None, None),
        (1, 5, "choose_again", None, None, None, None),
        (3, 1, "wrong_form", None, None, None, None),
        (5, 1, "no_complete_works", 1, "ed gray", None, None),
        (5, 2, "found_partial", 1, "ed gray", "Lost", "doc:4"),
        (5, 3, "no_text", 1, "ed gray", None, "doc:4"),
        (5, 4, "choose_again", None, None, None, None),
    ]


def test_single_request_pushes_down_search_and_url_filters(spark, data_dir):
    tables = Library(spark, data_dir).asked("bo ng, ann reed").tables
    assert "PushedFilters: [In(search_text" in get_physical_plan(
        tables.read("catalog_responses")
    )
    assert "PushedFilters: [In(text_url, [doc:1,doc:3])" in get_physical_plan(
        tables.read("book_downloads")
    )


def test_popular_author_does_not_skew_report_partitions(spark, data_dir):
    surnames = [spelled(n) for n in range(60)]
    for n, name in enumerate(surnames, 100):
        body = make_response_body(("Poems", f"{name}, al", name))
        append_rows(
            data_dir,
            "catalog_responses",
            [(n, f"al {name}", timestamp_at(0), 200, body)],
        )
        append_rows(
            data_dir,
            "book_downloads",
            [(n, name, timestamp_at(0), 200, " ".join(surnames))],
        )
    raw_requests = (
        f"al {surnames[n % 59]}, al {surnames[n % 3 and n % 60]}" for n in range(3000)
    )
    append_rows(
        data_dir,
        "author_requests",
        [(n, 1, timestamp_at(0), r) for n, r in enumerate(raw_requests, 100)],
    )
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "64"}):
        accepted_df = comparison_report(spark, data_dir).filter("section != 'refused'")
        partition_sizes = [
            row["count"]
            for row in accepted_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) > 50 and max(partition_sizes) < 3 * median(
        partition_sizes
    )


def test_cli_writes_result_of_any_job(spark, data_dir, tmp_path):
    documents_dir = write_tables(
        tmp_path / "documents", documents=[(1, "The king", "en", "web")]
    )
    path_args = ["--input", documents_dir, "--output", str(tmp_path / "out")]
    main(["source_profile", *path_args, "--stop-words-dir", data_dir, "--show", "0"])
    assert Output(spark, str(tmp_path / "out")).read("source_profile").first()[:3] == (
        "web",
        1,
        1,
    )
