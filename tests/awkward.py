"""Generators for a small edge-case dataset. All names, URLs and texts are synthetic.

The data covers nulls in every nullable field, duplicate rows, ties in every sort order, values on
both sides of every threshold, negative and very large line numbers, and skew (one book has a third
of all lines).
"""

import json
import random

from quillstat.functions.stop_words import ENGLISH
from tests.support import timestamp_at

BOM = "\ufeff"

WORDS = [
    *"the of and a to The didn't it's well-known passer-by tick-tock-tick of-the king's".split(),
    *"king queen heaven richard understanding northumberland ÉTÉ Straße слово бо 𝔞𝔟𝔠".split(),
    *"end. end.” (so!) why?' ... Mr. a.b 1609 act3scene2 abc٣def ² love—hate north–south".split(),
    *[
        "https://www.example.com/page",
        "http://old.press.example/x",
        "e\u0301",
        "\uffee",
        "bi",
    ],
    *[
        "alpha\tbeta",
        "alpha\xa0beta",
        "king\x01",
        "one\u2028two",
        "x\x85y",
        BOM + "mark",
        "",
        "—",
    ],
]

PEOPLE = [
    (first, last)
    for first in ("Ann", "Bo", "Éva")
    for last in ("Reed", "Reid", "O'Hara", "Ng")
]
EDGE_CASE_NAMES = [
    None,
    "",
    "Homer",
    "Reed Ann",
    "REED, ANN",
    "Reed,  Ann Marie",
    ", Bo",
]
SUBJECTS = ["Sea", "War", "war", "Verse", None]
N_BOOKS = 60


def book_url(book_id: int) -> str:
    return f"https://books.example/{book_id % 25}.txt"


def _random_line(rng: random.Random, book_id: int) -> str:
    words = rng.choices(
        [*WORDS, "own" + "abcdefghijkl"[book_id % 12]], k=rng.randrange(9)
    )
    return " ".join(words)


def _random_author(rng: random.Random, book_id: int) -> str | None:
    first, last = PEOPLE[book_id % len(PEOPLE)]
    return rng.choice(EDGE_CASE_NAMES) if rng.random() < 0.15 else f"{last}, {first}"


def _random_title(rng: random.Random) -> str | None:
    biography_title = "A Life of {} {}".format(*rng.choice(PEOPLE))
    collection_titles = ["The Complete\nWorks", "Works, complete", "Incomplete works"]
    return rng.choice(["Poems", *collection_titles, biography_title, None])


def _random_formats(rng: random.Random, book_id: int) -> dict | None:
    edge_cases = [
        None,
        {},
        {"text/plain": None},
        {"text/plain; charset=utf-8": book_url(book_id)},
    ]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.15
        else {"text/plain": book_url(book_id)}
    )


def book_lines(rng: random.Random) -> list[tuple]:
    def random_read_at():
        return timestamp_at(rng.randrange(-20, 250) * 600 + rng.choice([0, 1e-6]))

    line_nos_by_book = {
        book_id: rng.sample(range(1, 60), rng.randrange(1, 40))
        for book_id in range(5, 65)
    }
    line_nos_by_book[1] = rng.sample(range(-2000, 6000), 600)
    line_nos_by_book[2] = [
        -(2**61),
        *range(0, 40_000, 1024),
        *range(2**22, 2**26, 2**21),
        2**61,
    ]
    rows = [
        (book_id, line_no, _random_line(rng, book_id), random_read_at())
        for book_id, line_nos in line_nos_by_book.items()
        for line_no in line_nos
    ]
    edge_case_books = {
        3: [None, "", "the of 123."],
        4: ["solo solo", None, "solo"],
        70: [None],
        71: ["one\ntwo. three\rfour", "five.\r\n", "every word once"],
    }
    for book_id, values in edge_case_books.items():
        rows += [
            (book_id, line_no, value, timestamp_at(0))
            for line_no, value in enumerate(values)
        ]
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def catalog_books(rng: random.Random) -> list[tuple]:
    def random_author_record(book_id: int) -> dict:
        year = rng.choice([None, -70, -50, 1549, 1550, 1599, 1600, 1801])
        return {
            "name": _random_author(rng, book_id),
            "birth_year": year,
            "death_year": None,
        }

    def random_authors(book_id: int) -> list | None:
        author = random_author_record(book_id)
        edge_cases = [
            None,
            [],
            [None, author],
            [author, author],
            [author, random_author_record(book_id + 3)],
        ]
        return rng.choice(edge_cases) if rng.random() < 0.25 else [author]

    return [
        (
            book_id,
            rng.choice([None, 1, 2, 2, 7]),
            _random_title(rng),
            random_authors(book_id),
            rng.choices(SUBJECTS, k=rng.randrange(4)) if rng.random() < 0.9 else None,
            rng.choice(["en", "en", "en", "qaa", "qtz", "EN", None]),
            _random_formats(rng, book_id),
        )
        for book_id in range(N_BOOKS)
    ]


def book_downloads(rng: random.Random) -> list[tuple]:
    def random_text(book_id: int) -> str:
        n_lines = rng.randrange(1, 30)
        lines = (
            _random_line(rng, book_id) + rng.choice(["\n", "\r", "\r\n"])
            for _ in range(n_lines)
        )
        return (
            rng.choice(["", BOM, BOM * 2]) + "".join(lines) + rng.choice(["", "last"])
        )

    def random_fetched_at():
        return timestamp_at(rng.randrange(8) * 300 + rng.choice([0, 0.0015]))

    statuses = [200] * 6 + [404, None]
    downloads = [
        (book_url(b), random_fetched_at(), rng.choice(statuses), random_text(b))
        for b in [*range(17), *rng.choices(range(17), k=30), *[0] * 20]
    ]
    downloads += [
        (downloads[0][0], timestamp_at(2100), 200, downloads[0][3]),
        (book_url(1), timestamp_at(9000), 200, None),
    ]
    tokenless_texts = {17: "", 18: BOM, 19: "\n", 20: "The of 123.", 21: None}
    downloads += [
        (book_url(b), timestamp_at(600), 200, value)
        for b, value in tokenless_texts.items()
    ]
    downloads += [
        (book_url(17), timestamp_at(0), 200, "withdrawn words"),
        (book_url(22), timestamp_at(0), 503, "<p>busy</p>"),
    ]
    long_text = "\n".join(
        _random_line(rng, line_no // 1000) for line_no in range(10_000)
    )
    downloads.append((book_url(2), timestamp_at(3000), 200, long_text))
    rng.shuffle(downloads)
    return [(download_id, *download) for download_id, download in enumerate(downloads)]


def catalog_responses(rng: random.Random) -> list[tuple]:
    def random_result(book_id: int) -> dict | None:
        full_result = {
            "id": book_id,
            "title": _random_title(rng),
            "authors": [
                {"name": _random_author(rng, book_id), "birth_year": "unknown"}
            ],
            "formats": _random_formats(rng, book_id),
        }
        edge_cases = [
            None,
            {},
            full_result | {"id": None},
            full_result | {"authors": []},
        ]
        return rng.choice(edge_cases) if rng.random() < 0.1 else full_result

    def random_body(author_index: int) -> str | None:
        results = [
            random_result(author_index + len(PEOPLE) * rng.randrange(7))
            for _ in range(rng.randrange(6))
        ]
        valid_body = json.dumps(
            {"count": rng.choice([0, None, 1, 3, 40, 41]), "results": results}
        )
        invalid_bodies = [
            None,
            "",
            valid_body[:-1],
            valid_body + "x",
            f"[{valid_body}]",
            "<html>",
            '{"detail": "later"}',
        ]
        return rng.choice(invalid_bodies) if rng.random() < 0.2 else valid_body

    rows = []
    for response_id in range(160):
        author_index = rng.randrange(len(PEOPLE) - 1)
        name = " ".join(PEOPLE[author_index])
        query = rng.choice(
            [f"complete works {name.lower()}", name.lower(), name.lower(), name]
        )
        fetched_at = timestamp_at(rng.randrange(30) * 60 + rng.choice([0, 0, 1e-6]))
        rows.append(
            (
                response_id,
                query,
                fetched_at,
                rng.choice([200] * 8 + [500, None]),
                random_body(author_index),
            )
        )
    return rows


def author_requests(rng: random.Random) -> list[tuple]:
    def random_request_text() -> str | None:
        name_1, name_2 = (
            " ".join(rng.choice([PEOPLE[0]] * 4 + PEOPLE)) for _ in range(2)
        )
        valid_text = f"{name_1}, {name_2}".lower()
        edge_cases = [
            *(
                None,
                "",
                f"{name_1}, {name_2}",
                valid_text.replace(",", ""),
                valid_text.replace(", ", ","),
            ),
            *(
                f"dr {valid_text}",
                f"\t{valid_text} ".replace(" ", "\u2003 "),
                valid_text.replace("e", "", 1),
            ),
            *(
                "bo , - ?",
                "x" + valid_text,
                "reed ann, works complete",
                f"{name_1.lower()}, {name_1}",
            ),
        ]
        return rng.choice(edge_cases) if rng.random() < 0.4 else valid_text

    session_ids = [None, *[0] * 20, *range(40)]
    rows = [
        (
            i,
            rng.choice(session_ids),
            timestamp_at(rng.randrange(-3, 30) * 60),
            random_request_text(),
        )
        for i in range(250)
    ]
    rows += rng.choices(rows, k=25)
    rng.shuffle(rows)
    return rows


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    texts = [
        "\n".join(_random_line(rng, 0) for _ in range(n_lines))
        for n_lines in (1, 5, 5, 9, 10_000)
    ]
    sources = ["a", "a", None, "A", "b"]
    return {
        "book_lines": book_lines(rng),
        "catalog_books": catalog_books(rng),
        "book_downloads": book_downloads(rng),
        "catalog_responses": catalog_responses(rng),
        "author_requests": author_requests(rng),
        "stop_words": [
            *(
                (word, "en")
                for word in [*sorted(ENGLISH), "the", "king's", "Queen", "бо", ""]
            ),
            *((word, "qaa") for word in ["bi", "known", "king", "king"]),
        ],
        "pronunciations": [
            ("heaven", 3, ["H", "EH1", "V", "N"]),
            ("heaven", 2, ["H", "EH1", "AH0", "V", "AH0", "N"]),
            ("understanding", 1, []),
            ("wellknown", 1, ["EH1", None, "AH0", "OW1"]),
        ],
        "documents": [
            *(
                (i, text, "de", source)
                for i, (text, source) in enumerate(zip(texts, sources))
            ),
            (8, texts[1], None, "a"),
            (9, None, "en", "silent"),
        ],
    }
