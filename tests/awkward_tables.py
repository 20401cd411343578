"""Small edge-case tables. All values, including the corrupted ones, are synthetic."""

import json

from tests.builders import (
    timestamp_at,
    make_crossref_payload,
    day,
    make_page_body,
    make_catalog_record,
    make_registry_payload,
    make_snapshot,
)

# Sorts after U+FF21 by code point, but before it in UTF-16.
NON_BMP_CHAR = "\U00020bb7"
HTML = "<html>\n<body>Service unavailable</body></html>"

REGISTRY_LINES = [
    *make_snapshot(
        1, *(f"f{n}\tL1" for n in range(20)), "a\tL1", "back\tL2", "early\tL2", "b\t"
    ),
    *make_snapshot(2, "a\tshort"),
    *make_snapshot(3, *(f"f{n}\tL1" for n in range(20)), "a\tL1", 'b\t""'),
    *make_snapshot(
        4, *(f"f{n}\tL9" for n in range(20)), "twice\tL1", "same\tL1", "same\tL1"
    ),
    *make_snapshot(4, '"twice"\tL2', "twice\t", "\tL1", part=1),
    *make_snapshot(
        5,
        *(f"f{n}\tL9" for n in range(20)),
        "",
        "one",
        "x\ty\tz",
        '"open\tL1',
        'a"b\tL1',
    ),
    *make_snapshot(5, '"a"x\tL1', 'a\t"L1" ', "\t", "line\nbreak\tL\r1", part=1),
    *make_snapshot(
        6, *(f"f{n}\tL1" for n in range(10)), "a\tL1", "back\tL2", "b\tL2", "c\tL2"
    ),
    *make_snapshot(
        6, '""\tL1', '"t\tab"\t"say ""hi"""', " pad \t L1", "d\t", "e\tL7", part=1
    ),
    *make_snapshot(
        6, "ISSN\tISSN-L", f"{NON_BMP_CHAR}\tL1", "Ａ\tL1", "m1\tL1", "m2\tL1", part=2
    ),
    *make_snapshot(6, "m3\t", "L1\tL1", "L3\tL8", "issn\tissn_l", part=3),
]

ISSN_MAP = [
    ("a", "L1"),
    ("b", "L1"),
    ("c", "L2"),
    ("d", None),
    ("e", "L4"),
    ("L1", "L1"),
    ("L3", "L3"),
    ("", "L3"),
    (" a", ""),
    (NON_BMP_CHAR, "L2"),
    ("Ａ", "L2"),
    ("0317-8471", "L2"),
    ("to-null", "d"),
    ("loop1", "loop2"),
    ("loop2", "loop1"),
    ("into-loop", "loop1"),
    *((f"step{n}", f"step{n + 1}") for n in range(5)),
]

MANUAL_MAP = [
    ("m1", "L1"),
    ("m2", None),
    ("m3", None),
    ("c", "L3"),
    ("own", "L5"),
    ("step5", "a"),
]

MALFORMED_GRAPH = {
    "@graph": [None, "text", 7, [], {"@id": None, "mainTitle": {"a": 1}}, {"@id": 5}]
}

JOURNALS = [
    (
        "L1",
        ["b", "a", None, "a"],
        ' "Tide\x98" ',
        "Harbor",
        make_crossref_payload(title=' "C" '),
        None,
    ),
    (
        "L2",
        None,
        "TIDE.",
        None,
        None,
        make_registry_payload("L2", {"mainTitle": 'Say "hi"\t'}),
    ),
    (
        "L3",
        [],
        "",
        "",
        make_crossref_payload(title="  ", publisher="A CROSSREF Testing Unit"),
        "null",
    ),
    (
        "L4",
        ["a", ""],
        "a,b\r\nc",
        "x\\",
        make_crossref_payload(title=["T"], publisher=12),
        '{"@graph": {}}',
    ),
    (
        "L5",
        ["z", "a"],
        "ΟΔΟΣ",
        "Harbor",
        '{"message": "gone"}',
        make_registry_payload("L5", {"name": ["N"]}),
    ),
    (
        "L6",
        ["z"],
        "οδοσ",
        '"',
        '{"message": {"title": "cut',
        make_registry_payload("L6", {"mainTitle": None}),
    ),
    (
        "",
        [NON_BMP_CHAR],
        "\x00",
        " ",
        make_crossref_payload(title="T") + " x",
        json.dumps(MALFORMED_GRAPH),
    ),
    (
        "issn_l",
        ['q"'],
        "İz",
        "\\N",
        "[]",
        make_registry_payload("issn_l", {"mainTitle": True, "name": 3}),
    ),
    (
        "P1",
        ["p"],
        "i\u0307z",
        None,
        make_crossref_payload(publisher="crossref\t test"),
        '{"@graph": null}',
    ),
    (
        "P2",
        ["p"],
        None,
        None,
        make_crossref_payload(publisher="Crossref Test", title=None),
        "{'a': 1}",
    ),
    (
        "P3",
        None,
        "-",
        "\xa0P\xa0",
        "",
        make_registry_payload("P3", {"mainTitle": []}, {"mainTitle": [None]}),
    ),
]

MANUAL_PROPS = [
    ("L2", None, "M"),
    ("L2", None, "M"),
    ("L5", ' "B" ', None),
    ("L5", " ", ""),
    ("P2", None, "Rescued"),
    ("L6", "T", "my crossref test"),
    ("new", "Curated", None),
    ("unknown", "U", "U"),
    (None, "N", None),
]

METADATA_RESPONSES = [
    (
        1,
        "L1",
        "crossref",
        timestamp_at(5),
        200,
        make_crossref_payload(title="Newest", publisher=' "A" '),
    ),
    (
        2,
        "L1",
        "crossref",
        timestamp_at(1),
        200,
        make_crossref_payload(title="Late", publisher="A"),
    ),
    (
        3,
        "L1",
        "crossref",
        timestamp_at(2),
        200,
        make_crossref_payload(title="Tie", publisher="B"),
    ),
    (
        3,
        "L1",
        "crossref",
        timestamp_at(2),
        200,
        make_crossref_payload(title="Tie", publisher="B"),
    ),
    (
        4,
        "L1",
        "crossref",
        timestamp_at(2),
        200,
        make_crossref_payload(title="Tie", publisher="A\x01"),
    ),
    (
        5,
        "L1",
        "crossref",
        timestamp_at(9),
        500,
        make_crossref_payload(title="Error", publisher="E"),
    ),
    (6, "L1", "issn", timestamp_at(1), 200, HTML),
    (7, "L1", "issn", timestamp_at(1), None, None),
    (8, "L2", "crossref", timestamp_at(1), 200, "[]"),
    (9, "L2", "other", timestamp_at(1), 200, make_crossref_payload(title="Other")),
    (10, "L4", "crossref", timestamp_at(3), 200, make_crossref_payload(publisher=7)),
    (
        11,
        "L4",
        "issn",
        timestamp_at(3),
        200,
        make_registry_payload("L4", {"mainTitle": "First"}),
    ),
    (
        12,
        "L4",
        "issn",
        timestamp_at(3),
        200,
        make_registry_payload("L4", {"mainTitle": "Second"}),
    ),
    (
        13,
        "used",
        "crossref",
        timestamp_at(1),
        200,
        make_crossref_payload(title="Fresh", publisher=""),
    ),
    (14, "L2", "crossref", timestamp_at(2), 200, None),
    (
        15,
        "P3",
        "crossref",
        timestamp_at(2),
        200,
        make_crossref_payload(publisher="Crossref test"),
    ),
    (
        16,
        "L2",
        "crossref",
        timestamp_at(3),
        200,
        make_crossref_payload(publisher="Trailing") + "}",
    ),
]

DOI_ISSNS = [
    ("10.1/one", "a", "L1", timestamp_at(0), timestamp_at(1)),
    ("10.1/one", "a", "L1", timestamp_at(0), timestamp_at(1)),
    ("10.1/one", "b", None, timestamp_at(0), timestamp_at(168)),
    ("10.1/one", "c", "L9", timestamp_at(-5), timestamp_at(200)),
    ("10.1/two", "a", "L1", timestamp_at(23.5), timestamp_at(24)),
    ("10.1/two", "c", "L2", timestamp_at(23.5), timestamp_at(24)),
    ("10.1/two", "n/a", None, timestamp_at(23.5), timestamp_at(24)),
    ("10.1/two", "e", "L4", None, timestamp_at(300)),
    ("10.2/undated", "d", "L3", None, timestamp_at(2)),
    ("10.2/undated", None, "used", None, timestamp_at(2)),
    ("10.2/undated", "", "used", None, timestamp_at(400)),
    ("10.2/future", "u2", "used", timestamp_at(900), timestamp_at(1)),
    ("10.2/future", "u2", "used", timestamp_at(900), timestamp_at(399)),
    ("10.3/none", None, None, timestamp_at(3), timestamp_at(4)),
    ("", " ", "new", timestamp_at(3), timestamp_at(171.01)),
    ("no-slash", "issn", "loop1", timestamp_at(-9000), timestamp_at(5)),
    ("10.4/a", "03178471", None, timestamp_at(3), timestamp_at(4)),
    ("10.4/a", " 0317-8471\n", None, timestamp_at(3), timestamp_at(4)),
    ("10.4/a", "0317-8472", None, timestamp_at(3), timestamp_at(4)),
    ("10.4/a", "1050-124x", None, timestamp_at(3), timestamp_at(4)),
    ("10.4/b", "1050-124X", None, timestamp_at(3), timestamp_at(4)),
    ("10.4/b", "100000-0001", None, timestamp_at(3), timestamp_at(4)),
    ("10.4/b", "0317-8471\n", None, timestamp_at(3), timestamp_at(4)),
    ("10.4/b", "٠٣١٧-٨٤٧١", None, timestamp_at(3), timestamp_at(4)),
]

DB_CATALOG = [
    (
        -7,
        "L1",
        '["\\ufeffmark", "a", "b", "a", null, "", 12, true, ["x"]]',
        None,
        "Tide",
    ),
    (9, "L2", '["b", "c", "q\\"\\n\\\\"]', None, "The Tide"),
    (10, None, '["c", "alone"]', None, "tide"),
    (11, "L2", '["b", "c", "q\\"\\n\\\\"]', None, None),
    (12, "L3", '["p", "\\ud842\\udfb7"]', None, ""),
    (13, "L4", "[]", None, "οδος"),
    (14, "L5", None, None, "x"),
    (15, "L6", '["cut"', None, "x"),
    (16, "", '"text"', None, "x"),
    (17, "L6", '["trailing"] 1', None, "x"),
    (20, "L7", '["merged"]', 10, "x"),
    (21, "L7", "null", 20, "x"),
    (22, "L7", "", 22, "x"),
    (23, "L7", "{}", 22, "x"),
    (24, "L7", None, 404, "x"),
    (2**62, "L7", None, 24, "x"),
]

FIRST_RECORDS = [
    make_catalog_record("10", "L1", ["a", "b", None, "a"]),
    make_catalog_record(9, "L2", ["b", 5, 'q"\\\n']),
]
MALFORMED_RECORDS = [
    None,
    "text",
    {},
    make_catalog_record(None, None, ["solo"]),
    make_catalog_record("9", "N1", "text"),
]

API_PAGES = [
    (1, day(1), 1, 1, 200, make_page_body(3, FIRST_RECORDS)),
    (1, day(1), 3, 1, 200, make_page_body(3, FIRST_RECORDS)),
    (2, day(1), 1, 1, 200, HTML),
    (2, day(1), 1, 2, 200, make_page_body(1, FIRST_RECORDS)),
    (3, day(1), 1, 1, 200, make_page_body("1", FIRST_RECORDS)),
    (4, day(1), 1, 1, 200, make_page_body(1.0, FIRST_RECORDS)),
    (5, day(1), 2, 1, 200, make_page_body(2, FIRST_RECORDS)),
    (6, day(1), 1, 7, 200, make_page_body(1, FIRST_RECORDS)),
    (7, day(1), 1, 1, 200, None),
    (7, day(1), 1, 2, 200, make_page_body(1, FIRST_RECORDS)),
    (
        1,
        day(2),
        0,
        1,
        200,
        make_page_body(0, [make_catalog_record("0", "L0", ["zero"])]),
    ),
    (1, day(2), 1, 1, None, None),
    (1, day(2), 1, 2, 200, make_page_body(2, FIRST_RECORDS)),
    (1, day(2), 1, 3, 200, make_page_body(1, [])),
    (1, day(2), 2, 1, 200, make_page_body(4, None)),
    (1, day(2), 3, 6, 200, make_page_body(2, [*MALFORMED_RECORDS, *FIRST_RECORDS])),
    (
        1,
        day(2),
        4,
        1,
        200,
        make_page_body(4, [make_catalog_record("4", "L4", ["beyond"])]),
    ),
    (2, day(2), 1, 1, 200, make_page_body(0, {"id": "1"})),
    (
        3,
        day(2),
        1,
        1,
        200,
        make_page_body(
            1,
            [
                make_catalog_record("", "P1", ["", "p"]),
                make_catalog_record("2", "N2", []),
            ],
        ),
    ),
]

EDGE_CASE_TABLES = {
    "registry_lines": REGISTRY_LINES,
    "issn_map": ISSN_MAP,
    "manual_map": MANUAL_MAP,
    "journals": JOURNALS,
    "manual_props": MANUAL_PROPS,
    "metadata_responses": METADATA_RESPONSES,
    "doi_issns": DOI_ISSNS,
    "seen_issns": [("a",), ("gone",), ("ISSN 0317-8471",)],
    "db_catalog": DB_CATALOG,
    "api_pages": API_PAGES,
    "db_catalog_map": [
        ("a", "L1", -7),
        ("b", "L1", 11),
        ("alone", None, 10),
        ("old", None, None),
    ],
    "api_catalog_map": [
        ("a", "L1", "10"),
        ("b", "L2", "10"),
        ("solo",),
        ("old", "", ""),
    ],
}
