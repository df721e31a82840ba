"""Small test tables covering edge cases. All pages, sites and corrupt files are synthetic."""

import gzip
import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pagesift import schemas
from tests import brute_force

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    "crawl_docs": to_arrow_schema(schemas.PARSED_DOCS).append(
        pa.field("parsed_at", _TIMESTAMP_TYPE)
    ),
    "published_docs": to_arrow_schema(schemas.FINAL_DOCS),
    "staged_docs": to_arrow_schema(schemas.FINAL_DOCS),
    "published_audit": to_arrow_schema(schemas.DUPLICATE_AUDIT),
    "wet_files": pa.schema(
        {"source_file": "string", "crawl_id": "string", "file_bytes": "binary"}
    ),
    "wet_manifest": pa.schema({"crawl_id": "string", "wet_path": "string"}),
    "landed_files": pa.schema({"object_name": "string", "size_bytes": "int64"}),
    "jsonl_lines": pa.schema(
        {"line_id": "int64", "file_name": "string", "json_line": "string"}
    ),
    "documents": pa.schema({"doc_id": "int64", "text": "string"}),
}

START_TIME = datetime(2025, 3, 20, tzinfo=timezone.utc)
DEFAULT_SOURCE_FILE = "CC-MAIN-20250320233000-20250321023000-00001.warc.wet.gz"
EDGE_CASE_CRAWL_ID = "_../odd: crawl+%41*"
EDGE_CASE_FILE_NAMES = [
    None,
    "",
    "export-1.warc.wet.gz",
    "cc-main-20250320233000-lower-case",
    "CC-MAIN-20250230000000-then-CC-MAIN-20250301000000-",
    "CC-MAIN-20251301000000-",
    "CC-MAIN-20250301240000-",
    "CC-MAIN-20250301235960-",
    "CC-MAIN-202503012359590-",
    "old/CC-MAIN-20240229235959-",
    "CC-MAIN-19691231235959-",
    "CC-MAIN-20250928023000-",
]
EDGE_CASE_URLS = [
    None,
    "",
    "HTTP://upper.example/",
    "http://user@host.example:8?q",
    "ftp://a.example/?to=http://b.example/c",
    "https://school.example/AdultEducation/xxx",
    "https://line.example\n/pOrN",
    "https://\N{FULLWIDTH TILDE}.example/",
    "https://\N{HERB}.example/",
    "https:///no-host",
]

VALID_JSON = {
    '{"source_file": "f", "url": "u", "text": " caf\\u00e9\\n\\ud83c\\udf3f", "text_len": 3}': (
        "f",
        "u",
        " café\n\N{HERB}",
        3,
    ),
    ' {"text": "t", "more": [1, {"url": 5}], "url": "u"}\r': (None, "u", "t", None),
    '{"url": null, "URL": 1, "text_len": -9223372036854775808}': (
        None,
        None,
        None,
        -(2**63),
    ),
    '{"text_len": "many", "text_len": 7, "url": "old", "url": "new"}': (
        None,
        "new",
        None,
        7,
    ),
    '{"text": "half \\ud83c"}': (None, None, "half \N{REPLACEMENT CHARACTER}", None),
    "{}": (None, None, None, None),
    '{"url": "u", "text": "t", "count": ' + "9" * 5000 + "}": (None, "u", "t", None),
    '{"url": "u", "text": "\\udf3f\\ud83c"}': (
        None,
        "u",
        "\N{REPLACEMENT CHARACTER}" * 2,
        None,
    ),
    '{"source_file":null,"url":"","text":"\\u0000\\/\\"\N{HERB}","text_len":-1}': (
        None,
        "",
        '\0/"\N{HERB}',
        -1,
    ),
    '{"url": "http://long.test/",\n"text": "'
    + "line\\n" * 50
    + '"}': (None, "http://long.test/", "line\n" * 50, None),
    '{"url": "u", "text": "'
    + "ab\\n" * 50_000
    + '"}': (None, "u", "ab\n" * 50_000, None),
}
INVALID_JSON = [
    '{"url": "cut sho',
    "[warn] retry 3",
    '[{"url": "u"}]',
    '{"url": "u"} {"url": "v"}',
    '{"url": "u"} trailing',
    "{'url': 'u'}",
    '{"url": "u",}',
    '{"url": 5}',
    '{"text": {"nested": 1}}',
    '{"text": "raw\ttab"}',
    '{"text_len": "12"}',
    '{"text_len": 1.0}',
    '{"text_len": true}',
    '{"text_len": 9223372036854775808}',
    '{"other": NaN}',
    '{"url": "u", "text": "t", "text_len": ' + "9" * 5000 + "}",
    '{"url": "u", "text": "t", "text_len": 01}',
    '{"url": "u", "text": "bad \\x escape"}',
    '{"url": "u", "text": "raw\ttab"}',
    '{"url": "u", "text": "t"}}',
    "null",
    "\N{NO-BREAK SPACE}",
]
BLANK_JSON = ["", " \t\r\n"]


def words(topic, count=60, start=0):
    """Return a text of distinct words. Texts with different topics share no bigrams."""
    return " ".join(f"{topic}word{i}" for i in range(start, start + count))


def make_near_duplicates(topic, count, edits=3, seed=0):
    """Yield near-duplicate texts from one template, each with up to `edits` words replaced by unique ones."""
    rng = random.Random(seed)
    for i in range(count):
        tokens = words(topic, 80).split()
        for edit in range(rng.randint(1, edits)):
            tokens[rng.randrange(len(tokens))] = f"own{i}x{edit}"
        yield " ".join(tokens)


def page(text, **overrides):
    text_len = None if text is None else len(text)
    return {
        "crawl_id": "spring",
        "source_file": DEFAULT_SOURCE_FILE,
        "text": text,
        "text_len": text_len,
        "parsed_at": START_TIME,
    } | overrides


def shuffle_and_assign_ids(pages, seed=0):
    """Shuffle the pages and fill in missing line IDs and URLs. The URLs sort in a different order from the IDs."""
    rng = random.Random(seed)
    pages = rng.sample(pages, len(pages))
    return [
        {
            "line_id": 3 * i - 50,
            "url": f"https://site{i % 4}.example/{rng.randrange(10**6)}",
        }
        | page
        for i, page in enumerate(pages)
    ]


def make_edge_case_pages():
    late_parsed_at = START_TIME + timedelta(hours=504, microseconds=1)
    pages = [
        page(words(f"file{i}"), source_file=name)
        for i, name in enumerate(EDGE_CASE_FILE_NAMES)
    ]
    pages += [
        page(words(topic), url=url)
        for i, url in enumerate(EDGE_CASE_URLS)
        for topic in (f"url{i}", "anyurl")
    ]
    pages += [
        page(words("stock").upper() + "!" * i, source_file=EDGE_CASE_FILE_NAMES[i % 3])
        for i in range(40)
    ]
    pages += [
        page(text, parsed_at=late_parsed_at if i % 5 else START_TIME)
        for i, text in enumerate(make_near_duplicates("family", 45, 5))
    ]
    pages += [
        page(
            words("chain", 60, 6 * step),
            parsed_at=START_TIME if step % 4 else late_parsed_at,
        )
        for step in range(25)
    ]
    # Subsets with similarities exactly at or close to the match, band and sweep thresholds.
    for overlap in (60, 61, 65, 70, 75, 76, 80, 84, 85, 90, 95):
        pages += [
            page(words(f"edge{overlap}", 101)),
            page(words(f"edge{overlap}", overlap + 1)),
        ]
    # Different texts with identical shingle sets, so that best matches tie on similarity and URL.
    for suffix, url, name in [
        ("a", "b", "1"),
        ("b", "a", "3"),
        ("c", "a", "2"),
        ("d", "a", "2"),
        ("e", "c", "4"),
    ]:
        pages.append(
            page(
                f"{words('tie')} {suffix}",
                url=f"https://{url}.example/",
                source_file=name,
            )
        )
    # Texts with zero, one or two shingles.
    pages += [
        page(text)
        for text in ("a " * 150, "b " * 150, "x" * 199, "x" * 200, "x" * 300 + " y")
    ]
    pages += [
        page(text)
        for text in (
            "aa " * 90,
            "aa " * 91,
            "aa bb " * 60,
            "bb aa " * 60,
            "aa " * 90 + "bb",
        )
    ]
    pages += [
        page(None, text_len=500),
        page(words("unstated"), text_len=None),
        page(words("understated"), text_len=199),
        page("overstated", text_len=200),
        page("привет мир " * 40),
        page(
            "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}ZMIR 5\N{KELVIN SIGN} naïve C:\\dir\\ab "
            + words("script")
        ),
        page(
            "HTTPS://a.example/x\N{NO-BREAK SPACE}y\vz awww.b.c v2 12 3.5 www. "
            + words("links")
        ),
        page("abc " * 1100 + "one ending"),
        page("abc " * 1100 + "another ending"),
        page(words("ontime"), parsed_at=START_TIME + timedelta(hours=504)),
        page(words("displaced"), source_file="b"),
        page(words("displaced"), source_file="a", parsed_at=late_parsed_at),
        page("too short", crawl_id="nothing clean"),
        page(words("stock"), crawl_id="007", source_file=None),
    ]
    pages += [
        page(text, crawl_id=EDGE_CASE_CRAWL_ID)
        for text in make_near_duplicates("family", 6, 5)
    ]
    return shuffle_and_assign_ids(pages)


def make_final_docs(crawl_id, texts, seed=0):
    """Build documents matching the transform's output, with placeholder signatures, spread over ten dates."""
    pages = [
        page(
            text,
            crawl_id=crawl_id,
            source_file=f"CC-MAIN-2025011{i % 10}120000-",
            url=f"http://s{i % 3}.test/{i}",
        )
        for i, text in enumerate(texts)
    ]
    signature = {"minhash_signature_json": "[[1.0],[2.0],[3.0],[1.25E7]]"}
    return [
        brute_force.to_final_doc(doc) | signature
        for doc in brute_force.survivors(shuffle_and_assign_ids(pages, seed))
    ]


def with_dirty_rows(rows):
    overrides = [
        {"domain": None},
        {"domain": ""},
        {"domain": "S0.test"},
        {"text_len": None},
        {"text_len": 1},
        {"crawl_date": None},
        {"url": "https://xxx.test/"},
        {"text_norm": "Shorter, and not normal: é"},
        {"doc_id": 900},
        {"minhash_signature_json": None},
        {"minhash_signature_json": " [ [1], [-0.0],\n[3e0], [12500000.0] ] "},
        {"minhash_signature_json": "[[1],[0],[3],[4]]"},
        {"minhash_signature_json": "[[1],[2],[3]]"},
        {"minhash_signature_json": "[[1],[2],[3],[4,5]]"},
        {"minhash_signature_json": '[[1],[2],["3"],[null]]'},
        {"minhash_signature_json": "[[01],[2],[3],[4]]"},
    ]
    return rows + rows[:2] + [row | override for row, override in zip(rows, overrides)]


def make_audit_row(crawl_id, doc_id_a, doc_id_b, similarity=0.8):
    doc_fields = {
        f"{name}_{side}": value
        for side, doc_id in (("a", doc_id_a), ("b", doc_id_b))
        for name, value in [
            ("doc_id", doc_id),
            ("source_file", DEFAULT_SOURCE_FILE),
            ("domain", "é" * (doc_id % 3)),
            ("url", "u"),
        ]
    }
    return doc_fields | {
        "crawl_id": crawl_id,
        "jaccard_distance": 1 - similarity,
        "jaccard_similarity": similarity,
    }


def make_wet_record(
    body, url="https://site.example/", kind="conversion", line_end="\r\n"
):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Target-URI: {url}",
        "Content-Length: 1",
        "",
        body,
        "",
        "",
    ]
    return line_end.join(lines).encode()


def make_archive(name, *members, crawl_id="spring"):
    content = b"".join(gzip.compress(member, mtime=0) for member in members)
    return {
        "crawl_id": crawl_id,
        "source_file": f"{name}.warc.wet.gz",
        "file_bytes": content,
    }


def make_edge_case_archives():
    text = words("raw").encode()
    edge_case_records = [
        b"text before the first marker\n",
        make_wet_record("about this file", kind="warcinfo"),
        make_wet_record(
            f"\N{IDEOGRAPHIC SPACE}\x1f {words('padded')}\N{NO-BREAK SPACE}\x85",
            url="\thttp://pad.test/\x1c",
        ),
        make_wet_record(
            f"{words('inner')} WARC/1.0\nWARC-Type: metadata\n\nmore\N{LINE SEPARATOR}WARC/1.0 \x00",
            line_end="\n",
        ),
        make_wet_record(f"{words('split')}\nWARC/1.0 in the body\n{words('lost')}"),
        make_wet_record(words("lonecr"), line_end="\r"),
        make_wet_record(words("nourl"), url=" "),
        make_wet_record(words("blocked"), url="http://adult.test/"),
        make_wet_record("\N{HERB}" * 199),
        make_wet_record("\N{HERB}" * 200),
        make_wet_record("abc " * 1100),
        b"WARC/1.0\nWARC-Type: x\nWARC-Target-URI: old\nWARC-Type:conversion\nWARC-Target-URI: a: b\n\n"
        + text
        + b"\n",
        b"WARC/1.0\nwarc-type: conversion\n WARC-Target-URI: indented\n\n"
        + text
        + b"\n",
        b"WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: no-empty-line\n \n"
        + text
        + b"\n",
        b"WA\xffRC/1.0\r\xc3\nWARC-Type: conversion\nWARC-Target-URI: bytes\n\n\xef\xbf\xbd\xed\xa0\x80 x "
        + text,
        b"\nWARC/1.0\nWARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: last\n\nzz "
        + text
        + b"\xe2\x82",
    ]
    near_duplicates = [
        make_wet_record(variant, f"http://shop.test/{i % 7}")
        for i, variant in enumerate(make_near_duplicates("shop", 12))
    ]
    valid_archive = make_archive(
        "sound", make_wet_record(words("sound")), make_wet_record(words("more"))
    )
    content = valid_archive["file_bytes"]
    corrupt_contents = {
        "cut-short": content[:-5],
        "bad-checksum": content[:-8] + bytes(8),
        "trailing-bytes": content + b"more",
        "zero-padded": content + bytes(9),
        "not-gzip": make_wet_record(words("plain")),
        "no-bytes": b"",
        "unfetchable": None,
    }
    return [
        make_archive("CC-MAIN-20250320233000-odd", *edge_case_records),
        make_archive(
            "CC-MAIN-20250230000000-family",
            b"".join(near_duplicates + near_duplicates[:2]),
        ),
        make_archive("nothing-inside", b""),
        make_archive(
            "starts-with-empty-line", b"\n" + make_wet_record(words("second"))
        ),
        make_archive(
            "_hidden: 100% é+[1]",
            make_wet_record(words("name")),
            crawl_id=EDGE_CASE_CRAWL_ID,
        ),
        make_archive(
            "only-info",
            make_wet_record("about", kind="warcinfo"),
            crawl_id="no documents",
        ),
        valid_archive,
        valid_archive | {"source_file": "other-suffix.warc.wet.gz.tmp"},
        *(
            valid_archive | {"source_file": f"{name}.warc.wet.gz", "file_bytes": value}
            for name, value in corrupt_contents.items()
        ),
    ]


def make_manifest(files):
    return [
        {
            "crawl_id": file["crawl_id"],
            "wet_path": f"crawl-data/{file['crawl_id']}/{i % 3}/{file['source_file']}",
        }
        for i, file in enumerate(files)
    ]


def make_edge_case_tables():
    pages = make_edge_case_pages()
    files = make_edge_case_archives()
    shared_texts = [
        words("stock"),
        *make_near_duplicates("family", 5, 5),
        "aa " * 95,
        "a " * 150,
    ]
    old_texts = [words(f"old{i}") for i in range(25)]
    published_docs = (
        make_final_docs("winter", shared_texts + old_texts)
        + make_final_docs(EDGE_CASE_CRAWL_ID, old_texts[:4])
        + make_final_docs("007", [words("lone")])
    )
    rerun_docs = make_final_docs(
        "winter",
        shared_texts + old_texts[:18] + [words("changed")] + old_texts[19:22],
        seed=1,
    )
    rerun_docs += [
        rerun_docs[0] | {"url": "http://added.test/"},
        rerun_docs[1] | {"text_norm": "x"},
    ]
    audit_rows = [
        make_audit_row("winter", doc_id, doc_id + 1) for doc_id in range(30, 70)
    ]
    audit_rows += [
        make_audit_row("winter", 2, duplicate_id, 0.76 + duplicate_id / 1000)
        for duplicate_id in (30, 35, *range(100, 120), 100, 101)
    ]
    audit_rows += [
        make_audit_row("winter", 2, 101, 0.99),
        make_audit_row("winter", 9, 9),
        make_audit_row("winter", 500, 8),
    ]
    audit_rows += [
        make_audit_row("unpublished", 1, 2),
        make_audit_row(EDGE_CASE_CRAWL_ID, 0, 31),
    ]
    manifest = make_manifest(files[:-8] + files[-7:] + files[:2])
    manifest += [
        {"crawl_id": "spring", "wet_path": path}
        for path in ("", "folder/", "/gone", "sound.warc.wet.gz ")
    ]
    manifest += [{"crawl_id": "nothing there", "wet_path": "sound.warc.wet.gz"}]
    landed_sizes = {
        "raw/spring/": 0,
        f"raw/spring/{files[0]['source_file']}": len(files[0]["file_bytes"]),
        f"raw/spring/{files[1]['source_file']}": 0,
        "raw/spring/gone": 5,
        "raw/spring/sound.warc.wet.gz": 7,
        "raw/spring/not-gzip.warc.wet.gz.incomplete": 3,
    }
    lines = [
        *VALID_JSON,
        *INVALID_JSON,
        *BLANK_JSON,
        *[json.dumps({"url": "u", "text": "twice"})] * 2,
    ]
    return {
        "crawl_docs": pages,
        "documents": [{"doc_id": row["line_id"], "text": row["text"]} for row in pages],
        "published_docs": with_dirty_rows(published_docs),
        "staged_docs": with_dirty_rows(make_final_docs("autumn", old_texts[5:], seed=2))
        + rerun_docs,
        "published_audit": [row | {"match_rank": 1} for row in audit_rows],
        "wet_files": files,
        "wet_manifest": manifest,
        "landed_files": [
            {"object_name": name, "size_bytes": size}
            for name, size in landed_sizes.items()
        ],
        "jsonl_lines": [
            {"line_id": i, "file_name": "a.jsonl", "json_line": line}
            for i, line in enumerate(lines)
        ],
    }


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
