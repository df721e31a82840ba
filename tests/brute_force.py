"""Pure-Python reference implementation of the library's logic, using brute-force pairwise comparison."""

import gzip
import re
import zlib
from datetime import datetime, timezone
from fractions import Fraction
from itertools import combinations, groupby


def normalize(text):
    return re.sub(r"[^a-z0-9\\]+", " ", text.lower()).strip(" ")[:4000]


def normalize_without_links(text):
    text = text.lower()
    for pattern in (r"https?://\S+", r"www\.\S+", "[^a-z0-9]"):
        text = re.sub(pattern, " ", text, flags=re.ASCII)
    return " ".join(word for word in text.split() if not word.isdigit())[:4000]


def shingles(text_norm, size=2):
    tokens = re.findall("[a-z0-9]{2,}", text_norm)
    return frozenset(
        " ".join(tokens[start : start + size])
        for start in range(len(tokens) - size + 1)
    )


def jaccard(left, right):
    intersection_size = len(left & right)
    return (
        Fraction(intersection_size, len(left) + len(right) - intersection_size)
        if intersection_size
        else 0
    )


def domain(url):
    match = re.search("https?://([^/]+)", url)
    return match[1] if match else ""


def timestamp(file_name):
    match = re.search(
        r"CC-MAIN-(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)-", file_name or "", re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()), tzinfo=timezone.utc)
    except ValueError:
        return None


def clean(pages):
    valid_pages = (
        page
        for page in pages
        if None not in (page["url"], page["text"], page["text_len"])
        and page["text_len"] >= 200
        and not re.search("porn|xxx|adult", page["url"], re.IGNORECASE | re.ASCII)
    )
    normalized_pages = (
        page | {"text_norm": normalize(page["text"])} for page in valid_pages
    )
    return [page for page in normalized_pages if len(page["text_norm"]) >= 200]


def place(page):
    return (
        page["crawl_id"],
        page["source_file"] is not None,
        page["source_file"] or "",
        page["url"],
        page["line_id"],
    )


def survivors(pages):
    first_by_key = {}
    for page in sorted(clean(pages), key=place):
        first_by_key.setdefault((page["crawl_id"], page["text_norm"]), page)
    crawls = groupby(first_by_key.values(), lambda page: page["crawl_id"])
    return [
        page | {"doc_id": doc_id}
        for _, crawl_pages in crawls
        for doc_id, page in enumerate(crawl_pages)
    ]


def pairs(pages, size=2, threshold=Fraction(3, 4)):
    """Return all near-duplicate pairs left after exact deduplication as (earlier page, later page, similarity)."""
    shingled = [(page, shingles(page["text_norm"], size)) for page in survivors(pages)]
    return [
        (a, b, similarity)
        for (a, shingles_a), (b, shingles_b) in combinations(shingled, 2)
        if a["crawl_id"] == b["crawl_id"]
        and (similarity := jaccard(shingles_a, shingles_b)) > threshold
    ]


def final_docs(pages):
    duplicate_ids = {b["line_id"] for _, b, _ in pairs(pages)}
    return [
        to_final_doc(page)
        for page in survivors(pages)
        if page["line_id"] not in duplicate_ids
    ]


def build_duplicate_audit(pages):
    """Return one audit row per removed near duplicate, paired with its most similar earlier match."""
    worst_first = sorted(
        pairs(pages),
        key=lambda pair: (-pair[2], pair[0]["url"], pair[0]["doc_id"]),
        reverse=True,
    )
    best_matches = {b["line_id"]: (a, b, float(value)) for a, b, value in worst_first}
    return [
        {
            f"{name}_{side}": value
            for side, page in zip("ab", (a, b))
            for name, value in to_final_doc(page).items()
        }
        | {
            "crawl_id": a["crawl_id"],
            "jaccard_distance": 1 - similarity,
            "jaccard_similarity": similarity,
            "match_rank": 1,
        }
        for a, b, similarity in best_matches.values()
    ]


def to_final_doc(page):
    crawled_at = timestamp(page["source_file"])
    return page | {
        "crawl_file_timestamp": crawled_at,
        "crawl_date": crawled_at and crawled_at.date(),
        "domain": domain(page["url"]),
        "minhash_num_tables": 4,
        "dedup_method": "exact_plus_minhash",
        "record_status": "kept",
    }


def gunzip(file):
    """Return the decompressed content, or None if the file is not a readable WET archive."""
    if not file["source_file"].endswith(".warc.wet.gz") or not file["file_bytes"]:
        return None
    try:
        return gzip.decompress(file["file_bytes"])
    except (OSError, EOFError, zlib.error):
        return None


def decode(content):
    return re.sub("\r\n?", "\n", content.decode(errors="ignore"))


def records(files):
    parsed_records = []
    for file in files:
        raw_records = re.split(r"(?m)^(?=WARC/1\.0)", decode(gunzip(file) or b""))
        for record_no, raw_record in enumerate(filter(None, raw_records), start=1):
            header_block, body = re.fullmatch(
                r"((?:[^\n]+\n?)*+)(.*)", raw_record, re.DOTALL
            ).groups()
            headers = {
                name: value.strip()
                for name, value in re.findall("(?m)^([^:\n]*):(.*)", header_block)
            }
            parsed_records.append(
                {
                    "source_file": file["source_file"],
                    "crawl_id": file["crawl_id"],
                    "record_no": record_no,
                    "warc_type": headers.get("WARC-Type"),
                    "url": headers.get("WARC-Target-URI"),
                    "body": body.strip(),
                    "body_chars": len(body.strip()),
                }
            )
    return parsed_records


def extract_archive_docs(files):
    return [
        record
        | {
            "line_id": line_id,
            "text": record["body"][:4000],
            "text_len": min(record["body_chars"], 4000),
        }
        for line_id, record in enumerate(records(files))
        if record["warc_type"] == "conversion"
        and record["url"]
        and record["body_chars"] >= 200
    ]


def listed(manifest, files):
    manifest_keys = {
        (entry["crawl_id"], entry["wet_path"].split("/")[-1]) for entry in manifest
    }
    return [
        file
        for file in files
        if (file["crawl_id"], file["source_file"]) in manifest_keys
    ]
