"""Test the feed queries against a reference parser built on the standard library."""

import re
from datetime import datetime, timezone
from xml.etree import ElementTree

from paperloom.plans.ingest import MetadataStore, read_feed
from paperloom.queries import metadata, streams
from paperloom.sources.feed import (
    ENTRY_FIELDS,
    FeedFormat,
    parse_pages,
    filter_valid_entries,
)
from paperloom.sources.files import read_feed_folder, read_json_lines
from paperloom.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    current,
    group_rows_by,
    paper_id,
    collect_rows,
    split_id,
    read_table_rows,
)


def value(text):
    return (text or "").strip() or None


def parse_utc_timestamp(text):
    try:
        parsed = datetime.fromisoformat(value(text) or "")
    except ValueError:
        return None
    return parsed.astimezone(timezone.utc) if parsed.tzinfo else None


def parse_entry(element):
    def get_attributes(path, name):
        return [value(node.get(name)) for node in element.findall(path)]

    entry = {
        "entry_id": value(element.findtext("id")),
        "title": value(element.findtext("title")),
        "summary": value(element.findtext("summary")),
        "authors": list(
            filter(None, (value(name.text) for name in element.findall("author/name")))
        ),
        "primary_category": next(
            iter(get_attributes("{*}primary_category", "term")), None
        ),
        "categories": list(filter(None, get_attributes("category", "term"))),
        "published": parse_utc_timestamp(element.findtext("published")),
        "updated": parse_utc_timestamp(element.findtext("updated")),
        "pdf_url": next(iter(get_attributes("link[@title='pdf']", "href")), None),
    }
    has_valid_id = re.fullmatch(
        r"http://papers\.example/abs/.+v\d+", entry["entry_id"] or ""
    )
    return {**entry, "valid": bool(has_valid_id and entry["updated"])}


def parse_feed_pages(data_dir):
    for page in read_table_rows(data_dir, "feed_pages"):
        try:
            root = ElementTree.fromstring(page["body"] or "")
        except ElementTree.ParseError:
            root = ElementTree.Element("broken")
        is_valid_feed = root.tag == "feed"
        elements = root.findall("entry") if is_valid_feed else []
        entries = [
            {**page, **parse_entry(element), "entry_no": n}
            for n, element in enumerate(elements, 1)
        ]
        total = value(root.findtext("{*}totalResults")) or ""
        yield {
            **page,
            "sound": is_valid_feed,
            "entries": entries,
            "total": int(total) if is_valid_feed and total.isdigit() else None,
        }


def read_valid_entries(data_dir):
    return [
        entry
        for page in parse_feed_pages(data_dir)
        for entry in page["entries"]
        if entry["valid"]
    ]


def get_latest_by_base_id(entries):
    for base_id, group in group_rows_by(
        entries, lambda entry: split_id(paper_id(entry))[0]
    ).items():
        yield base_id, max(
            group, key=lambda e: (*get_version_key(e), e["page_id"], e["entry_no"])
        ), len(group)


def get_version_key(entry):
    return split_id(paper_id(entry))[1], entry["updated"]


def select_fields(row, *names):
    return {name: row[name] for name in names}


def test_entries_and_rejects(spark, any_dir, out):
    expected = [
        select_fields(entry, "page_id", "entry_no", *ENTRY_FIELDS)
        for entry in read_valid_entries(any_dir)
    ]
    assert_same_rows(
        collect_rows(metadata.read_feed_entries(spark, any_dir, out)), expected
    )

    pages = list(parse_feed_pages(any_dir))
    malformed_pages = [
        {"page_id": page["page_id"], "entry_no": None}
        for page in pages
        if not page["sound"]
    ]
    invalid_entries = [
        select_fields(entry, "page_id", "entry_no")
        for page in pages
        for entry in page["entries"]
        if not entry["valid"]
    ]
    rejects = spark.read.parquet(f"{out}/rejects").filter("reason IS NOT NULL")
    assert_same_rows(
        collect_rows(rejects.select("page_id", "entry_no")),
        malformed_pages + invalid_entries,
    )


def test_paging_audit(spark, any_dir):
    expected = []
    for harvest_id, pages in group_rows_by(
        parse_feed_pages(any_dir), "harvest_id"
    ).items():
        total = max(
            (page["total"] for page in pages if page["total"] is not None), default=None
        )
        fetched_offsets = {
            page["start_index"] + n
            for page in pages
            for n in range(len(page["entries"]))
        }
        missing_offsets = set(range(total or 0)) - fetched_offsets
        entry_ids = [
            entry["entry_id"]
            for page in pages
            for entry in page["entries"]
            if entry["valid"]
        ]
        expected.append(
            {
                "harvest_id": harvest_id,
                "n_pages": len(pages),
                "n_unsound": sum(not page["sound"] for page in pages),
                "total_results": total,
                "n_entries": len(entry_ids),
                "n_distinct": len(set(entry_ids)),
                "n_missing": None if total is None else len(missing_offsets),
                "resume_at": min(missing_offsets, default=None),
            }
        )
    assert_same_rows(collect_rows(metadata.audit_feed_paging(spark, any_dir)), expected)


def test_ingest(spark, any_dir, out):
    filtered_entries = [
        entry
        for entry in read_valid_entries(any_dir)
        if {"cs.AI", "cs.LG"} & set(entry["categories"])
        if entry["published"] and 2023 <= entry["published"].year < 2025
    ]
    expected = [
        {
            **select_fields(
                entry, "title", "primary_category", "published", "updated", "pdf_url"
            ),
            **{name: ", ".join(entry[name]) for name in ("authors", "categories")},
            "base_id": base_id,
            "paper_id": paper_id(entry),
            "abstract": entry["summary"],
            "n_deliveries": n_deliveries,
        }
        for base_id, entry, n_deliveries in get_latest_by_base_id(filtered_entries)
    ]
    for _ in range(2):
        assert_same_rows(
            collect_rows(metadata.ingest_metadata(spark, any_dir, out)), expected
        )
    parquet_df = spark.read.parquet(f"{out}/parquet")
    assert_same_rows(
        collect_rows(read_json_lines(spark, f"{out}/jsonl", parquet_df.schema)),
        collect_rows(parquet_df),
    )


def test_merge(spark, any_dir):
    stored = {
        split_id(key)[0]: entry
        for key, entry in current(read_table_rows(any_dir, "paper_entries")).items()
    }
    incoming = {
        base_id: entry
        for base_id, entry, _ in get_latest_by_base_id(read_valid_entries(any_dir))
    }
    expected = []
    for base_id in stored.keys() | incoming.keys():
        old = stored.get(base_id)
        new = incoming.get(base_id)
        if old and new:
            action, latest = (
                ("replaced", new)
                if get_version_key(new) > get_version_key(old)
                else ("ignored", old)
            )
        else:
            action, latest = ("inserted", new) if new else ("untouched", old)
        ids = {
            "base_id": base_id,
            "paper_id": paper_id(latest),
            "old_paper_id": old and paper_id(old),
        }
        expected.append(
            {**ids, "action": action, **select_fields(latest, "title", "updated")}
        )
    assert_same_rows(
        collect_rows(metadata.merge_feed_into_store(spark, any_dir)), expected
    )


def test_merge_is_idempotent(spark, awkward_dir, out):
    metadata.merge_feed_into_store(spark, awkward_dir, out)
    store = MetadataStore(spark, f"{out}/store")
    before = collect_rows(store.papers())
    actions = store.merge(
        read_feed(read_table(spark, awkward_dir, "feed_pages"), f"{out}/rejects")
    )
    assert {row["action"] for row in collect_rows(actions)} == {"ignored"}
    assert_same_rows(collect_rows(store.papers()), before)


def test_streaming_ingest(spark, any_dir):
    expected = []
    for deliveries in group_rows_by(
        read_valid_entries(any_dir), lambda entry: (entry["entry_id"], entry["updated"])
    ).values():
        first = min(
            deliveries,
            key=lambda entry: (
                entry["fetched_at"],
                entry["page_id"],
                entry["entry_no"],
            ),
        )
        delivery_stats = {
            "first_fetched_at": first["fetched_at"],
            "n_deliveries": len(deliveries),
        }
        expected.append(
            {
                **select_fields(first, "entry_id", "updated", "title", "published"),
                **delivery_stats,
            }
        )
    assert_same_rows(collect_rows(streams.stream_ingest_feed(spark, any_dir)), expected)


def test_parses_saved_responses_with_custom_feed_format(spark, tmp_path):
    body = """<feed xmlns="http://www.w3.org/2005/Atom"><s:total xmlns:s="urn:s">7</s:total>
        <entry><id>urn:a+b/abs/1v1</id><updated>2024-01-01T00:00:00Z</updated><p:main xmlns:p="urn:p" term="q"/></entry>
        </feed>"""
    (tmp_path / "page.xml").write_text(body)
    parsed = parse_pages(
        read_feed_folder(spark, str(tmp_path)),
        FeedFormat("urn:a+b/abs/", "s:total", "p:main"),
    )
    assert parsed.first().total_results == 7
    assert filter_valid_entries(parsed).first().primary_category == "q"
