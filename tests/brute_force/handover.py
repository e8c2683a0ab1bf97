"""Reference implementations of the jobs that import and export folders of flat files."""

import io
from types import SimpleNamespace

from tests.brute_force import crawling, pages
from tests.brute_force.pages import decode_content, parse_bigint, group, values
from tests.support import group_by


def import_folders(tables):
    for file in tables.folder_files:
        file_key = (file.crawl_id, file.path)
        text = decode_content(file)
        if "/" in file.path:
            continue
        if file.path not in ("all_urls.txt", "metadata.json"):
            size = None if file.content is None else len(file.content)
            fields = None, None, file.path, None, None, None
            yield *file_key, 0, "page_files", *fields, file.modified_at, size
        elif text is None:
            yield *file_key, 0, "quarantine", *[None] * 8
        elif file.path == "all_urls.txt":
            for position, line in enumerate(io.StringIO(text, newline=None), 1):
                yield *file_key, position, "url_lines", line.removesuffix("\n"), *[
                    None
                ] * 7
        else:
            upload = SimpleNamespace(upload_id=0, crawl_id=0, json_text=text)
            metadata_rows = crawling.metadata_json_load(
                SimpleNamespace(metadata_files=[upload])
            )
            for _, position, _, status, *entry in metadata_rows:
                target_table = "page_metadata" if status == "ok" else "quarantine"
                yield *file_key, position, target_table, None, *entry, None, None


def _list_records(tables):
    for line in sorted(tables.url_lines, key=lambda line: line.line_no):
        id_text, _, rest = line.line_text.strip().partition(".")
        list_id = parse_bigint(group(r"\A([0-9]+)\Z", id_text))
        url = group(r"\A\s+(.+)\Z", rest)
        if list_id is not None and url:
            yield line.crawl_id, list_id, url, None, None, None


def _metadata_records(tables):
    def sort_key(entry):
        timestamp_key = (entry.collected_at,) if entry.collected_at else ()
        return *values(entry, "id filename url quick_name"), timestamp_key

    for entry in sorted(tables.page_metadata, key=sort_key):
        collected_at = entry.collected_at and entry.collected_at.replace(microsecond=0)
        yield *values(entry, "crawl_id id url filename quick_name"), collected_at


def _catalogue_records(tables):
    for crawl_id, list_id, name, *_, url, filename in pages.build_catalogue(tables):
        yield crawl_id, list_id, url, filename, name, None


def export_crawl_files(tables):
    records_by_path = {
        "all_urls.txt": sorted(_list_records(tables), key=lambda record: record[1]),
        "metadata.json": _metadata_records(tables),
        "catalogue.csv": _catalogue_records(tables),
    }
    for path, records in records_by_path.items():
        for crawl_id, crawl_records in group_by(
            records, lambda record: record[0]
        ).items():
            yield from (
                (crawl_id, path, n, *record[1:])
                for n, record in enumerate(crawl_records, 1)
            )
