"""Operators on web pages, on small pages made up for the tests."""

import base64
import gzip
import hashlib
import json
import time
import tracemalloc

import pytest

from weft.llm import archives, main_text

PAGE = """<html><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav><div class="wrap"><div class="content">
<h2>Title</h2><p>First part, with <a href=x>a link</a> &amp; more; text.<p>Second   part. It goes on.<ul><li>one<li>two</ul>
<form><input><label>Mail</label></form></div><div class="sidebar"><p>Beside it.</p></div></div>
<section id="comments"><p>Nice post, really!</p></section><script>var a = "</p>";</script><footer>End</footer>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, PAGE), (5, "plain words"), (None, PAGE), (6, "<a " + "\"'" * 5000), (4, PAGE)]
    return spark.createDataFrame([(i, f"http://a b/{i}\n", h, "x") for i, h in rows],
                                 "page_id long, url string, html string, blocks string")


def test_main_text(pages):
    got = {r.page_id: r.blocks for r in main_text.extract(pages).collect()}
    assert got[1] == ["Title", "First part, with a link & more; text.", "Second part. It goes on.", "one", "two"]
    assert got[2] == got[3] == [] and got[5] == ["plain words"]
    assert main_text.extract(pages.limit(0)).count() == 0


STORY = "".join(f"<p>Part {i} of the story, which goes on, as stories do, for a good while. Then it ends.</p>" for i in range(6))


@pytest.mark.parametrize("page, count", [
    (f"<article>{STORY}</article><article><h2>Next</h2>{STORY}</article>", 13),
    (f"<article>{STORY}</article><article><p>A short end, with a comma.</p></article>", 7),
    (f"<div><h1>Title</h1>{STORY}</div><article><h3>Teaser</h3><span>Read more</span></article>", 7),
    (f"<main><article><h3>Teaser</h3></article><div><h1>Title</h1>{STORY}</div></main>", 7),
    (f"<div><div>{STORY}</div><div><h2>More</h2>{STORY}</div></div><div><b>Imprint</b></div>", 13)])
def test_tag_paths_choose_the_parts(page, count):
    got = main_text.main_blocks(f"<html><body>{page}</body></html>")
    assert len(got) == count and not {"Teaser", "TeaserRead more", "Read more", "Imprint"} & set(got)


@pytest.mark.parametrize("tail", [
    '<ol class="commentlist"><li>Nice post, really!</li><li>I agree, it is.</li></ol>',
    '<h3>2 replies</h3><ol><li><b>Ann</b><p>Nice post, really! I read it twice.</p></li><li><b>Bo</b><p>I agree, it is.</p></li></ol>',
    '<h3>Read next</h3><ul><li><a href="a">Another story of this kind</a></li><li><a href="b">And one more</a></li></ul>',
    '<div><a href="t">tag</a> <a href="u">other tag</a></div>'])
def test_links_and_comments_at_the_end_of_an_article_go(tail):
    assert len(main_text.main_blocks(f"<body><article><h1>Title</h1>{STORY}{tail}</article></body>")) == 7


def test_lists_of_the_story_stay():
    page = f"<body><article><h1>Title</h1>{STORY}<ul><li>one thing<li>another, with <a href=x>a link</a></ul></article></body>"
    assert main_text.main_blocks(page)[-2:] == ["one thing", "another, with a link"]


def test_deeply_nested_pages_take_time_and_memory_in_proportion():
    nested = "<div>word, " * 100_000
    tracemalloc.start()
    start = time.process_time()
    assert len(main_text.main_blocks(f"<body>{nested}</body>")) > 0
    assert time.process_time() - start < 30 and tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()


@pytest.mark.parametrize("wrapper", [
    '<article class="post has-comments">', '<div id="page" class="no-sidebar">', '<main class="with-banner"><div class="share">'])
def test_names_of_wrappers_do_not_hide_the_story(wrapper):
    page = f'<body>{wrapper}{STORY}<div class="comments"><p>Nice, really!</p></div></body>'
    assert len(main_text.main_blocks(page)) == 6


def test_archives_are_a_round_trip(pages, tmp_dir):
    written = archives.write_archives(archives.page_records(pages, f"{tmp_dir}/revisits"), f"{tmp_dir}/web")
    rows = archives.read_archives(written, f"{tmp_dir}/web").collect()
    assert len(rows) == 8
    got = {r.page_id: r for r in rows}
    assert got[1].record_type == "revisit" and got[1].refers_to == 4 and got[4].record_type == "response"
    assert bytes(got[4].payload).decode() == PAGE and got[1].payload_bytes == len(PAGE) and not got[1].payload
    assert got[2].refers_to == 3 and got[None].record_type == "response"
    assert got[3].payload_digest == archives.sha1_base32(b"")


def test_versions_of_a_page_keep_their_payloads(spark, tmp_dir):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "other"), (2, "u", "same")], "page_id long, url string, html string")
    got = sorted((r.page_id, bytes(r.payload), r.refers_to) for r in archives.page_records(
        pages, f"{tmp_dir}/revisits").collect())
    assert got == [(1, b"", 2), (1, b"other", None), (2, b"same", None)]


def test_archives_of_nothing(pages, tmp_dir):
    written = archives.write_archives(archives.page_records(pages.limit(0), f"{tmp_dir}/revisits"), f"{tmp_dir}/web")
    assert archives.read_archives(written, f"{tmp_dir}/web").count() == 0


def test_directory_with_64_bit_sizes(tmp_dir, monkeypatch):
    from pyarrow import fs
    monkeypatch.setattr(archives.zipfile, "ZIP64_LIMIT", 100)  # so that a small file needs the wide fields
    writer = archives.ArchiveWriter(fs.LocalFileSystem(), f"{tmp_dir}/wide.zip")
    records = [archives.warc_record("response", i, "http://x", archives.sha1_base32(b), len(b), b, None)
               for i, b in enumerate([b"hello" * 90, b"world", b""])]
    for record in records:
        writer.add(record)
    writer.close()
    with fs.LocalFileSystem().open_input_file(f"{tmp_dir}/wide.zip") as file:
        inside = archives.members(file)
        start, size = inside[archives.RECORDS]
        places = [json.loads(line) for line in file.read_at(*reversed(inside[archives.INDEX])).splitlines()]
        assert size == sum(p["length"] for p in places) < sum(map(len, records))
        # Any single record can be fetched and unpacked by its byte range.
        for record, p in reversed(list(zip(records, places))):
            assert gzip.decompress(file.read_at(p["length"], start + p["offset"])) == record


def test_listed_records_of_every_page(spark, tmp_dir):
    html = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "", 5: "é" * 3000, 6: "<p>a</p>"}
    spark.createDataFrame([(i, "u", h, 1) for i, h in html.items()], "page_id long, url string, html string, refers_to int"
                          ).write.parquet(f"{tmp_dir}/pages.parquet")
    wanted = set()
    for page_id, text in html.items():
        payload = (text or "").encode()
        first = max(i for i, h in html.items() if (h or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        wanted.add((page_id, len(payload), digest, *(("response", None) if first == page_id else ("revisit", first))))
    assert set(map(tuple, archives.page_archives(spark, tmp_dir).collect())) == wanted
