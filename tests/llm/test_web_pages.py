import base64
import hashlib
import io
import random
import zipfile

from saletide.llm.page_text import Node, aligned, extract_text, folded, main_text, parse, surroundings, template
from saletide.llm.web_archives import read_packages, stored_members, write_packages


def test_records_survive_the_archive(spark, tmp_path):
    pages = [(1, "http://a.example/1", "<p>one</p>"), (2, "http://a.example/2", None), (3, None, ""), (4, "http://a.example/4\r\nx", "<p>one</p>"),
             (5, "http://a.example/5", "ü" * 300_000), (6, "http://a.example/6", "\r\n\r\nWARC/1.1\r\n"), (6, "http://a.example/6", "\r\n\r\nWARC/1.1\r\n"),
             (None, "http://a.example/7", "<p>one</p>"), (9, "http://a.example/9", "<p>one</p>")]
    packages = write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file:{tmp_path}")
    found = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_packages(packages).collect()}
    texts = {i: (text or "").encode() for i, _, text in pages}
    digest = {i: base64.b32encode(hashlib.sha1(t).digest()).decode() for i, t in texts.items()}
    refers = {1: 9, 4: 9, None: 9, 2: 3}
    assert found == {(i, len(t), digest[i], "revisit" if i in refers else "response", refers.get(i)) for i, t in texts.items()}
    assert packages.selectExpr("sum(records)").first()[0] == len(pages)
    payloads = {bytes(r.payload) for r in read_packages(packages).where("record_type = 'response'").collect()}
    assert payloads == set(texts.values())
    # With a least size, equal payloads below it are not joined.
    small = write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file:{tmp_path}", least_bytes=1000)
    assert read_packages(small).where("record_type = 'revisit'").count() == 0


def test_zip_directories_with_and_without_zip64():
    for wide in (False, True):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as package:
            with package.open(zipfile.ZipInfo("stored"), "w", force_zip64=wide) as member:
                member.write(b"0123456789")
            package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
            package.comment = b"a comment"
        members = stored_members(out, len(out.getvalue()))
        assert list(members) == ["stored"]
        start, length = members["stored"]
        assert out.getvalue()[start:start + length] == b"0123456789"


def test_zip64_end_record(monkeypatch):
    # A small limit makes the writer use the records meant for packages beyond 4 GB.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("first", b"a" * 50)
        package.writestr("second", b"b" * 60)
    for name, (start, length) in stored_members(out, len(out.getvalue())).items():
        assert out.getvalue()[start:start + length] == {"first": b"a" * 50, "second": b"b" * 60}[name]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/a">A</a></li><li><a href="/b">B</a></li></ul></nav><div class="cookie-notice">Accept?</div>
<article><header><h2>Title &amp; more</h2></header><p>First <b>bold</b>\n  line<br>goes&nbsp;on.<p>Second <a href="x">link</a>.
<div class="ad">Buy!</div><form><p>Mail</p></form><ul><li>one<li>two</ul><div class="comments"><p>I agree</p></div></article>
<aside>More</aside><script>var t="</p><p>no</p>";</script><!-- <p>hidden</p> --><footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE, {}) == "Title & more\n\nFirst bold line goes on.\n\nSecond link.\n\none\n\ntwo"
    assert main_text("just text &lt;b&gt; <p cla", {}) == "just text <b>"
    assert main_text("", {}) == ""


def test_pages_with_left_out_tags_stray_quotes_and_deep_nesting(spark):
    assert main_text("<html><head><title>T</title><meta charset=utf-8><body><p>Body</p></body></html>", {}) == "Body"
    assert main_text("<head><title>T</title><p>Body</p>", {}) == main_text("<head><title>T</title>Body", {}) == "Body"
    assert main_text("<head class=x><title>T</title><b>Bold</b> text", {}) == "Bold text"
    assert main_text("<p title=don't>One</p><p title='>' id=\"a>b\">It's two</p>", {}) == "One\n\nIt's two"
    deep = "<div>" * 100_000 + "inside" + "</div>" * 100_000 + "<p>after</p>"
    assert main_text(deep, {}) == "inside\n\nafter"
    pages = spark.createDataFrame([(i, "http://h.example", deep + str(i)) for i in range(3)], "page_id long, url string, html string")
    assert {r.text for r in extract_text(pages).collect()} == {f"inside\n\nafter\n\n{i}" for i in range(3)}


def test_names_remove_no_block_that_holds_most_of_the_text():
    story = "A long story. " * 40
    for page in (f'<body class="has-sidebar"><p>{story}</p></body>', f'<article class="post no-comments"><p>{story}</p></article>',
                 f'<form id=search-form><div class="content-with-sidebar"><p>{story}</p><div class="sidebar">More</div></div></form>'):
        assert main_text(page, {}) == story.strip()
    assert main_text(f"<div><p>{story}</p></div><article>Read next</article>", {}) == f"{story.strip()}\n\nRead next"
    assert main_text('<div class="ad">Buy two of them now!</div><article>Short</article>', {}) == "Short"


def test_wrapper_has_slots_options_and_repeated_groups():
    pages = [f"<div><h1>t{i}</h1>{'<em>x</em><h2>sub</h2>' if i % 2 else ''}<p>a{i}</p><p>b{i}</p></div><div id=end>Read us daily</div>" for i in range(6)]
    wrapper = folded(parse(pages[0]))
    for page in pages[1:]:
        wrapper = aligned(wrapper, folded(parse(page)))
    body, end = wrapper.children
    assert [(c.kind, c.optional, c.repeated) for c in body.children][0] == ("h1", False, False)
    assert ("h2", True, False) in [(c.kind, c.optional, c.repeated) for c in body.children]
    assert body.children[-1].kind == "p" and body.children[-1].repeated and body.children[-1].children[0].text is None
    assert end.children[0].text == "Read us daily"
    assert main_text(pages[0], template(wrapper)) == "t0\n\na0\n\nb0"


def test_odd_pages(spark):
    rows = [(i, f"http://h.example/{i}", f"<body><div>Our slogan</div><div id=m><p>Text {i}</p></div></body>", "old", 1) for i in range(8)]
    rows += [(8, None, None, "old", 1), (9, "no url", "", "old", 1), (9, "no url", "", "old", 1), (10, "http://x.example", "<p>" + "long " * 50_000, "old", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host int")
    found = extract_text(pages)
    assert sorted(found.columns) == ["host", "page_id", "text", "url"]
    texts = sorted((r.page_id, r.text) for r in found.collect())
    assert texts[:8] == [(i, f"Text {i}") for i in range(8)]
    assert texts[8:] == [(8, ""), (9, ""), (9, ""), (10, ("long " * 50_000).strip())]
    assert extract_text(pages.limit(0)).collect() == []


def test_every_page_takes_part_in_the_wrapper(spark):
    links = "<ul><li><a href=/a>A</a></li><li><a href=/b>B</a></li></ul>"
    rows = [(i, f"http://h.example/{i}", f"<div><p>Text {i}</p></div>"
             + ("<div id=end>Only a few pages say so</div>" if i % 50 == 0 else "")
             + ("<ul><li>one</li><li>two</li></ul>" if i == 7 else links if i % 2 else "")) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert texts[7] == "Text 7\n\none\n\ntwo"
    assert all(texts[i] == f"Text {i}" for i in (*range(0, 400, 50), 9, 11))


def test_article_is_found_without_telling_names(spark):
    def page(i, story):
        return (f"<body><div class=xa>Buy offer {i} now</div><div class=xb><h2>Title {i}</h2><div class=xc><p>{story}</p><p>More {i}</p></div></div>"
                f"<div class=xd>Written by person {i * 7}</div></body>")
    story = "A story of some length, told on page {}. " * 5
    rows = [(i, f"http://h.example/{i}", page(i, story.format(*[i] * 5))) for i in range(40)]
    # On this page what surrounds the article holds more text than the article, so it stays.
    rows.append((40, "http://h.example/40", page(40, "-")))
    # A page of another layout keeps its text.
    rows.append((41, "http://h.example/41", "<body><section><p>Another layout</p></section></body>"))
    texts = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    assert all(texts[i] == f"Title {i}\n\n{story.format(*[i] * 5).strip()}\n\nMore {i}" for i in range(40))
    assert texts[40] == "Buy offer 40 now\n\nTitle 40\n\n-\n\nMore 40\n\nWritten by person 280"
    assert texts[41] == "Another layout"


def test_every_page_fits_its_wrapper():
    pick = random.Random(3)
    for _ in range(200):
        pages = [Node("page", [Node(pick.choice("abcd")) for _ in range(pick.randrange(7))]) for _ in range(6)]
        shapes = [folded(p) for p in pages]
        kinds = [[c.kind for c in shape.children] for shape in shapes]
        wrapper = shapes[0]
        for shape in shapes[1:]:
            wrapper = aligned(wrapper, shape)
        for page in kinds:
            places = iter(wrapper.children)
            assert all(any(place.kind == kind for place in places) for kind in page)
        needed = [c.kind for c in wrapper.children if not c.optional]
        for page in kinds:
            left = iter(page)
            assert all(kind in left for kind in needed)


def test_few_pages_or_even_blocks_have_no_surroundings():
    def wrapper(pages):
        merged = folded(parse(pages[0]))
        for page in pages[1:]:
            merged = aligned(merged, folded(parse(page)))
        return merged
    few = [f"<div id=a>Short {i}</div><div id=b><p>{'long text ' * 30}{i}</p></div>" for i in range(4)]
    assert surroundings(wrapper(few)) == ("", [])
    even = [f"<div id=a><p>Text of page {i}</p></div><div id=b><p>Text on page {i}</p></div>" for i in range(9)]
    assert surroundings(wrapper(even)) == ("", [])
