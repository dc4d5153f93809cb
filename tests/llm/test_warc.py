import glob
import gzip
import zlib

import pytest

from shoppulse.llm import warc

# A made-up response of a made-up site.
PAGE = """<!DOCTYPE html><html lang="de"><head><title>A &amp; B</title><style>p{}</style></head><body>
<script>var t="</p><a href='no'>";</script><nav><a href="/next?x=1&amp;y=2">Next</a></nav>
<p>First&nbsp;line <b>bold</b>word</p><!-- <a href="gone"> --><p>Grüße &lt;3<br>third</p></body></html>"""


def response(page, content_type="text/html; charset=utf-8", encoding="utf-8"):
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nETag: \"7\"\r\n\r\n".encode() + page.encode(encoding)


def table(spark, rows):
    return spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, header string")


def test_records_refer_to_their_response(spark):
    got = warc.derive_records(table(spark, [("<urn:1>", "http://x.example/a/b", "2025-01-01T00:00:00Z", response(PAGE), "h")]))
    by_type = {r.record_type: r for r in got.collect()}
    text, meta = by_type["conversion"], by_type["metadata"]
    assert text.block == "Next\nFirst line boldword\nGrüße <3\nthird"
    fields = [line.split(": ", 1) for line in meta.block.splitlines()]
    assert ["title", "A & B"] in fields and ["language", "de"] in fields and ["http-etag", '"7"'] in fields
    assert [v for k, v in fields if k == "outlink"] == ["http://x.example/next?x=1&y=2"]
    for r in (text, meta):
        assert "WARC-Refers-To: <urn:1>" in r.header and f"Content-Length: {len(r.block.encode())}" in r.header
        assert r.block_digest == warc.digest(r.block.encode()) and r.source_digest == warc.digest(PAGE.encode())
    assert text.record_id != meta.record_id


def test_files_hold_whole_records(spark, tmp_path):
    records = warc.derive_records(table(spark, [(f"<urn:{i}>", "http://x.example/", None, response(PAGE), "h") for i in range(3)]))
    warc.write_records(records, str(tmp_path / "out"))
    data = b"".join(gzip.open(f).read() for f in sorted(glob.glob(str(tmp_path / "out" / "*.gz"))))
    seen = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        data, seen = rest[size + 4:], seen + 1
    assert seen == 6


def test_odd_responses(spark):
    rows = [("<urn:1>", None, None, None, None), ("<urn:2>", "http://[bad", "d", response("<a href='http://[x'>y"), None),
            ("<urn:3>", "u", "d", response("Grüße", "text/html; charset=latin-1", "latin-1"), None),
            ("<urn:4>", "u", "d", response("x", "text/html; charset=none-such"), None),
            (None, "u", "d", response("x"), None), ("<urn:5>", "u", "d", b"no header at all", None),
            ("<urn:6>", "u", "d", response("<p>" * 100_000), None), ("<urn:1>", None, None, None, None)]
    got = warc.derive_records(table(spark, rows)).where("record_type = 'conversion'").collect()
    texts = {r.refers_to: r.block for r in got}
    assert len(got) == 7 and texts["<urn:1>"] == "" and texts["<urn:2>"] == "y" and texts["<urn:3>"] == "Grüße"
    assert warc.derive_records(table(spark, [])).collect() == []


@pytest.mark.parametrize("page, text", [
    # Made-up pages with tags left out.
    ("<html><head><title>T</title><meta charset=utf-8><style>p{}</style><body><p>One</p>two", "One\ntwo"),
    ("<head><title>T</title><noscript><img src=a></noscript><link href=b><h1>One</h1>two", "One\ntwo"),
    ("<head><title>T</title>One <b>two</b>", "One two"),
    ("<head><title>T</title><body>One<script>w('<head></head>')</script> two", "One two"),
    ("<head><title>T</title><script src=a></head><body>One<script>b</script> two", "One two"),
    ("<head><title>T</head><body>One", "One"),
    *((f"<head></head><p>One<{tag} id=a><p>two<{tag}>no</{tag}><p>three<script>'</{tag}>'</script>", "One\ntwo\nthree")
      for tag in ("svg", "noscript", "template")),
    ("<p>One<svg><svg>no</svg>no</svg><svg/> two<noscript><script src=a></noscript> three", "One two three"),
])
def test_unclosed_elements_keep_the_text_after_them(page, text):
    assert warc.plain_text(page) == text


def test_unclosed_elements_keep_the_links_after_them():
    for tag in ("noscript", "template"):
        fields = warc.page_fields("http://x.example/", "", {}, b"", f"<{tag}><title>T</title><a href=b>c</a>")
        assert ("title", "T") in fields and ("outlink", "http://x.example/b") in fields


def test_many_unclosed_elements_take_linear_time():
    for tag in ("svg", "noscript", "template", "title", "head", "head><p"):
        assert warc.plain_text(f"<{tag}>" * 100_000 + "x") == "x"
    for start in ("<a ", "<html ", "<title>", "<a href=", "<!-"):
        page = start * 100_000 + "x"
        assert warc.plain_text(page).endswith("x")
        warc.page_fields("http://x.example/", "", [], b"", page)


def _chunked(data, size=40):
    parts = [data[i:i + size] for i in range(0, len(data), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def test_encoded_and_other_bodies(spark):
    """Made-up responses as crawlers store them: compressed, chunked, plain, broken off, and not text at all."""
    page = PAGE.encode()
    raw = zlib.compressobj(wbits=-15)
    cases = {
        "gzip": ("Content-Type: text/html\r\nContent-Encoding: gzip", gzip.compress(page)),
        "chunked": ("Content-Type: text/html\r\nTransfer-Encoding: chunked", _chunked(page)),
        "both": ("Content-Encoding: GZIP\r\nTransfer-Encoding: chunked", _chunked(gzip.compress(page))),
        "deflate": ("Content-Type: text/html\r\nContent-Encoding: deflate", zlib.compress(page)),
        "raw deflate": ("Content-Type: text/html\r\nContent-Encoding: deflate", raw.compress(page) + raw.flush()),
        "decoded by the crawler": ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page),
        "plain": ("Content-Type: text/plain", b"a <b> c\n d"),
        "empty": ("Transfer-Encoding: chunked", b"0\r\n\r\n"),
        "image": ("Content-Type: image/png\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2", b"\x89PNG\r\n"),
        "unknown": ("Content-Type: text/html\r\nContent-Encoding: br", b"\x0b\x02"),
    }
    rows = [(name, "http://x.example/", "d", f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body, None)
            for name, (head, body) in cases.items()]
    got = warc.derive_records(table(spark, rows)).collect()
    texts = {r.refers_to: r.block for r in got if r.record_type == "conversion"}
    assert texts == {name: warc.plain_text(PAGE) for name in list(cases)[:6]} | {"plain": "a <b> c\n d", "empty": ""}
    meta = {r.refers_to: r for r in got if r.record_type == "metadata"}
    assert set(meta) == set(cases)
    assert [x for x in meta["image"].block.splitlines() if "cookie" in x] == ["http-set-cookie: a=1", "http-set-cookie: b=2"]
    assert meta["gzip"].source_digest == warc.digest(cases["gzip"][1])
