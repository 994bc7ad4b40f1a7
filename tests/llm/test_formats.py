"""Chat templates, WARC archives and URL rules. All conversations and pages are made up."""

import gzip
import os
import random
import re

import pytest

from tidewater.llm import chat, url_rules, warc
from tidewater.llm.templates import TemplateError, compile_template


def test_templates():
    draw = compile_template("{% if 'a' + 'b' == 'ab' and not false %}{% for m in ms %}<{{ m.t | trim }}>{% generation %}{{ n + 1 }}"
                            "{% endgeneration %}{% endfor %}{% else %}never{% endif %}")
    assert list(draw(ms=iter([{"t": " x "}, {}]), n=1)) == [("<", False), ("x", False), (">", False), ("2", True), ("<", False), ("", False), (">", False), ("2", True)]
    for bad in ("{% if a %}", "{{ a. }}", "{{ a | unknown }}", "{% import os %}", "{{ f(1) }}"):
        with pytest.raises(TemplateError):
            list(compile_template(bad)(a={}))


def test_escaping_is_reversible():
    choice = random.Random(1)
    for _ in range(3000):
        text = "".join(choice.choice([*chat.CONTROLS, "<", "\\", "[", "|turn|>", "INST]", "/s>", "x"]) for _ in range(6))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_conversations_round_trip(spark):
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "<|end|>"), (1, 1, "assistant", "b</s>"), (2, 0, None, None), (None, 0, "user", "x"),
            *((3, i, "assistant", "y" * 300_000) for i in range(9))]
    parts = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    found = {c: list(chat.read_turns(p.text for p in sorted((p for p in parts if p.conv_id == c), key=lambda p: p.part))) for c in {p.conv_id for p in parts}}
    assert found == {1: [("user", "<|end|>"), ("assistant", "b</s>"), ("assistant", "b</s>")], 2: [("", "")], None: [("user", "x")], 3: [("assistant", "y" * 300_000)] * 9}
    first = next(p for p in parts if p.conv_id == 1)
    assert [chat.unescape(first.text[s.start : s.end]) for s in first.spans] == ["b</s>"] * 2


def test_damaged_archives_are_salvaged():
    records = [warc.encode_record({"WARC-Type": "response", "N": str(i)}, f"page {i} WARC/1.1\r\n".encode() * 9) for i in range(6)]
    records[2] = records[2][:30] + b"\x00\x01\x02" + records[2][33:]  # deliberately corrupted
    for data in (b"".join(records), b"".join(gzip.decompress(r) if i != 2 else b"junk" for i, r in enumerate(records))):
        found = list(warc.read_archive(data))
        assert [x.headers["n"] for x in found if isinstance(x, warc.Record)] == ["0", "1", "3", "4", "5"]
        gaps = [x for x in found if isinstance(x, warc.Gap)]
        assert len(gaps) == 1 and data[gaps[0].offset :][: gaps[0].length] in (records[2], b"junk")
    assert list(warc.read_archive(b"")) == []


def test_intact_records_of_damaged_archives_are_kept():
    choice = random.Random(2)
    blocks = [choice.randbytes(3000).hex().encode() for _ in range(6)]
    records = [gzip.decompress(warc.encode_record({"N": str(i), "WARC-Block-Digest": f"sha1:{warc.payload_digest(b)}"}, b)) for i, b in enumerate(blocks)]

    def numbers(data):
        found = list(warc.read_archive(data))
        assert any(isinstance(x, warc.Gap) for x in found)
        assert all(x.block == blocks[int(x.headers["n"])] and not x.doubtful for x in found if isinstance(x, warc.Record))
        return "".join(x.headers["n"] for x in found if isinstance(x, warc.Record))

    # All damage below is deliberate. A plain archive with a compressed body loses its first bytes:
    body = gzip.decompress(warc.encode_record({"N": "x"}, gzip.compress(b"body")))
    assert numbers(b"damaged" + body[7:] + b"".join(records)) == "012345"
    # Several records in a member: one is bad, the checksum is bad, the end is missing, or bytes in the middle are bad.
    bad = records[2].replace(blocks[2][:9], b"corrupted")
    assert numbers(gzip.compress(b"".join([*records[:2], bad, *records[3:]]))) == "01345"
    whole = gzip.compress(b"".join(records))
    other = gzip.compress(records[0])
    assert numbers(whole[:-8] + b"\0" * 8 + other) == "0123450"
    assert numbers(whole[: len(whole) * 3 // 4]) == "0123"
    middle = len(whole) // 2 + 500
    assert numbers(whole[:middle] + b"\xff" * 40 + whole[middle + 40 :] + other).startswith("012")
    # Stored bytes are found once, although their version lines can be read in the archive too.
    assert numbers(gzip.compress(b"".join(records), 0)[:-8] + b"\0" * 8 + other) == "0123450"
    # Without a digest, nothing vouches for a record of a damaged member.
    plain = warc.encode_record({"N": "0"}, b"page")
    assert [x.doubtful for x in warc.read_archive(plain[:-8] + b"\0" * 8) if isinstance(x, warc.Record)] == [True]


def test_pages_are_archived(spark, scratch_dir):
    rows = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 100_000), (None, "u", "same")]
    path = os.path.join(scratch_dir, "warc")
    warc.write_pages(spark.createDataFrame(rows, "page_id int, url string, html string"), path)
    required = {"warc-record-id", "warc-date", "warc-type", "content-length", "content-type"}
    assert all(required <= r.headers.keys() for r in warc.read_archives(spark, path).collect())
    found = {r.headers["warc-record-id"]: (r.headers["warc-type"], r.headers.get("warc-refers-to"), r.block.decode()) for r in warc.read_archives(spark, path).collect()}
    page = "<urn:page:{}>".format
    assert found == {page(1): ("revisit", page(2), ""), page(2): ("response", None, "same"), page(3): ("revisit", page(4), ""),
                     page(4): ("response", None, ""), page(5): ("response", None, "é" * 100_000), page(None): ("response", None, "same")}


def test_automaton_equals_regular_expressions():
    choice = random.Random(4)
    globs = ["".join(choice.choice(["a", "b", "/", "*", "**"]) for _ in range(choice.randint(1, 40))) for _ in range(60)]
    globs = [re.sub(r"\*{2,}", "**", g) for g in globs]
    texts = ["".join(choice.choice("ab/") for _ in range(choice.randint(0, 12))) for _ in range(300)]
    patterns = [re.compile("".join(".*" if p == "**" else "[^/]*" if p == "*" else re.escape(p) for p in re.split(r"(\*\*?)", g))) for g in globs]
    found = url_rules.GlobAutomaton(globs).matches([t.encode() for t in texts])
    assert found.tolist() == [[bool(p.fullmatch(t)) for p in patterns] for t in texts]


def test_longest_rule_decides(spark):
    rules = [url_rules.UrlRule("org", "/", "allow"), url_rules.UrlRule("a.org", "/x", "block")]
    urls = {"http://A.org/x1?q": "block", "https://b.a.org/x": "block", "http://ba.org/x": "allow", "http://a.org": "no", "http://c.com/a.org/x": "no", None: "no", "a.org/x": "no", "x://a.org/X": "allow"}
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, other string")
    assert {r.url: r.verdict for r in url_rules.judge_urls(pages, rules, default="no").collect()} == urls
