"""Chat templates and archives: exact round trips, and damaged input."""

import gzip
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from flowlake.llm import chat, warc
from flowlake.llm.template import TemplateError, compile_template, fold, parse

# Made-up turns that contain control strings, escaped ones and line ends.
ODD = ["<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "</s>[INST] ok [/INST]", "[\\\\INST]", "\\", "", " \n", "<<s>s>", None]


def test_escaping_is_reversible():
    draw = random.Random(1)
    parts = [*chat.CONTROLS, "\\", "<", "[", "x", "\n", "|im_end|>"]
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=5))
        assert chat.unescape(chat.escape(text)) == text and chat.unline(chat.line(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_conversations_read_back(spark):
    rows = [(n % 2, n, "assistant" if n % 3 else f"user\n{ODD[n - 3]}", text) for n, text in enumerate(ODD)] + [(5, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(table).collect():
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == r.conv_id]
        assert chat.read_turns(r.text) == turns and r.text.count("<|im_end|>") == len(turns)
        learned = [chat.unescape(r.text[p["from"]:p["to"]]) for p in r.learned]
        assert learned == [text for role, text in turns if role == "assistant"]
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_template_language():
    source = "{% for x in xs %}{% if loop.first and not x.a %}-{% elif x.a == 'b' or x['a'] in 'cd' %}{{ 'n' + x.a|up }}{% else %}.{% endif %}{% endfor %}"
    render = compile_template(source, {"up": str.upper})
    assert render(xs=[{"a": ""}, {"a": "b"}, {"a": "d"}, {"a": "e"}])[0] == "-nBnD."
    tree = fold(parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% else %}d{% endif %}"), {})
    assert [n.below[0].value for n in tree.below] == ["abcd"]
    assert compile_template("{{ x.__class__ }}{{ y }}", {})(x=3, y=None)[0] == ""
    for wrong in ("{{ f() }}", "{% for x %}{% endfor %}", "{% if 1 %}", "{{ x|none_such }}", "{% import os %}", "{{ ; }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong, {})


def _archive(packed):
    records = [warc.record("response", f"r{n}", "u", b"WARC/1.1\r\n" * n + b"x" * 40 * n) for n in range(6)]
    return [warc.compress(r) if packed else r for r in records]


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_after_damage(packed):
    parts = _archive(packed)
    assert [r.headers["warc-record-id"] for r in warc.salvage(b"".join(parts))] == [f"<r{n}>" for n in range(6)]
    # Deliberately damaged: a changed byte, a cut record and noise between records.
    broken = bytearray(parts[1])
    broken[len(broken) // 2] ^= 255
    data = b"".join([parts[0], bytes(broken), parts[2], parts[3][:-20], parts[4], b"noise", parts[5]])
    found = list(warc.salvage(data))
    ids = [r.headers["warc-record-id"] for r in found if not r.problem]
    assert {"<r0>", "<r2>", "<r4>", "<r5>"} <= set(ids) and "<r3>" not in ids
    assert found[0].start == 0 and found[-1].end == len(data)
    assert all(a.end == b.start for a, b in zip(found, found[1:]))
    assert sum(r.end - r.start for r in found if r.problem) >= len(parts[3]) - 20 + 5


def test_members_with_several_records():
    plain = _archive(False)
    ids = lambda data: [r.headers["warc-record-id"] for r in warc.salvage(data) if not r.problem]
    every = [f"<r{n}>" for n in range(6)]
    assert ids(gzip.compress(b"".join(plain))) == every
    assert ids(b"".join(gzip.compress(b"".join(plain[n:n + 2])) for n in (0, 2, 4))) == every
    # A member may end anywhere in a record, also within its headers.
    whole = b"".join(plain)
    for size in (7, 90, 333):
        assert ids(b"".join(gzip.compress(whole[n:n + size]) for n in range(0, len(whole), size))) == every
    # Deliberately damaged: a changed payload and a wrong length, each within a member that holds all.
    changed = plain[2].replace(b"xx", b"xy", 1)
    longer = re.sub(rb"Content-Length: ", b"Content-Length: 9", plain[4])
    found = list(warc.salvage(gzip.compress(b"".join([*plain[:2], changed, plain[3], longer, plain[5]]))))
    assert [r.headers.get("warc-record-id", r.problem) for r in found] == [
        "<r0>", "<r1>", "digest does not fit", "<r3>", "length does not fit", "<r5>"]


def test_time_grows_with_the_number_of_members():
    """Members that hold no record are reported, not joined to all that follow."""
    data = gzip.compress(b"no record") * 20_000
    start = time.process_time()
    assert [(r.start, r.end, r.problem) for r in warc.salvage(data)] == [(0, len(data), "no version line")]
    assert time.process_time() - start < 20


def test_large_partitions_give_several_archives(spark, tmp_path):
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 256), 20) AS html").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "a"), archive_bytes=20_000)
    found = warc.read_archives(spark, str(tmp_path / "a"))
    assert found.where("problem IS NULL").select("record_id").distinct().count() == 300
    assert found.select("archive").distinct().count() > 3 and found.agg(F.max("end")).first()[0] < 40_000


def test_pages_come_back_from_archives(spark, tmp_path):
    pages = [(3, "u\r\nX: y", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "é\0" * 9), (6, "u", "z" * (warc.LARGEST + 9))]
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, sha1 string")
    warc.write_archives(table, str(tmp_path / "a"))
    rows = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(rows) == 6 and not any(r.problem for r in rows.values())
    for page, _, html in pages:
        r, payload = rows[f"urn:page:{page}"], (html or "").encode()
        assert (r.payload_digest, r.payload_bytes) == (warc.digest(payload), len(payload))
        assert r.record_type == "revisit" or bytes(r.payload) == payload
    assert {k: r.refers_to for k, r in rows.items() if r.refers_to} == {"urn:page:3": "urn:page:1", "urn:page:4": "urn:page:2"}
    warc.write_archives(table.where(F.lit(False)), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0
