"""Broken lines and records are set aside unchanged, never half read.
All of them are made up for these tests."""

import pytest

from topicforge.sources import dumps, jsonl

GOOD = ['{"title": "a", "text": "b"}', ' {"text": null} ', '{"title": "]", "x": [1, {"y": 2}]}', "{}"]
BROKEN = ['{"title":"a"}] {"title":"b"}', '{"title":"a"}} {"a": {"title":"b"}', '{"text": NaN}', '{"title": "a"} x',
          '{"title": "a"', '[{"title": "a"}]', '{"title": "a"}, {"title": "b"}', '"a"', "", "{'title': 'a'}"]


def test_json_lines(spark):
    lines = spark.createDataFrame(list(enumerate(GOOD + BROKEN)), "line_id long, line string")
    assert sorted(r.line_id for r in jsonl.parse_documents(lines).collect()) == list(range(len(GOOD)))
    assert sorted(r.line for r in jsonl.corrupt_lines(lines).collect()) == sorted(BROKEN)


def test_dump_records(spark):
    good = ["<doc><title>Wikipedia: A</title><abstract>one</abstract></doc>", " <doc><title>B</title></doc>\n", "<doc></doc>"]
    broken = ["<doc><title>A</title></doc><doc><title>B</title></doc>", "<doc><title>A</title></doc>junk</doc>",
              "<doc><title>A</title>", "<page><title>A</title></page>", "junk<doc></doc>", "<doc><title>A</doc>", ""]
    records = spark.createDataFrame(list(enumerate(good + broken)), "rec_offset long, record string")
    got = {r.rec_offset: (r.title, r.text) for r in dumps.parse_abstract_records(records).collect()}
    assert got == {0: ("A", "one"), 1: ("B", ""), 2: (None, "")}
    assert sorted(r.record for r in dumps.malformed_records(records, "doc").collect()) == sorted(broken)


@pytest.mark.parametrize("head", ["", "<feed>\n", '<?xml version="1.0"?>\n<feed>\n'])
def test_dump_cut_at_the_end(spark, scratch, head):
    whole, cut = "<doc><title>A</title><abstract>one</abstract></doc>", "<doc><title>B</title>"
    with open(f"{scratch}/dump.xml", "w") as file:
        file.write(f"{head}{whole}\n{cut}")
    records = dumps.read_dump_records(spark, f"{scratch}/dump.xml", "doc")
    assert [r.title for r in dumps.parse_abstract_records(records).collect()] == ["A"]
    assert [r.record for r in dumps.malformed_records(records, "doc").collect()] == [cut]
