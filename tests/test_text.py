"""Small hand-built cases for the text, JSON and XML rules."""

from pyspark.sql import functions as F

from topicforge.functions.text import clean_categories, clean_text, remove_stopwords, tokenize
from topicforge.sources.dumps import malformed_records, parse_abstract_records, parse_page_records
from topicforge.sources.jsonl import corrupt_lines, parse_categorized_pages, parse_documents


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_cleaning(spark):
    assert one(spark, "Rock-n-roll's", clean_text) == "Rocknrolls"
    assert one(spark, "snake_case\tCafé!", clean_text) == "snakecase Café"
    assert one(spark, "  e-mail  x ", clean_text) == "  email  x "
    assert one(spark, None, clean_text) is None
    twice = spark.createDataFrame([("A_b\t-c ½ ü",)], "v string").select(clean_text(clean_text("v"))).first()[0]
    assert twice == one(spark, "A_b\t-c ½ ü", clean_text)


def test_tokens_and_stopwords(spark):
    assert one(spark, "The Jazz-band, THAT jazz band of 1959", tokenize) == ["jazz", "band", "that", "jazz", "band", "1959"]
    assert one(spark, "Müller naïveté snake_case", tokenize) == ["ller", "snake_case"]
    assert one(spark, None, tokenize) == []
    df = spark.createDataFrame([(["jazz", "band", "that", "jazz", "band", "1959"],)], "t array<string>")
    assert df.select(remove_stopwords("t", ["that"])).first()[0] == ["jazz", "band", "jazz", "band", "1959"]


def test_json_lines(spark):
    # Made-up lines, some deliberately broken.
    lines = spark.createDataFrame([
        (1, '{"title": "Jazz", "text": "jazz band music"}'),
        (2, '{"title": "Broken", {"title": "Next", "text": "lost"}'),
        (3, '{"title": "Untold"}'),
        (4, '{"text": null, "lang": "en", "title": "caf\\u00e9"}'),
        (5, '{"title": "a"} {"title": "b"}'),
        (6, '{"title": "cut", "te'),
        (7, ''),
        (8, '[1, 2]'),
    ], "line_id long, line string")
    docs = {r["line_id"]: (r["title"], r["text"]) for r in parse_documents(lines).collect()}
    assert docs == {1: ("Jazz", "jazz band music"), 3: ("Untold", None), 4: ("café", None)}
    assert parse_documents(lines).count() == 3
    assert sorted(r["line_id"] for r in corrupt_lines(lines).collect()) == [2, 5, 6, 7, 8]
    pages = spark.createDataFrame([
        (1, '{"title": "A", "categories": ["Music", "Film"]}'),
        (2, '{"categories": ["Music", "Music", null], "title": "B"}'),
        (3, '{"title": "C", "categories": []}'),
        (4, '{"title": "D"}'),
    ], "line_id long, line string")
    got = {r["line_id"]: r["categories"] for r in parse_categorized_pages(pages).collect()}
    assert got == {1: ["Music", "Film"], 2: ["Music", "Music", None], 3: [], 4: None}


def test_abstract_records(spark):
    # Made-up dump records, some deliberately cut off or malformed.
    recs = spark.createDataFrame([
        (1, "<doc>\n<title>Wikipedia: Rock &amp; roll</title>\n<abstract>A dance-music\tstyle.</abstract>\n</doc>"),
        (2, "<doc>\n<title>Wikipedia: Blank</title>\n<abstract />\n</doc>"),
        (3, "<doc>\n<title>Wikipedia: Café</title>\n<abstract>  Sells coffee.  </abstract>\n</doc>"),
        (4, "<doc>\n<title>Wikipedia: Cut</title>\n<abstract>Sells cof"),
        (5, "<doc><title>Wikipedia: NoAbs</title></doc>"),
        (6, "<page><title>Wrong root</title></page>"),
        (7, "<doc><title>T</title></doc> trailing"),
    ], "rec_offset long, record string")
    got = {r["rec_offset"]: (r["title"], r["text"]) for r in parse_abstract_records(recs).collect()}
    assert got == {1: ("Rock & roll", "A dance-music\tstyle."), 2: ("Blank", ""),
                   3: ("Café", "  Sells coffee.  "), 5: ("NoAbs", "")}
    assert sorted(r["rec_offset"] for r in malformed_records(recs, "doc").collect()) == [4, 6, 7]


def test_page_records_and_categories(spark):
    # Made-up page records.
    recs = spark.createDataFrame([
        (1, '<page>\n<title>Link</title>\n<ns>0</ns>\n<revision><text xml:space="preserve">See [[:Category:Other]].\n'
            '[[Category:Hypertext]]\n[[Category:Web|Link]] [[Category:20th-century ideas]] [[category:x]]</text></revision>\n</page>'),
        (2, '<page>\n<title>Links</title>\n<ns>0</ns>\n<redirect title="Link" />\n<revision><text xml:space="preserve">#REDIRECT [[Link]]</text></revision>\n</page>'),
        (3, '<page>\n<title>Empty</title>\n<ns>14</ns>\n<revision><text bytes="0" xml:space="preserve" /></revision>\n</page>'),
    ], "rec_offset long, record string")
    pages = parse_page_records(recs)
    got = {r["rec_offset"]: (r["title"], r["ns"], r["is_redirect"], r["cats"])
           for r in pages.withColumn("cats", clean_categories("text")).collect()}
    assert got == {1: ("Link", 0, False, ["Hypertext", "Web", "20thcentury ideas"]),
                   2: ("Links", 0, True, []), 3: ("Empty", 14, False, [])}
