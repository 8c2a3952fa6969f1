import pytest

from topicforge.llm import html_text, jobs

#: Made-up pages and what a reader sees.
PAGES = [
    ("<title>no</title><p>One<p>Two<div>a</div><div>b<br>c</div>", "One\n\nTwo\n\na\nb\nc"),
    ("Hi   <b>there</b>,\n you&nbsp;&amp; me<!-- no -->", "Hi there, you & me"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>after", "- a\n- b\n  3. c\n  4. d\n\nafter"),
    ("<table><tr><th>Name<th>N<tr><td>Anna<td>12<tr><td>B<br>C<td>3</table>", "Name  N\nAnna  12\nB     3\nC"),
    ("<table><tr><th colspan=2>Both<th>N<tr><td>ann<td>bob<td>1</table>", "Both      N\nann  bob  1"),
    ("<table><tr><td rowspan=2>ann<td>x<td>1<tr><td>y<td>2<tr><td>b<td>z</table>", "ann  x  1\n     y  2\nb    z"),
    ("<table><tr><td colspan=2>long name<td>1<tr><td colspan=2>b<td>2<tr><td>c<td>d<td>3</table>",
     "long name  1\nb          2\nc  d       3"),
    ("<table><thead><tr><td rowspan=0>a<td>b<tbody><tr><td>c<td>d</table>", "a  b\nc  d"),
    ("<table><tr><td colspan=999999999>a<td>b<tr><td colspan=-1 rowspan=x>c<td>d</table>", "a     b\nc  d"),
    ("a<p hidden>x</p><i style='display: none'>y</i><script>if (a<b) {}</script><style>p{}</style>b", "ab"),
    ("<pre>  x\n    y</pre>", "  x\n    y"), ("</div></p>x</b>", "x"), ("a < b", "a < b"), ("", ""), (None, ""),
    ("<head><title>T</title><h1>Hi</h1><p>there", "Hi\n\nthere"),
    ("<html><head>\n<meta charset=utf-8><style>p{}</style>\nplain <b>text</b>", "plain text"),
    ("<head><title>T</title><script>x</script></head><body>a", "a"),
    ("<p>a<svg/>b</p><p>c<math/>d</p>", "ab\n\ncd"), ("<p>a<svg><path/><text>x</text></svg>b", "ab")]


@pytest.mark.parametrize("html, text", PAGES)
def test_rendering(html, text):
    assert html_text.visible_text(html) == text


@pytest.mark.parametrize("tags", ["<div>", "<table><tr><td>", "<ul><li>", "<b>", "<blockquote>"])
def test_deep_pages(tags):
    assert "end" in html_text.visible_text(tags * 3_000 + "end")


def test_pages(spark, sf):
    rows = jobs.page_texts(spark, sf).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    assert len(rows) == len(pages)
    assert all(r.text == html_text.visible_text(pages[r.page_id]) and "<p>" not in r.text for r in rows)


def test_clashing_names(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (None, None, None)], "id int, html string, text string")
    assert [tuple(r) for r in html_text.extract(pages).collect()] == [(1, "a"), (1, "a"), (None, "")]
    assert html_text.extract(pages.limit(0)).count() == 0
