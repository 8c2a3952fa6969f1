"""Generated strings: the Spark expressions agree with the plain-Python
statements of the rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from topicforge.functions.text import clean_text, tokenize
from topicforge.sources.jsonl import DOCUMENT_FIELDS, parse_object

# Characters from blocks assigned long ago, so that the JVM's and Python's
# Unicode tables agree: ASCII, Latin-1, Latin Extended-A, Greek, Cyrillic,
# combining accents, assorted spaces, fractions, superscripts and CJK.
ALPHABET = (
    [chr(c) for c in range(0x20, 0x7F)] + list("\t\n\r\x0b\x0c")
    + [chr(c) for c in range(0xA0, 0x180)] + [chr(c) for c in range(0x391, 0x3CA)]
    + [chr(c) for c in range(0x410, 0x450)] + [chr(c) for c in range(0x300, 0x310)]
    + [" ", " ", "　", "½", "²", "Ⅰ", "一", "二", "—", "“"]
)
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)
settings_ = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings_
@given(values=texts)
def test_clean_and_tokenize_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", clean_text("v").alias("c"), clean_text(clean_text("v")).alias("cc"),
                     tokenize("v").alias("t")).collect()
    for r in rows:
        v = values[r["i"]]
        assert r["c"] == brute.clean(v)
        assert r["cc"] == r["c"]
        assert r["t"] == brute.long_tokens(v)


def _objects():
    field = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))
    return st.fixed_dictionaries({}, optional={"title": field, "text": field, "lang": field})


@st.composite
def json_lines(draw):
    obj = draw(_objects())
    line = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    how = draw(st.sampled_from(["keep", "cut", "glue", "trail", "array", "pad"]))
    if how == "cut" and len(line) > 1:
        line = line[: draw(st.integers(1, len(line) - 1))]
    elif how == "glue":
        line = line[:-1] + ", " + json.dumps(draw(_objects()))
    elif how == "trail":
        line = line + draw(st.sampled_from([" x", " {}", ",", "}"]))
    elif how == "array":
        line = "[" + line + "]"
    elif how == "pad":
        line = "  " + line + " "
    return line


@settings_
@given(lines=st.lists(json_lines(), min_size=1, max_size=60))
def test_strict_json_lines_match_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    rows = df.select("i", parse_object("v", DOCUMENT_FIELDS).alias("o")).collect()
    for r in rows:
        want = brute.parse_object(lines[r["i"]])
        if want is None:
            assert r["o"] is None
        else:
            assert r["o"] is not None
            assert (r["o"]["title"], r["o"]["text"]) == (want.get("title"), want.get("text"))
