import math
from collections import Counter

from tests import brute
from topicforge.plans import phrases


def _terms(docs, stop):
    """Plain linking and merging over lists of words."""
    single, pairs = Counter(), Counter()
    for words in docs.values():
        single.update(words)
        pairs.update(zip(words, words[1:]))
    total = single.total()
    linked = {(a, b) for (a, b), n in pairs.items() if n >= 5 and a not in stop and b not in stop
              and math.log(n * total / single[a] / single[b]) / -math.log(n / total) >= 0.5}
    out = {}
    for key, words in docs.items():
        runs = []
        for i, word in enumerate(words):
            if i and (words[i - 1], word) in linked:
                runs[-1].append(word)
            else:
                runs.append([word])
        out[key] = [" ".join(run) for run in runs if len(run) > 1 or len(run[0]) >= 4 and run[0] not in stop]
    return out, linked


def test_terms_of_the_corpus(spark, sf, scratch):
    docs = {key: brute.tokens(doc["text"]) for key, doc in brute.documents(sf).items()}
    want, linked = _terms(docs, brute.stopwords(sf))
    got = phrases.topics_with_phrases(spark, sf).collect()
    assert linked and {r.line_id: r.terms for r in got} == {key: terms for key, terms in want.items() if len(terms) > 20}
    counts = {}
    for r in got:
        counts.setdefault(r.cluster, Counter()).update(r.terms)
    for r in got:
        assert r.topic_words == [term for _, term, _ in brute.ranked(counts[r.cluster])[:20]]


def test_planted_phrases(spark):
    """Made-up documents: a phrase of three words, one across a stop word, chance pairs."""
    texts = [f"new york city w{i % 7} of w{i % 5} isle of man" for i in range(40)] + ["", "new", "york city new york"]
    docs = {i: text.split() for i, text in enumerate(texts)}
    frame = spark.createDataFrame(list(docs.items()) + [(99, [])], "id long, words array<string>")
    pairs = phrases.linked_pairs(frame, ["of"])
    want, linked = _terms(docs, {"of"})
    assert {tuple(r) for r in pairs.collect()} == linked >= {("new", "york"), ("york", "city")}
    got = {r.id: r.terms for r in phrases.merge_phrases(frame, pairs, ["of"]).collect()}
    assert got == want | {99: []} and "new york city" in got[0]
