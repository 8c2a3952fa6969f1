import os

import pyarrow.parquet as pq

from tests import brute
from topicforge.operators.categories import top_categories
from topicforge.streaming import jobs


def split_table(src_dir, table, dest, parts):
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    os.makedirs(dest, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_category_counts_resume_without_double_counting(spark, sf, scratch):
    staging = f"{scratch}/staging"
    split_table(sf, "category_lines", staging, 4)
    src = f"{scratch}/src"
    os.makedirs(src)
    files = sorted(os.listdir(staging))
    for f in files[:2]:
        os.link(f"{staging}/{f}", f"{src}/{f}")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    schema = "line_id long, line string"
    jobs._run(jobs.category_counts_stream(stream_of(spark, src, schema), out, ck))
    for f in files[2:]:
        os.link(f"{staging}/{f}", f"{src}/{f}")
    jobs._run(jobs.category_counts_stream(stream_of(spark, src, schema), out, ck))
    # A restart with nothing new changes nothing.
    jobs._run(jobs.category_counts_stream(stream_of(spark, src, schema), out, ck))
    totals = jobs.latest_totals(jobs.read_batches(spark, f"{out}/updates", schema="category string, n long"),
                                ["category"], "n")
    assert {r["category"]: r["n"] for r in totals.collect()} == dict(brute.category_counter(sf))
    top = [(r["category"], r["n"]) for r in top_categories(totals, 20).orderBy("rank").collect()]
    want = sorted(brute.category_counter(sf).items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert top == want


def test_document_ingest_resumes_exactly_once(spark, sf, scratch):
    staging = f"{scratch}/staging"
    split_table(sf, "abstract_lines", staging, 3)
    src = f"{scratch}/src"
    os.makedirs(src)
    files = sorted(os.listdir(staging))
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for i, f in enumerate(files):
        os.link(f"{staging}/{f}", f"{src}/{f}")
        jobs._run(jobs.load_documents_stream(stream_of(spark, src, "line_id long, line string"), out, ck))
    docs = jobs.read_batches(spark, f"{out}/documents").collect()
    bad = jobs.read_batches(spark, f"{out}/corrupt").collect()
    want = brute.documents(sf)
    assert sorted(r["line_id"] for r in docs) == sorted(want)
    assert {r["line_id"]: r["line"] for r in bad} == brute.corrupt(sf)


def test_table_stream_jobs_match_batch(spark, sf):
    vocab = {r["term"]: r["term_count"] for r in jobs.stream_vocabulary(spark, sf).collect()}
    from collections import Counter
    assert vocab == dict(Counter(t for ts in brute.doc_terms(sf).values() for t in ts))
    scored = jobs.stream_assign_saved_centres(spark, sf)
    assert scored.count() == scored.select("line_id").distinct().count() == \
        sum(1 for ts in brute.doc_terms(sf).values() if len(ts) > 20)
    pages = {r["rec_offset"]: r["categories"] for r in jobs.stream_page_categories(spark, sf).collect()}
    want = {k: [brute.clean(c) for c in brute.category_names(p["text"])] for k, p in brute.pages(sf).items()}
    assert pages == {k: v for k, v in want.items() if v}


def test_top_categories_are_maintained_across_restarts(spark, sf, scratch):
    staging = f"{scratch}/staging"
    split_table(sf, "category_lines", staging, 5)
    src = f"{scratch}/src"
    os.makedirs(src)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    want = sorted(brute.category_counter(sf).items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    for f in sorted(os.listdir(staging)):
        os.link(f"{staging}/{f}", f"{src}/{f}")
        jobs._run(jobs.top_categories_stream(stream_of(spark, src, "line_id long, line string"), out, ck))
    snaps = jobs.read_batches(spark, f"{out}/top", schema="rank int, category string, n long")
    last = max(r["batch_id"] for r in snaps.select("batch_id").distinct().collect())
    top = [(r["category"], r["n"]) for r in snaps.where(f"batch_id = {last}").orderBy("rank").collect()]
    assert top == want


def test_more_table_streams_match_batch(spark, sf):
    from collections import Counter, defaultdict
    docs = {r["line_id"]: (r["title"], r["text"]) for r in jobs.stream_load_documents(spark, sf).collect()}
    assert docs == {k: (d["title"], d["text"]) for k, d in brute.documents(sf).items()}
    corpus = {r["rec_offset"]: (r["title"], r["text"]) for r in jobs.stream_prepare_abstract_corpus(spark, sf).collect()}
    assert corpus == {k: (brute.clean(t), brute.clean(x)) for k, (t, x) in brute.articles(sf).items()}
    per = defaultdict(Counter)
    for r in brute.rows(sf, "scored_articles"):
        per[r["cluster"]].update(r["terms"])
    got = {(r["cluster"], r["term"]): r["n"] for r in jobs.stream_cluster_term_counts(spark, sf).collect()}
    assert got == {(c, t): n for c, cnt in per.items() for t, n in cnt.items()}
    top = [(r["rank"], r["category"], r["n"]) for r in jobs.stream_top_categories(spark, sf).orderBy("rank").collect()]
    want = sorted(brute.category_counter(sf).items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert top == [(i + 1, c, n) for i, (c, n) in enumerate(want)]


def test_compaction_keeps_totals_exact(spark, sf, scratch):
    staging = f"{scratch}/staging"
    split_table(sf, "category_lines", staging, 4)
    src = f"{scratch}/src"
    os.makedirs(src)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    files = sorted(os.listdir(staging))
    for i, f in enumerate(files):
        os.link(f"{staging}/{f}", f"{src}/{f}")
        jobs._run(jobs.category_counts_stream(stream_of(spark, src, "line_id long, line string"), out, ck))
        if i in (1, 2):
            jobs.compact_totals(spark, out, ["category"], "n")
    got = {r["category"]: r["n"] for r in jobs.current_totals(spark, out, ["category"], "n").collect()}
    assert got == dict(brute.category_counter(sf))
    assert jobs.compact_totals(spark, out, ["category"], "n") == 3
    got = {r["category"]: r["n"] for r in jobs.current_totals(spark, out, ["category"], "n").collect()}
    assert got == dict(brute.category_counter(sf))
