import re

from pyspark.sql import functions as F

from crease.llm.positional_index import benchmark_overlap

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size=10):
    """Every window of every item, looked for at every word."""
    wanted = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            wanted.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in wanted}:
            for s in range(len(w) - n + 1):
                if key := wanted.get(tuple(w[s : s + n])):
                    hit.update(range(s, s + n))
                    found |= key
        out[i] = (len(w), len(hit), sorted(found))
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_hit, r.items) for r in df.collect()}


ITEMS = [(2, "Der Fluss war lang, und am Ufer standen drei alte Bäume im Wind."), (10, "short one"), (3, None), (4, "..."), (5, "a a a a a a a a a a a")]


def test_small_rows(spark):
    passage = ITEMS[0][1]
    docs = [
        (1, f"vorher {passage} nachher"), (2, f"{passage.upper()} SHORT, one! short"), (3, None), (4, ""), (5, "a " * 30), (6, "one short"),
        (7, passage.replace("lang", "kurz")), (8, "der fluss war lang und am ufer standen drei"), (9, "alte bäume im wind short"), (10, "one"),
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit(1)).coalesce(1)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = benchmark_overlap(frame, items)
    assert result(found) == plain(docs, ITEMS)
    near = {r.doc_id: r.near_items for r in found.collect()}
    assert near[7] == ["2"]
    assert near[6] == []
    assert benchmark_overlap(frame.limit(0), items).count() == 0
    assert benchmark_overlap(frame, items.limit(0)).filter("n_hit > 0").count() == 0


def test_whole_table(spark, mid_dir):
    docs, items = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert result(benchmark_overlap(docs, items)) == expected
