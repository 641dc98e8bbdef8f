"""Line deduplication, source divergence and vector codes against plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import cuckoo, exact_dedup, html_text, line_dedup, source_divergence, vector_codes

DOCS = "doc_id long, text string, lang string, source string"
EXTRA = ["line", "keeper", "going", "digest", "copies", "document", "term", "p", "count", "code", "error", "of_label"]


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


# ---------------------------------------------------------------- lines

SHARED = ["All rights reserved by the authors.", "  ALL rights reserved by the authors.\t", "Subscribe to our letter today",
          "short", "é" * 19, "é" * 20, "This line is only found in two texts", ""]


def corpus(seed, first, n):
    rng = random.Random(seed)
    return [(i, "\n".join(rng.choice(SHARED + [f"A line of its own, number {i} {k}"]) for k in range(rng.randrange(9))),
             "en", "a") for i in range(first, first + n)]


def without_shared(docs, least=3):
    """{doc_id: (lines, dropped, text)} by the plain rule."""
    holders = collections.defaultdict(set)
    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))
    for i, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < least or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def cleaned(docs, lines):
    rows = line_dedup.without_shared_lines(docs, lines, 3).select("document.doc_id", "n_lines", "n_dropped", "text").collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def test_shared_lines_stay_in_the_last_document(spark):
    rows = corpus(1, 0, 60) + [(100, None, "en", "a"), (101, "", "en", "a"), (102, "Subscribe to our letter today\n" * 3000, "en", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("x") for c in EXTRA})
    got = cleaned(docs, line_dedup.LineIndex(spark).add(docs))
    assert got == without_shared(rows)
    assert sum(dropped for _, dropped, _ in got.values()) > 50


def test_line_index_grows_and_forgets(spark):
    first, second, third = corpus(2, 0, 40), corpus(3, 40, 40), corpus(4, 80, 5)
    index = line_dedup.LineIndex(spark)
    index.add(spark.createDataFrame(first, DOCS))
    index = line_dedup.LineIndex(spark, index.path)
    now = index.add(spark.createDataFrame(second, DOCS))
    both = without_shared(first + second)
    assert cleaned(spark.createDataFrame(second, DOCS), now) == {i: both[i] for i in range(40, 80)}
    assert cleaned(spark.createDataFrame(first + second, DOCS), index.lines()) == both
    # Without the second batch, all is as before it; a document may come back.
    index.delete(spark.createDataFrame([(i,) for i in [*range(40, 80), 7, 999]], "doc_id long"))
    left = [d for d in first if d[0] != 7]
    assert cleaned(spark.createDataFrame(left, DOCS), index.lines()) == without_shared(left)
    back = [first[7], *third]
    now = index.add(spark.createDataFrame(back, DOCS))
    expected = without_shared(left + back)
    assert cleaned(spark.createDataFrame(back, DOCS), now) == {d[0]: expected[d[0]] for d in back}
    assert cleaned(spark.createDataFrame(first + third, DOCS), index.lines()) == expected


def test_line_index_replaces_full_filters(spark):
    few = spark.createDataFrame(corpus(5, 0, 3), DOCS)
    many = [(i, "\n".join(f"One of very many different lines {i} {k}" for k in range(50)), "en", "a") for i in range(3, 60)]
    index = line_dedup.LineIndex(spark)
    index.add(few)
    index.add(spark.createDataFrame(many, DOCS))
    again = index.add(spark.createDataFrame([(60 + i, text, "en", "a") for i, text, *_ in many], DOCS))
    assert [r["documents"] for r in again.select("documents").distinct().collect()] == [2]


def test_cuckoo_filter_forgets_only_what_is_removed():
    keys = np.random.default_rng(3).integers(0, 2 ** 64, 20000, np.uint64)
    held = cuckoo.CuckooFilter.of(keys)
    held.remove(keys[:5000])
    held = cuckoo.CuckooFilter.load(held.dump())
    assert held.holds(keys[5000:]).all() and held.holds(keys[:5000]).mean() < 0.01
    assert held.add(keys[:5000]) and held.holds(keys).all()
    assert not cuckoo.CuckooFilter(np.zeros((16, 4), np.uint16)).add(keys)


# ---------------------------------------------------------------- digests

def test_digest_index_is_found_again_with_other_settings(spark):
    texts = spark.createDataFrame([(i, f"text number {i}", "en", "a") for i in range(200)], DOCS)
    index = exact_dedup.DigestIndex(spark, buckets=12)
    assert exact_dedup.distinct_documents(texts, index).count() == 200
    again = exact_dedup.DigestIndex(spark, index.path)
    assert again.buckets == 12 and exact_dedup.distinct_documents(texts, again).count() == 0
    assert {r["kept"] for r in exact_dedup.add_to_index(texts, again).collect()} == {False}
    with pytest.raises(ValueError):
        exact_dedup.DigestIndex(spark, index.path, buckets=8)


def test_copies_are_folded_before_they_move(spark):
    copies = spark.createDataFrame([(i, "the same text", "en", "a") for i in range(50)], DOCS)
    plan = exact_dedup.one_per_text(copies)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "partial_max_by" in plan.split("Exchange")[-1]


# ---------------------------------------------------------------- sources

def divergences(docs, least, top):
    """The rows (lang, source, part, item, value, rank) by the plain rule, term by term."""
    counts, holding, langs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), set()
    for _, text, lang, source in docs:
        found = [lower(t) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        lang, source = lang or "", source or ""
        langs.add(lang)
        counts[lang, source].update(found)
        counts[lang, None].update(found)
        holding[lang].update(set(found))
    out = []
    for lang in langs:
        terms = [t for t, n in holding[lang].items() if n >= least]
        sources = [s for l, s in counts if l == lang and s is not None]
        def p(source):
            held = counts[lang, source]
            total = sum(held[t] for t in terms)
            return {t: 1 + 10 ** 9 * (held[t] + 2) // (total + 2 * len(terms)) for t in terms}
        ps = {s: p(s) for s in [*sources, None]}
        def gap(a, b):
            return (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(o, sum(gap(ps[s][t], ps[o][t]) for t in terms)) for o in sources if o != s]
            own = [(t, gap(ps[s][t], ps[None][t])) for t in terms if counts[lang, s][t] and ps[s][t] > ps[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", own, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(out)


def test_sources_diverge_as_counted_term_by_term(spark):
    rng = random.Random(5)
    words = "Amber birch-cedar delta_ember ÉTÉ été straße 日本 x9y grove".split()
    rows = [(i, " ".join(rng.choices(words, [1 + (i + k) % 5 for k in range(len(words))], k=rng.randrange(12))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None])) for i in range(150)]
    rows += [(500 + i, "Copied text of amber amber", "en", "ab"[i % 2]) for i in range(40)]
    rows += [(900, "alone", "fr", "a"), (901, None, "fr", "b"), (902, "", "fr", "c"), (None, "delta", "en", "only here")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit("x") for c in EXTRA})
    got = sorted(tuple(r) for r in source_divergence.source_divergence(docs, 5, 3).collect())
    assert got == divergences(rows, 5, 3)
    assert source_divergence.source_divergence(docs.where("false")).count() == 0


def test_task_passes_counts_on_when_it_holds_many_terms(spark, monkeypatch):
    rows = [(i, f"amber term{chr(97 + i % 26)} delta", "en", "ab"[i % 2]) for i in range(60)]
    monkeypatch.setattr(source_divergence, "_HELD_TERMS", 5)
    got = sorted(tuple(r) for r in source_divergence.source_divergence(spark.createDataFrame(rows, DOCS), 2).collect())
    assert got == divergences(rows, 2, 10)


# ---------------------------------------------------------------- vectors

def codes_of(vectors, parts, entries, rounds):
    """{vec_id: (code, error)} and all entries, with every distance measured."""
    scaled = {i: [int(np.floor(x * 256)) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(scaled.values()))) // parts
    cut = {i: [v[k * width:(k + 1) * width] for k in range(parts)] for i, v in scaled.items()}
    books = [[cut[i][k] for i in list(cut)[:entries]] for k in range(parts)]
    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))
    for _ in range(rounds):
        for k, book in enumerate(books):
            held = collections.defaultdict(list)
            for v in cut.values():
                held[nearest(v[k], book)[1]].append(v[k])
            books[k] = [[sum(c) // len(held[n]) for c in zip(*held[n])] if n in held else e for n, e in enumerate(book)]
    found = {i: [nearest(v[k], books[k]) for k in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("n", [3, 400])
def test_vector_codes_equal_full_search(spark, n):
    rng = random.Random(n)
    vectors = {i * 3: [round(rng.gauss(0, 1), 1) for _ in range(8)] for i in range(n)}
    rows = [(i, v, i % 4 or None) for i, v in vectors.items()]
    odd = [(-1, None, 1), (-2, [0.1, None] * 4, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, 2), (10 ** 6, [0.5] * 4, 1),
           (-5, [], 1), (10 ** 7, [0.5] * 7, 1)]
    table = (spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
             .withColumns({c: F.lit("x") for c in EXTRA}))
    expected, books = codes_of(vectors, parts=4, entries=16, rounds=2)
    got = vector_codes.compress(table, parts=4, entries=16).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == expected and len(got) == n
    by_label = collections.Counter()
    for i, _, label in rows:
        by_label[label] += expected[i][1]
    labels = {i: label for i, _, label in rows}
    assert all(r["label_error"] == by_label[labels[r["vec_id"]]] for r in got)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {r["codebooks_sha256"] for r in got} == {digest}
    assert vector_codes.compress(table.where("vec_id < 0")).count() == 0


def test_search_prefers_the_lower_of_equally_near_entries():
    entries = np.array([[4, 0], [0, 0], [2, 2], [0, 0], [2, -2], [9, 9]])
    parts = np.array([[2, 0], [0, 0], [1, 1], [9, 9], [-5, 3]])
    found, distance = vector_codes.Codebook.of(entries).search(parts)
    every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert found.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


# ---------------------------------------------------------------- pages

@pytest.mark.parametrize("inside", [
    "<button>Copy</button>", "<script>track('x')</script>", "<picture><source srcset=a><img src=b></picture>", "<style>p {}</style>",
    "<svg><title>icon</title><path d=''/></svg>", "<input type=checkbox>", "<noscript>enable scripts</noscript>"])
def test_elements_inside_a_paragraph_do_not_split_it(inside):
    other = "This is another paragraph of the article with enough words to count as text."
    page = f"<article><h1>Title</h1><p>The first words of it {inside} and the last words of it.</p><p>{other}</p></article>"
    assert html_text.main_text(page) == f"Title\n\nThe first words of it and the last words of it.\n\n{other}"


def test_formulas_stay_in_their_paragraph():
    page = "<article><p>The sum <math><mi>a</mi><mo>+</mo><mi>b</mi></math> is known to all readers.</p><p>More text follows here.</p></article>"
    assert html_text.main_text(page) == "The sum a+b is known to all readers.\n\nMore text follows here."


@pytest.mark.parametrize("end", ["<!-- note <p>never shown", "<p class='cut", "</p", "<!-- "])
def test_unclosed_markup_is_no_text(end):
    page = "<article><p>A paragraph with enough words in it.</p><p>And one more of these.</p>"
    assert html_text.main_text(page + end) == "A paragraph with enough words in it.\n\nAnd one more of these."
