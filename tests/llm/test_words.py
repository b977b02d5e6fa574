"""Operators over words and sources, against plain Python on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ctrlane.llm import mixing, source_divergence, spelling

LONG = "Überlängenwörter"  # 19 bytes in UTF-8


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with terms of all lengths, nulls, repeated rows and columns whose names the operators use."""
    draw = random.Random(3)
    terms = ["a", "Zug", "achtbyte", "neunbytes", "sechzehnbytes_xy", "sechzehnbyteswxy", "siebzehnbytesvwxy", LONG, "日本語", "x" * 70, "é", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(terms) + draw.choice([" ", "\n", "-", "1 ", "\t\t"]) for _ in range(draw.choice([0, 3, 40])))
        rows.append((i, text, draw.choice(["en", "de", None]), draw.choice(["s1", "s1", "s1", "s2", "é", None])))
    rows += [(301, None, "xx", "s1"), (302, "", "xx", "only"), (303, "once", "yy", "s1"), rows[5], rows[5], (None, "no id", None, None), (304, "Wort " * 30000, "de", "s2")]
    return spark.createDataFrame([(*r, 1, "t") for r in rows], "doc_id bigint, text string, lang string, source string, size int, hash string")


@pytest.mark.parametrize("at_a_time", [1 << 23, 50])
def test_divergence_equals_plain_counts(docs, at_a_time, monkeypatch):
    monkeypatch.setattr(source_divergence, "BYTES_AT_A_TIME", at_a_time)
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for d in docs.collect():
        found = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", d.text or "")]
        counts[d.lang or "", d.source or ""].update(found)
        seen[d.lang or ""].update(set(found))
    expected = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in seen[lang].items() if n >= 3]
        total = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}

        p, q = shares(own), shares(total)
        pairs = [(s, sum((p[t] - x) ** 2 // x for t, x in shares(c).items())) for (other, s), c in counts.items() if other == lang and s != source]
        above = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if own[t] and p[t] > q[t]]
        for part, items in (("pair", pairs), ("term", above)):
            ordered = sorted(items, key=lambda i: (-i[1], i[0].encode()))
            expected |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)}
    found = [tuple(r) for r in source_divergence.source_divergence(docs).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_billionths_are_exact_for_huge_counts():
    part, whole = 9 * 10**15 - 7, 9 * 10**15
    assert source_divergence.billionths(part, whole) == 10**9 * part // whole


def test_mix_comes_near_its_targets(docs):
    weights = {"s1": 5, "s2": 2, "é": 1, "only": 5, None: 2}
    rows = mixing.mix_sources(docs, weights).collect()
    assert len(rows) == docs.count()
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.taken in [k * r.size for k in range(4)] and r.hash == "t"
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert abs(taken[r.source] - r.target) <= longest[r.source] and r.target <= 3 * r.source_size
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(3), weights).collect()))
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_threshold_is_the_nearest_in_hash_order(spark):
    draw = random.Random(8)
    rows = [(s, draw.choice([draw.getrandbits(60), draw.getrandbits(9)]), draw.randint(0, 50)) for s in ("a", None) for _ in range(500)]
    measured = spark.createDataFrame(rows, "source string, hash bigint, size bigint")
    for budget in (1, 40, 5000):
        found = mixing.hash_thresholds(measured, {"a": budget, None: 2 * budget})
        for source, own in (("a", budget), (None, 2 * budget)):
            sums = {upto: sum(z for s, h, z in rows if s == source and h <= upto) for upto in [-1, *(h for s, h, _ in rows if s == source)]}
            assert abs(sum(z for s, h, z in rows if s == source and h <= found[source]) - own) == min(abs(x - own) for x in sums.values())


def test_capped_targets_are_shared_anew():
    targets = mixing.source_targets({"a": 10, "b": 100, "c": 1000, None: 0}, {"a": 5, "b": 2, "c": 1, None: 5})
    assert targets == {"a": 30, "b": 300, "c": 780, None: 0}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


@pytest.mark.parametrize("bucket", [32, 2])
def test_near_words_equal_brute_force(spark, bucket):
    draw = random.Random(4)
    words = {"a", "b", "ab", "é", ""} | {"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(300)} | {"z" * 40 + x for x in "abcdef"}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n bigint")
    found = [(r.a, r.b) for r in spelling.near_words(table, bucket).collect()]
    expected = {(a, b) for a in words for b in words if one_edit(a, b) and (len(a), a) < (len(b), b) and len(a) > 1}
    assert {(a, b) for a, b in found if len(a) > 1} == expected and len(found) == len(set(found))


def test_variants_lead_to_their_root(spark):
    counts = {"separate": 2000, "seperate": 150, "seperat": 3, "seperatt": 3, "letters": 5, "lettern": 5, "letterns": 60, "single": 90, "onceonly": 1}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(words).collect()}
    assert found == {
        "separate": (None, "separate", 2000, 1, None), "seperate": ("separate", "separate", 150, 3, 2000),
        "seperat": ("seperate", "separate", 3, 2, 150), "seperatt": ("seperate", "separate", 3, 2, 150),
        "letters": ("letterns", "letterns", 5, 2, 60), "lettern": ("letterns", "letterns", 5, 2, 60), "letterns": (None, "letterns", 60, 2, None)}
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ABCDEFÉ abcdef abcdefgh1ÿÿÿÿÿÿÿ"), (2, None), (None, "LETTERS")], "doc_id bigint, text string")
    assert [tuple(r) for r in spelling.word_runs(docs).collect()] == [(1, "abcdefÉ"), (1, "abcdefgh"), (1, "ÿÿÿÿÿÿÿ"), (None, "letters")]
