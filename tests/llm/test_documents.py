"""Quality, duplicates, benchmark passages and toxicity, against brute force on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import decontamination, similar_documents
from strata.llm.decontamination import BenchmarkIndex, find_benchmark
from strata.llm.edit_distance import edit_distance, replaced_length
from strata.llm.line_dedup import _candidates, deduplicate_lines
from strata.llm.quality_rules import judge_quality
from strata.llm.similar_documents import _link_sketches, _sharing, group_similar, sketch, slice_keys
from strata.llm.toxicity import classify_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures(spark):
    random.seed(4)
    texts = [None, "", " \n ", "a a a a", "x\ny\nx\n\n"] + ["".join(random.choice(["the ", "b ", "c\n", "#", "é ", "d\t"]) for _ in range(random.randint(1, 90))) for _ in range(60)]
    rows = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for r in rows:
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


@pytest.mark.parametrize(("run", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(spark, run, percent):
    random.seed(5)
    rows: list[tuple[int | None, str | None]] = []
    for size in (1, 3, 4, 5, 8, 12, 15, 16, 20, 30, 60, 200):
        base = random.choices("abcdefghij", k=size)
        for _ in range(12):
            words = list(base)
            for _ in range(random.randint(0, 3)):
                words.insert(random.randint(0, len(words)), random.choice("xyz"))
            rows.append((len(rows), " ".join(words)))
    for size in (12, 13):  # two words more at the end
        words = [f"w{size}x{k}" for k in range(size + 2)]
        rows += [(len(rows), " ".join(words[:size])), (len(rows) + 1, " ".join(words))]
    rows += [(900, None), (901, " ")]
    sets = {}
    for i, text in rows:
        words = (text or "").split()
        sets[i] = {tuple(words[k:k + run]) for k in range(len(words) - run + 1)} if len(words) >= run else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = group_similar(spark.createDataFrame(rows, "doc_id long, text string"), words=run, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_sets_with_a_common_phrase_form_no_cluster():
    """Made-up sets of 300 members, of which 30 are common to all, as a phrase on every page would make them."""
    draw = np.random.default_rng(1)
    common = draw.integers(0, 2**64, 30, np.uint64)
    sets = [np.unique(np.concatenate([common, draw.integers(0, 2**64, 270, np.uint64)])) for _ in range(300)]
    keys = [set(slice_keys(x, 80).tolist()) for x in sets]
    assert any(a & b for i, a in enumerate(keys) for b in keys[:i])
    assert not list(_link_sketches([sketch(x) for x in sets], np.array(list(map(len, sets))), 80))


def test_sketches_keep_all_similar_sets_and_tell_others_apart():
    draw = np.random.default_rng(2)
    for size in (5, 60, 64, 65, 300, 1500):
        base = draw.integers(0, 2**64, size, np.uint64)
        least = -(-80 * size // 100)  # a subset of so many members is just similar enough
        sets = [base, base[:least], draw.integers(0, 2**64, size, np.uint64)]
        assert list(_link_sketches([sketch(x) for x in sets], np.array(list(map(len, sets))), 80)) == [(0, 1)]


def test_keys_of_the_same_sets_are_named_alike_across_batches(monkeypatch):
    rows = [(1, 5), (1, 5), (1, 6), (2, 7), (3, 5), (3, 6), (4, 1), (4, 2), (4, 3), (4, 4), (5, 9), (5, 9)]
    batches = lambda: iter([pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows[i:i + 2], strict=True)], ["key", "set"]) for i in range(0, len(rows), 2)])
    for gathered in (200, 2):  # all at once, and in parts
        monkeypatch.setattr(similar_documents, "_GATHERED", gathered)
        found = [(r["shared"], r["set"]) for b in _sharing(batches()) for r in b.to_pylist()]
        groups = {name: {s for n, s in found if n == name} for name, _ in found}
        assert sorted(map(sorted, groups.values())) == [[1, 2, 3, 4], [5, 6]]


def test_benchmark_passages_equal_brute_force(spark):
    random.seed(3)
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    items = [(str(i), " ".join(random.choices("abc", k=random.choice([0, 3, 9, 10, 14, 30])))) for i in range(12)]
    index = BenchmarkIndex(tuple(items))
    for _ in range(800):
        text = random.choice([" ", ".. "]).join(random.choice([random.choice("ABc"), random.choice(items)[1]]) for _ in range(random.randint(0, 30)))
        words, hit, names = fold(text), set(), set()
        for name, item in items:
            size = min(10, len(fold(item)))
            windows = {tuple(fold(item)[k:k + size]) for k in range(len(fold(item)) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(name)
        n, runs, found = index.find(text.encode())
        assert (n, {k for a, b in runs for k in range(a, b)}, {index.ids[i] for i in found}) == (len(words), hit, names)
    documents = spark.createDataFrame([(1, "É! one two, THREE é"), (2, None)], "doc_id int, text string")
    rows = find_benchmark(documents, spark.createDataFrame([(7, "One two three"), (8, None), (None, "é")], "item_id int, text string")).collect()
    assert [(r.n_hit, r["items"], [(s.start, s.end) for s in r.spans]) for r in rows] == [(4, ["7"], [(3, 19)]), (0, [], [])]


def test_edit_distance():
    def plain(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    random.seed(1)
    for _ in range(3000):
        a, b = ("".join(random.choices("abc", k=random.randint(0, 9))) for _ in "ab")
        assert edit_distance(a, b) == plain(a, b)


def test_repeated_lines_keep_their_first_occurrence(spark):
    random.seed(2)
    line = ["".join(random.choices("abcdefgh", k=6)) for _ in range(300)]
    near = " ".join([*line[:150], "other", *line[151:]]).upper()
    rows = [(3, " ".join(line) + "\n\nshort one", 1), (1, f"Short, ONE!\n***\n{near}", 2), (None, None, 3), (5, "", 4), (6, "short one", 5), (7, "new words\nnew words", None)]
    out = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in out} == {
        3: ("", 2, 2), 1: (rows[1][1], 2, 0), None: (None, 0, 0), 5: ("", 0, 0), 6: ("", 1, 1), 7: ("new words", 2, 1)}


@pytest.mark.parametrize("change", ["replaced", "added"])
def test_lines_with_a_changed_word_are_found_at_any_length(spark, change):
    random.seed(9)
    word = lambda: "".join(random.choices("abcdefghijklmnop", k=5))
    rows, sizes = [], (8, 9, 12, 20, 30, 50)
    for size in sizes:
        for _ in range(50):
            line = [word() for _ in range(size)]
            at = random.randrange(size)
            rows += [(len(rows), size, " ".join(line)), (len(rows) + 1, size, " ".join([*line[:at], word(), *line[at + (change == "replaced"):]]))]
    alike = Counter(a[1] for a, b in zip(rows[::2], rows[1::2], strict=True) if 100 * edit_distance(a[2], b[2]) <= 20 * max(len(a[2]), len(b[2])))
    removed = Counter(r.size for r in deduplicate_lines(spark.createDataFrame(rows, "doc_id long, size int, text string")).filter("n_removed = 1").collect())
    assert all(removed[n] >= 0.95 * alike[n] > 0 for n in sizes), (removed, alike)


def test_chained_lines_are_compared_only_with_those_that_share_a_key():
    """Rows of made-up keys link each line with the next; all fingerprints are equal."""
    rows = [(key, line, 0, 8) for key in range(50) for line in (key, key, key + 1)] + [(50, 0, 0, 8), (50, 1, 0, 8)]
    columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
    batch = pa.record_batch(columns, ["key", "line", "a", "b"])
    found = {(r["near"], r["line"]) for b in _candidates(iter([batch.slice(0, 70), batch.slice(70)])) for r in b.to_pylist()}
    groups = {name: sorted(line for n, line in found if n == name) for name, _ in found}
    assert sorted(groups.values()) == [[k, k + 1] for k in range(50)]


def test_replacing_words_costs_at_least_the_edit_distance():
    choose = random.Random(3)
    for _ in range(500):
        a, b = (["".join(choose.choices("ab", k=choose.randint(1, 4))) for _ in range(choose.randint(1, 5))] for _ in "ab")
        assert replaced_length(a, b) >= edit_distance(" ".join(a), " ".join(b))


def test_toxic_documents_are_told_from_clean_ones(spark):
    random.seed(6)
    plain = [f"word{i}" for i in range(60)]
    rude = ["idiot", "moron", "trash", "scum"]  # made-up insults stand for real ones
    texts = [" ".join(random.choices(plain, k=30) + (random.choices(rude, k=3) if i % 5 == 0 else [])) for i in range(600)]
    documents = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(401, None), (None, 1)], "doc_id long, toxic int")
    held_out = [r for r in classify_toxicity(documents, labels).collect() if r.doc_id >= 400]
    right = sum(r.toxic == (r.doc_id % 5 == 0 and r.text is not None) for r in held_out)
    assert right / len(held_out) > 0.95
    assert not any(r.toxic for r in classify_toxicity(documents, labels.limit(0)).collect())


def test_toxic_words_are_known_by_their_beginnings(spark):
    random.seed(8)
    ending = lambda: "".join(random.choices("aeinrst", k=6))
    texts = [" ".join([ending() for _ in range(30)] + (["zorgl" + ending()] if i % 5 == 0 else [])) for i in range(600)]  # a made-up insult
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = classify_toxicity(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), labels).filter("doc_id >= 400").collect()
    assert sum(r.toxic == (r.doc_id % 5 == 0) for r in found) / len(found) > 0.95


@pytest.mark.parametrize("job", [deduplicate_lines, group_similar, judge_quality])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lines_with_typos_are_grouped_like_all_pairs(spark):
    """Random made-up lines of 3 to 50 words, some with one or (from 5 words on) two typos, against the edit similarity of all pairs."""
    choose = random.Random(6)
    word = lambda: "".join(choose.choices("abcdefghijklmnop", k=choose.randint(5, 9)))
    lines = []
    for size in (3, 5, 8, 12, 20, 50):
        for typos in (1, 2 if size > 3 else 1) * 8:
            line = [word() for _ in range(size)]
            other = list(line)
            for at in choose.sample(range(size), typos):
                other[at] = "z" + other[at][1:]
            lines += [" ".join(line), " ".join(other)]
    near = lambda a, b: 100 * edit_distance(a, b) <= 20 * max(len(a), len(b))
    want = {i for i, line in enumerate(lines) if any(near(line, earlier) for earlier in lines[:i])}
    rows = [(i, line, "x", 1, 2) for i, line in enumerate(lines)]
    out = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string, copy string, places int, of_id int"))
    found = {r.doc_id for r in out.collect() if r.n_removed and r["copy"] == "x"}
    assert found <= want and len(found) >= 0.9 * len(want)


def test_benchmark_searched_in_parts_gives_the_same(spark, monkeypatch):
    choose = random.Random(9)
    text = lambda n: " ".join(choose.choices("abcd", k=n))
    items = spark.createDataFrame([(i, text(choose.randint(1, 25))) for i in range(40)] + [(None, text(12)), (3, None)], "item_id int, text string")
    documents = spark.createDataFrame([(i, text(80), 5) for i in range(60)] + [(None, None, 5)], "doc_id int, text string, runs int")
    whole = find_benchmark(documents, items)
    want = sorted(map(str, whole.collect()))
    monkeypatch.setattr(decontamination, "PART_BYTES", 300)
    parts = find_benchmark(documents, items)
    assert sorted(map(str, parts.collect())) == want and parts.columns == whole.columns
