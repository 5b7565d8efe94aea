"""Hard negatives, packing and collocations against brute force."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm import collocations, hard_negatives
from strata.llm.collocations import mine_collocations
from strata.llm.hard_negatives import mine_hard_negatives
from strata.llm.packing import WORD_PATTERN, PackingPlan, RunEncoder, digest_ids, pack, token_pieces


def plain_negatives(rows, positives, negatives):
    out = []
    for a, label, x in rows:
        if a % 10:
            continue
        scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != a)
        for score, p, _ in [r for r in scored if r[2] == label][:positives]:
            found = [r for r in scored if r[2] != label and 30 * -score <= -100 * r[0] <= 90 * -score][:negatives]
            out += [(a, p, k + 1, r[1], -score, -r[0]) for k, r in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("clustered", [False, True])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 2)
    monkeypatch.setattr(hard_negatives, "PACK_ANCHORS", 3)
    draw = np.random.default_rng(3)
    centres = draw.integers(-60, 60, (6, 5))
    vectors = centres[draw.integers(0, 6, 300)] + draw.integers(-4, 5, (300, 5)) if clustered else draw.integers(-50, 50, (300, 5))
    vectors[40:70] = vectors[40]  # copies: equal scores
    rows = [(i, int(draw.integers(0, 3)), [float(v) for v in x]) for i, x in enumerate(vectors)]
    odd = [(900, None, [1.0] * 5), (901, 1, None), (None, 1, [1.0] * 5), rows[7]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "id bigint, label int, vector array<double>, block string")
    assert sorted(map(tuple, mine_hard_negatives(table, "id % 10 = 0", 3, 4).collect())) == plain_negatives(rows, 3, 4)


def test_no_rows_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], "id bigint, label int, vector array<double>"), "id % 10 = 0").count() == 0


@pytest.mark.parametrize("draw", [lambda r: r.randint(1, 999), lambda r: r.randint(1, 90), lambda r: r.choice([260, 340, 501]), lambda r: min(999, int(r.lognormvariate(5, 1)) + 1)])
def test_plan_fills_sequences_without_gaps_or_overlap(draw):
    random_numbers = random.Random(5)
    items = Counter(draw(random_numbers) for _ in range(5000))
    plan = PackingPlan(items, 1000)
    runs, sequences = sorted(plan.runs), defaultdict(list)
    for k, (length, rank, sequence, offset) in enumerate(runs):
        end = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else items[length]
        for i in range(end - rank):
            sequences[sequence + i].append((offset, length))
    placed = Counter()
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
            placed[length] += 1
        assert at <= 1000
    assert placed == items
    # First-fit decreasing is never more than 11/9 from the best; the plan must not be worse than simple first fit.
    room: list[int] = []
    for length in sorted(items.elements(), reverse=True):
        at = next((i for i, r in enumerate(room) if r >= length), None)
        if at is None:
            room.append(1000 - length)
        else:
            room[at] -= length
    assert len(sequences) <= 1.02 * len(room) + 1


def test_packed_pieces_hold_every_token_once(spark):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    texts = ["", None, "Hello  world\n", "ΑΣ ΟΔΟΣ été  x y", "one two " * 300, "<|endoftext|>a b<|startoftext|> c", "it's\ttime,\x0bnow ́x", "one two"] + ["word " * n for n in range(60)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(7, "one two", 7)]
    parts = token_pieces(spark.createDataFrame(rows, "doc_id bigint, text string, rank int"), vocabulary, 64, end=1)
    tokenizer = Tokenizer.from_str(vocabulary)
    found, used = defaultdict(list), defaultdict(list)
    for r in pack(parts, 64).collect():
        found[r.doc_id].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        used[r.sequence_id].append((r.offset, r.length))
        assert r.start == 64 * r.piece and r.length == len(r.ids) / 4
    for i, t, _ in rows[:7]:
        assert [x for _, ids in sorted(found[i]) for x in ids] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    assert len(found[7]) == 2
    for places in used.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert digest_ids(parts).columns == ["doc_id", "piece", "start", "length", "ids_crc32"]


@pytest.mark.parametrize("pattern", [WORD_PATTERN, r"\S+"])
def test_words_encoded_apart_give_the_ids_of_whole_texts(pattern):
    vocabulary = json.loads(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    vocabulary["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = pattern
    encoder, tokenizer = RunEncoder(json.dumps(vocabulary)), Tokenizer.from_str(json.dumps(vocabulary))
    # Made-up texts of parts that join in special ways: accents, apostrophes, letters that change with case, special strings.
    parts = ["a", "The", "re", "s", "LL", "'", "'", ",", "<", "=", "(", "_", "7", "12", " ", " ", "\t", "\n", "\x1c", "\x85", "\xa0", "\u0301", "\u0338", "\u0307", "\u0345", "é", "É", "İ", "I", "J\u030c", "ß", "ª", "²", "½",
             "Σ", "ς", "ж", "\u037e", "\u212a", "\u0958", "\u1100", "\u1161", "가", "語", "。", "\U0001f600", "\u200d", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "|>", "<|", "endoftext", "</w>"]
    choose = random.Random(4)
    texts = [None, "", *("".join(choose.choices(parts, k=choose.randint(1, 12))) for _ in range(20_000))]
    for start in range(0, len(texts), 2500):
        some = texts[start:start + 2500]
        lengths, ids = encoder.encode(pa.array(some, pa.string()), 1)
        whole = [[*e.ids, 1] for e in tokenizer.encode_batch_fast([t or "" for t in some], add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == whole


def test_a_word_is_encoded_once_whatever_punctuation_is_beside_it(monkeypatch):
    encoder, asked = RunEncoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()), []
    encode_words = encoder.word_ids
    monkeypatch.setattr(encoder, "word_ids", lambda words: asked.extend(w.strip() for w in words) or encode_words(words))
    for text in ("word, (word) word. word", "word's word! 3word"):
        encoder.encode(pa.array([text]), 1)
    assert sorted(asked) == sorted(["word", ",", "(", ")", ".", "'s", "!", "3"])


def test_items_without_length_have_no_place(spark):
    table = spark.createDataFrame([("a", None, 1), ("b", 0, 1), ("c", 10, 1), ("d", 10, 1)], "name string, length int, shard int")
    found = {r.name: (r.sequence_id, r.offset, r.shard) for r in pack(table, 10).collect()}
    assert found["a"] == found["b"] == (None, None, 1)
    assert {found["c"], found["d"]} == {(0, 0, 1), (1, 0, 1)}
    assert pack(table.limit(0), 10).count() == 0


def plain_collocations(rows, support, top):
    counts, out = defaultdict(Counter), []
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = [w for w in re.split("[ \t]+", piece) if w]
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        best = []
        for p, a in often.items():
            around = [b for q, b in often.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < 80 * a for b in around):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, x, y, n, -score) for i, (score, a, p, x, y) in enumerate(sorted(best)[:top])]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TEXT_BYTES", 500)
    monkeypatch.setattr(collocations, "COMBINED", 300)
    choose = random.Random(8)
    words = ["New", "york", "é", "of", "a", "Ünder", "x\x1c", " "]
    texts = ["".join(choose.choice(words) + choose.choice([" ", "  ", "\t", " ", ", ", "\n"]) for _ in range(choose.randint(0, 60))) for _ in range(150)]
    rows = [(choose.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("fr", ""), ("en", "a a a a a a a a a")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int")
    for top in (5, 2000):
        assert sorted(map(tuple, mine_collocations(table, support=6, top=top).collect())) == plain_collocations(rows, 6, top)
    assert mine_collocations(table.limit(0)).count() == 0
