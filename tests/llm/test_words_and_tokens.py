"""Splitting, counting, encoding and storing tokens, against the public tokenizer libraries."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from strata.llm import byte_pair_codec
from strata.llm.arrow_text import byte_pair_words, joined_text
from strata.llm.byte_pair_codec import Merges, encode_documents, fold_words, read_ranks
from strata.llm.crc32c import crc32c
from strata.llm.token_counts import count_tokens
from strata.llm.token_records import framed, read_records, unframed, write_records

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, ids string, n_tokens string"
#: Made-up texts: contractions, white space, special strings, other scripts, a very long word, repeated rows.
ROWS = [(5, "don't stop  now\n\n it's <|endoftext|> x<|endoftext|>", None, None), (2, None, "a", "b"), (3, "", "", ""),
        (None, "été 漢字漢字 " + "ab" * 3000, None, None), (5, "don't", None, None), (5, "don't", None, None)]


def test_words_equal_the_split_pattern():
    random.seed(1)
    parts = ["'", "'s", "'re", "'ll", "'v", "re", " ", "  ", "\n", "a", "é", "漢", "1", "²", "!", "　", "😀", "_"]
    texts = ["", None] + ["".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(5000)]
    text, bounds = joined_text(pa.array(texts, pa.string()))
    edges, hashes, ends = byte_pair_words(text, bounds)
    names: dict[int, str] = {}
    for i, t in enumerate(texts):
        words = [text[edges[k]:edges[k + 1]] for k in range(ends[i], ends[i + 1])]
        assert words == regex.findall(PATTERN, t or "")
        assert all(names.setdefault(int(h), w) == w for h, w in zip(hashes[ends[i]:ends[i + 1]], words, strict=True))
    assert len(set(names.values())) == len(names)


def test_counts_and_records_match_the_tokenizer(spark, work_dir):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    tokenizer = Tokenizer.from_str(vocabulary)
    documents = spark.createDataFrame(ROWS, SCHEMA)
    ids = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids
    counted = count_tokens(documents, vocabulary, limit=3).collect()
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in counted] == [(len((t or "").encode()), len(ids(t)), len(ids(t)) > 3) for _, t, _, _ in ROWS]
    folder = f"file://{work_dir}/records"
    index = write_records(documents, vocabulary, folder)
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    rows = sorted(read_records(index, folder).collect(), key=lambda r: r.start)
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == [(d, [*ids(t), 0]) for d, t, _, _ in order]
    assert [r.start for r in rows] == np.cumsum([0] + [len(ids(t)) + 1 for _, t, _, _ in order])[:-1].tolist()
    shuffled = read_records(index.filter("doc_id = 5").orderBy("start", ascending=False), folder).collect()
    assert [r.start for r in shuffled] == sorted((r.start for r in rows if r.doc_id == 5), reverse=True)


def plain_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


@pytest.mark.parametrize("width", [2, 4])
def test_damaged_records_are_found(width):
    assert plain_crc32c(b"123456789") == 0xE3069283
    strings = [b"123456789", b"", b"a", b"ab", b"abc", b"abcd", b"x" * 700]
    assert crc32c(np.frombuffer(b"".join(strings), np.uint8), np.array(list(map(len, strings)))).tolist() == [plain_crc32c(x) for x in strings]
    data, sizes = framed(np.array([3, 1]), np.array([7, 8, 60_000, 0], np.uint32), width)
    assert unframed(data, sizes, width)[1].tolist() == [7, 8, 60_000, 0]
    data[14] ^= 1
    with pytest.raises(ValueError, match="data are damaged"):
        unframed(data, sizes, width)


@pytest.mark.parametrize("frequent", [400_000, 3, 0])
def test_rank_fold_matches_the_library_and_decodes(spark, monkeypatch, frequent):
    monkeypatch.setattr(byte_pair_codec, "FREQUENT_WORDS", frequent)
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*ROWS, (7, "x" * 250 + " " + "".join(random.Random(1).choices("abcdefg", k=20_000)), None, None)]
    clashing = "doc_id long, text string, copy string, words string"
    key = lambda r: (str(r[0]), r[1] or "")
    for r, (_, text, _, _) in zip(sorted(encode_documents(spark.createDataFrame(rows, clashing), ranks).collect(), key=key), sorted(rows, key=key), strict=True):
        assert list(r.ids) == library.encode_ordinary(text or "")
        assert bytes(r.decoded).decode() == (text or "")
    assert encode_documents(spark.createDataFrame([], SCHEMA), ranks).count() == 0


def test_many_words_are_folded_in_few_steps(monkeypatch):
    """The number of steps follows the longest word, not the number of words."""
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    letters = random.Random(2)
    words = ["".join(letters.choices("abcdeinrst é漢", k=letters.randint(0, 20))) for _ in range(5000)]  # made up for this test
    steps, look_up = [], Merges.ranks
    monkeypatch.setattr(Merges, "ranks", lambda *args: steps.append(1) or look_up(*args))
    ids, sizes = fold_words([w.encode() for w in words], Merges.of(ranks))
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode_ordinary(w) for w in words]
    assert len(steps) <= max(len(w.encode()) for w in words) + 1
