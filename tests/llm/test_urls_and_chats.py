"""URL verdicts and formatted conversations on made-up rows."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from strata.llm.chat_formatting import CHAT_TEMPLATE, digest_conversations, escape, escape_line, format_conversations, read_turns, unescape
from strata.llm.digests import sha256_hex
from strata.llm.templates import Node, TemplateError, compile_template, fold, parse
from strata.llm.url_filter import HELD_OUT, ORDER, SHORTER_WEIGHT, HostRule, fit_url_model, judge_urls

FILTERS = {"escape": escape, "escape_line": escape_line}


def test_rules_and_model(spark):
    rules = [HostRule(True, "com"), HostRule(False, "example.com", "/en/"), HostRule(False, "net")]
    urls = ["HTTP://WWW.Example.COM/en/a?x", "http://example.com/fr/#y", "http://xcom/en/", None, "no address", "http://com", "http://a.com?q=/"]
    urls += [f"http://good{i}.com/reading/{i}" for i in range(60)] + [f"http://spam{i}.net/casino/{i}" for i in range(60)]
    urls += ["http://good.org/reading/7", "http://spam.org/casino/7"]
    rows = judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, score string"), rules).collect()
    assert [(r.host, r.path, r.rule) for r in rows[:7]] == [
        ("www.example.com", "/en/a", "example.com/en/"), ("example.com", "/fr/", "com/"), ("xcom", "/en/", None), ("", "", None), ("", "", None), ("com", "", None), ("a.com", "", None)]
    assert [r.verdict for r in rows[-2:]] == ["allow", "block"]


def test_every_context_keeps_its_own_counts(spark):
    random.seed(7)
    rows = [("".join(random.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60)), i % 2 == 0) for i in range(4000)]
    labelled = spark.createDataFrame(rows, "url string, accepted boolean")
    seen = {True: Counter(), False: Counter()}
    for url, accepted in labelled.filter(F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) != 0).collect():
        for k in range(len(url)):
            for n in range(ORDER + 1):
                context = (" " * n + url)[k:k + n]
                seen[accepted].update([(context, ""), (context, url[k])])
    urls = [u for u, _ in rows[:50]]
    scores = fit_url_model(labelled).scores(pa.array(urls))
    for url, score in zip(urls, scores, strict=True):
        total = 0.0
        for accepted, count in seen.items():
            for k in range(len(url)):
                p = 1 / 256
                for n in range(ORDER + 1):
                    context = (" " * n + url)[k:k + n]
                    p = (count[context, url[k]] + SHORTER_WEIGHT * p) / (count[context, ""] + SHORTER_WEIGHT)
                total += math.log(p) if accepted else -math.log(p)
        assert score == pytest.approx(total / len(url), abs=1e-5)


def test_turns_are_read_back(spark):
    random.seed(2)
    parts = ["\\", "<|", "|>", "</s>", "[INST]", "[/INST]", "<", "a\n", "é", "<|end|>\n", "-", "\\-", "n"]
    render = compile_template(CHAT_TEMPLATE, FILTERS)
    for _ in range(3000):
        turns = [(random.choice(["user", "assistant", "".join(random.choices(parts, k=2))]), "".join(random.choices(parts, k=random.randint(0, 6)))) for _ in range(3)]
        text, spans = render({"messages": [{"role": r, "text": t} for r, t in turns]})
        assert read_turns(text) == turns
        assert [unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (None, None, None, None), (1, 2, "assistant", None), (1, 1, "assistant", "b")]
    found = {r.conv_id: r for r in digest_conversations(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (4, 2, sha256_hex(b"bb"))
    assert found[None].turns_sha256 == sha256_hex(b"\n\n")


def test_constants_are_folded_and_errors_named():
    assert fold(parse("a{% if 'x' == 'x' %}b{{ 'c' + 'd' }}{% else %}no{% endif %}e"), FILTERS).parts == (Node("constant", "abcde"),)
    for bad in ("{% for x in y %}", "{{ a b }}", "{% endif %}", "{{ open('x') }}"):
        with pytest.raises(TemplateError):
            compile_template(bad, FILTERS)
    with pytest.raises(TemplateError):
        compile_template("{{ x.__class__ }}", FILTERS)({"x": "text"})
