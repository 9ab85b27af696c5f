"""Personal data, pages, languages and quality on long texts and odd forms, against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from orderrisk.llm import html_text, language, personal_data, quality

FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
           "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


@pytest.fixture(scope="module")
def scorer(spark):
    return personal_data.SpanScorer(spark)


def plain_spans(text: str) -> list[str]:
    found = []
    for kind, (name, pattern) in enumerate(FORMATS.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".")) if name == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[name]:
                found.append((match.start(), kind, f"{name}:{match.start()}:{match.end()}"))
    return [span for _, _, span in sorted(found)]


def test_formats_equal_plain_matching(spark, scorer):
    # Addresses and numbers are put together at random for this test.
    rng = random.Random(8)
    parts = ["a.b", "@", "mail", ".org", ".", "1", "25", "256", "4111 1111 1111 1111", "+1 (509) 555-6973", " ", "-", "é", "😀", "\n", "word ", ",", "+", "0", "378282246310005"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in personal_data.find_personal_data(docs, scorer).collect():
        spans = plain_spans(texts[row["doc_id"]] or "")
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in FORMATS] == [sum(s.startswith(kind) for s in spans) for kind in FORMATS]
        assert set(spans) <= set(row["spans"].split(",")) or not spans


def test_short_codes_after_a_cue(spark, scorer):
    # The codes are made up for this test.
    texts = ["My PIN: 4821 ok", "the PIN is 482193", "in 1999 and 42 or 12.50", "room 412", "page 12-14, see 2016"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(docs, scorer).collect()}
    assert got == {0: "My PIN: [NUMBER] ok", 1: "the PIN is [NUMBER]", 2: texts[2], 3: texts[3], 4: texts[4]}


def test_long_text_of_numbers(spark, scorer):
    text = " and, ".join(f"call 555-{i % 900 + 100}-{i % 9000 + 1000}" for i in range(40_000))  # about a megabyte
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.time()
    got = personal_data.redact_personal_data(docs, scorer).first()["text"]
    assert got == " and, ".join(["call [NUMBER]"] * 40_000) and time.time() - began < 120


def words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rng.choices("aeiounrstlm", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))) + "."


def test_pages_keep_their_articles():
    rng, model = random.Random(3), html_text.train_page_model()
    link = lambda text: f"<a href='/x'>{text}</a>"
    comments = f"<div class='comments'><h3>Comments</h3><p>{words(rng, 5, 20)}</p></div>"
    bodies = [("<article>{}</article>", lambda: [("p", words(rng, 4, 9)), ("p", words(rng, 1, 3) + " " + link(words(rng, 4, 8)))]),
              (f"<div class='post'>{{}}{comments}</div>", lambda: [("p", words(rng, 5, 12))]),
              ("<div>{}</div>", lambda: [("p", words(rng, 5, 30))]),
              ("<div>{}</div>", lambda: [("p", words(rng, 5, 9) + " " + link(words(rng, 5, 9))) for _ in range(6)]),
              ("<article>{}</article>", lambda: [("p", words(rng, 30, 60)) for _ in range(4)] + [("li", link(words(rng, 2, 4))) for _ in range(5)]),
              ("<article>{}</article>", lambda: [("p", words(rng, 30, 60)) for _ in range(4)] + [("td", words(rng, 1, 2)) for _ in range(6)])]
    groups = {"p": "{}", "li": "<ul>{}</ul>", "td": "<table><tr>{}</tr></table>"}
    right = 0
    for frame, make in bodies * 20:
        blocks = make()
        inner = "".join(groups[tag].format("".join(f"<{t}>{text}</{t}>" for t, text in blocks if t == tag)) for tag in groups if any(t == tag for t, _ in blocks))
        menu = "<nav><ul>" + "".join(f"<li>{link(words(rng, 1, 2))}</li>" for _ in range(4)) + "</ul></nav>"
        page = f"<html><body>{menu}{frame.format(inner)}<footer><p>{words(rng, 5, 10)}</p></footer></body></html>"
        right += model.texts([page]) == ["\n".join(re.sub("<[^>]*>", "", text) for _, text in blocks)]
    assert right >= 118


def test_deeply_nested_page():
    began = time.time()
    text = html_text.train_page_model(40, 20).texts(["<div>" * 50_000 + "<li>x" * 50_000 + "</div>" * 50_000])
    assert len(text) == 1 and time.time() - began < 60


def test_training_reads_texts_to_their_end(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(20_000))
    rows = spark.createDataFrame([(1, text), (2, "short é"), (3, "x" * 2048)], "doc_id long, text string")
    got = {r["doc_id"]: r["p"] for r in rows.select("doc_id", language.passages(F.col("text")).alias("p")).collect()}
    assert got[1].startswith("w0 w1") and got[1].endswith("w19999") and len(got[1]) < 2100 and "w10" in got[1]
    assert (got[2], got[3]) == ("short é", "x" * 2048)
    read = []
    monkeypatch.setattr(quality, "train_line_labeller", lambda texts, bad: read.extend(texts))
    docs = spark.createDataFrame([(i, "\n".join(f"line {n}" for n in range(500))) for i in range(40)], "doc_id long, text string")
    quality.fit_labeller(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    starts = [int(t.decode().split("\n")[0].split()[1]) for t in read]
    assert all(len(t.split(b"\n")) == quality.TRAINING_LINES for t in read) and min(starts) < 150 and max(starts) > 300
