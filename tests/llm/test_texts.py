"""Language, licence, URL and chat operators over made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from audience_engine.llm.chat_format import conversation_digests, format_conversations, formatted_text
from audience_engine.llm.language_id import held_out, identify_languages
from audience_engine.llm.license_scan import BASE_PHRASES, scan_licenses
from audience_engine.llm.url_filter import filter_urls

SENTENCES = {
    "en": "the people of this town would rather have their streets and houses with what they know".split(),
    "de": "die leute dieser stadt möchten ihre straßen und häuser lieber so behalten wie sie sind".split(),
    "es": "la gente de esta ciudad prefiere que sus calles y casas queden como siempre han sido".split(),
    "fr": "les gens de cette ville préfèrent garder leurs rues et leurs maisons comme elles sont".split(),
}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, lang, " ".join(rng.choices(SENTENCES[lang], k=12))) for i, lang in enumerate(list(SENTENCES) * 60)]
    rows += [(1000, "en", None), (1001, None, ""), (1002, "fr", "12 — 34!"), (1003, None, rows[0][2]), (1004, "en", "½ ² Ⅷ")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 AS lang_pred", "2 AS score")
    found = identify_languages(docs, training=~held_out()).join(docs.select("doc_id", "lang", held_out().alias("out")), "doc_id").collect()
    assert len(found) == len(rows)
    tested = [r for r in found if r.out and r.doc_id < 1000]
    assert tested and sum(r.lang == r.lang_pred for r in tested) >= 0.95 * len(tested)
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in found if r.doc_id >= 1000}
    assert odd == {1000: "und", 1001: "und", 1002: "und", 1003: "en", 1004: "und"}


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "some text")], "doc_id long, lang string, text string")
    assert [tuple(r) for r in identify_languages(docs).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0)).count() == 0


def test_base_licence_phrases(spark):
    texts = [None, "", "...", "MIT License", "the mit--license, mit license", "Apache\nLicense and CC BY 4", "gnu general public",
             "GNU General Public License gnu general public license", "cc by", "mité license", "word " * 50_000 + "mit license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS words", "1 AS pos", "2 AS label")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, label) for phrase, label in BASE_PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        got = found[i]
        assert (got.n_words, got.n_base, got.first_word, got.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None)), text
        base = {label for _, label in places}
        assert got.base_labels == ",".join(sorted(base))
        assert base <= set(got.labels.split(",")) and 0 <= got.score <= 1
    assert scan_licenses(docs.limit(0)).count() == 0


def test_longest_url_rule_wins(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    cases = {
        "https://a.Example.NET/en/1?q=/x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://example.com/de/#/en/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://a.net?x=http://example.net/en/": ("a.net", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS rule")
    found = {r.page_id: tuple(r)[1:] for r in filter_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_many_url_rules(spark):
    rules = {f"h{i}.org/": "block" for i in range(0, 5000, 2)}
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.format_string("http://www.h%d.org/", "id").alias("url"))
    assert {r.page_id for r in filter_urls(pages, rules).where("verdict = 'block'").collect()} == set(range(0, 5000, 2))


def test_conversations_round_trip(spark):
    # Made-up turns that imitate control strings and escapes.
    said = ["", None, "plain", "<|end|>\n", "<|turn|>user\n", "\\0", "\\1<", "\\", "<", "a\n<|image|>", "é\u2028", "x" * 100_000]
    roles = ["user", "assistant", "assistant", None, "a\nb<"]
    rng = random.Random(5)
    rows = [(c, t, rng.choice(roles), rng.choice(said)) for c in range(60) for t in range(rng.randrange(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS parts", "2 AS segments")
    found = {r.conv_id: r for r in conversation_digests(turns.repartition(5)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        got = found.pop(conv)
        assert got.n_turns == len(own) and got.turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in own))
        assert (got.loss_chars, got.loss_sha256) == (len(loss), sha(loss))
    assert not found
    assert conversation_digests(turns.limit(0)).count() == 0


def test_attachments_keep_their_order(spark):
    part = "array<struct<kind:string,text:string,uri:string,units:double>>"
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", 1.5), ("document", None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts {part}")
    [row] = format_conversations(turns).select("attachments", formatted_text(F.col("segments")).alias("text")).collect()
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 38), ("document", None, 800)]
    assert re.findall(r"<\|(image|audio|document)\|>", row.text) == ["image", "audio", "document"]


def test_url_rules_against_a_plain_search(spark):
    rng = random.Random(12)
    host = lambda: ".".join(rng.choices(["a", "b", "com", "B"], k=rng.randrange(1, 6)))
    path = lambda: "/" + "/".join(rng.choices(["x", "y", ""], k=rng.randrange(3)))
    rules = {host().lower() + path(): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [f"http://{host()}{path()}{rng.choice(['', '?q=/x', '#a.b/'])}" for _ in range(400)]
    urls += [None, "", "a.com/x", "://", "x://?a", "http://" + "a." * 100_000 + "com/x/y"]

    def judged(url):
        place = re.split("[?#]", url.split("://", 1)[1])[0] if url and "://" in url else ""
        name, slash, rest = place.partition("/")
        name, rest = name.lower(), slash + rest
        fitting = [r for r in rules if name and ("." + name).endswith("." + r[:r.index("/")]) and rest.startswith(r[r.index("/"):])]
        best = max(fitting, key=len, default=None)
        return name, rest, best, rules.get(best, "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS rule")
    found = {r.page_id: tuple(r)[1:] for r in filter_urls(pages, rules).collect()}
    # of rules equally long, any may be named
    for i, url in enumerate(urls):
        name, rest, best, verdict = judged(url)
        assert found[i][:2] == (name, rest) and len(found[i][2] or "") == len(best or "")
        assert found[i][3] == rules.get(found[i][2], "allow")
