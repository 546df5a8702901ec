"""Quality rules, url verdicts and secret findings against plain Python on made-up rows."""

from __future__ import annotations

import base64
import json
import re

from usagelens.llm import jobs, quality_rules, secret_scan, url_filter

from .texts import SCHEMA, WORD, made_up, odd_table


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_plain_python(spark):
    rows = made_up(11, 40)[:-1]
    rows += [(2000 + i, t, None, None, None) for i, t in enumerate(["a b c a b c a b", "x\n\nx\n x\nx\r\n", "# | <b> $5\v%", "  a b c", "a a a a a"])]
    table = odd_table(spark, rows)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = quality_rules.judge(table).collect()
    want = {r[0]: counts(r[1]) for r in rows}
    assert len(got) == len(rows) + 3
    assert {r.doc_id: tuple(r[n] for n in names) for r in got} == want


def test_rules_decide_and_keep_columns(spark):
    good = " ".join(f"the word{i} of text{i}" for i in range(30))
    texts = [good, None, "", "too short", "the same of it " * 40, good.replace("the", "#"), good.replace("the", "q").replace("of", "q")]
    docs = odd_table(spark, [(i, t, None, None, None) for i, t in enumerate(texts)] + [(9, good, "en", "s", 1)])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 9}
    assert quality_rules.keep_good(spark.createDataFrame([], SCHEMA)).count() == 0


def test_url_rules_and_words(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    cases = {
        "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://x.org/fr/porn": ("x.org", "/fr/porn", "org/fr/", "allow"),
        "http://x.org/XXX#a": ("x.org", "/XXX", None, "block"),
        "http://x.org/xxxl": ("x.org", "/xxxl", None, "allow"),
        "http://x.org/casino?casino": ("x.org", "/casino", None, "allow"),
        "http://casino.org/casino": ("casino.org", "/casino", None, "block"),
        "http://casino.org/poker://y/net/": ("casino.org", "/poker://y/net/", None, "block"),
        "no scheme/porn": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert got == cases


def test_words_of_host_and_query():
    words = url_filter.automaton(url_filter.STRICT_TERMS, url_filter.HOST_TERMS, url_filter.SOFT_TERMS)
    cases = {
        ("www.lucky-casinos.org", "/en/1"): (1, 0),
        ("discount-pills.org", ""): (1, 0),
        ("ads.x.org", "/"): (1, 0),
        ("adsorption.x.org", "/spam/ads?utm_medium=banners&utm_source=ads"): (0, 0),
        ("x.org", "/find?q=PORN"): (1, 0),
        ("x.org", "?q=online%20%50oker+bets"): (0, 2),
        ("x.org", "/casino-history/casinos"): (0, 1),
        ("www.govern.ad", "/"): (0, 0),
        ("casino.org", "/casino"): (1, 0),
    }
    assert {url: url_filter.hits(words, *url) for url in cases} == cases


def test_query_string_is_searched(spark):
    urls = {"http://x.org?q=porn": "block", "http://x.org/a?b=1?q=porn#c": "block", "http://x.org/a#?q=porn": "allow", "http://x.org/a?q=corn": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.verdict for r in url_filter.judge(pages, {}).collect()} == urls


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets(spark):
    # All credentials here are made up for the test.
    key = der(0x30, der(2, b"\0"), *[der(2, bytes([7 + i] * 20)) for i in range(8)])
    not_key = der(0x30, der(2, b"\0"), der(2, b"\5"), der(12, b"text" * 9))
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    wrong = base64.urlsafe_b64encode(json.dumps({"name": "x"}).encode()).decode().rstrip("=")
    texts = {
        'é API_KEY = "abcdef" and token: abc': [("assign", 2, 19)],
        "secret=token: abcdef": [],
        "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15: [("access", 0, 20)],
        "x" + "0a" * 12 + " " + "0a" * 11: [("hex", 1, 25)],
        key.hex(): [("hex", 0, 2 * len(key)), ("key", 0, 2 * len(key))],
        base64.b64encode(key).decode(): [("key", 0, len(base64.b64encode(key)))],
        base64.b64encode(not_key).decode(): [],
        f"{head}.e30.abc": [("token", 0, len(head) + 8)],
        f"{wrong}.e30.abc": [],
        "": [],
        None: [],
    }
    docs = odd_table(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    got = {r.doc_id: [tuple(f) for f in r.findings] for r in secret_scan.scan(docs).collect()}
    assert got == dict(enumerate(texts.values()))
    assert secret_scan.masked("a password=abcdefg b") == "a [secret] b"
    assert secret_scan.masked(None) is None


def test_keys_in_key_files():
    # All keys here are made up for the test.
    curve = der(0x30, der(6, b"\x2b\x65\x70"))
    part = lambda data: len(data).to_bytes(4, "big") + data
    keys = [der(0x30, der(2, b"\0"), curve, der(4, bytes(range(n)))) for n in (34, 35, 36, 120, 121, 122)]
    keys += [b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + part(b"")[:3] + b"\1" + part(b"p" * 51) + part(b"s" * n) for n in (90, 91, 92)]
    assert {len(k) % 3 for k in keys[:3]} == {len(k) % 3 for k in keys[6:]} == {0, 1, 2}
    for key in keys:
        padded = base64.b64encode(key).decode()
        for value in {padded, padded.rstrip("=")}:
            for end in ("\n", "\r\n"):
                body = end.join(value[i : i + 64] for i in range(0, len(value), 64))
                for before, after in (("-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"), ("", "word"), ("Q" * 64, "M" * 64), ("M" * 64, "")):
                    text = before + end + body + end + after
                    start = len(before + end)
                    assert [f for f in secret_scan.findings(text) if f[0] == "key"] == [("key", start, start + len(body))]
    assert secret_scan.masked(f"a\n{base64.b64encode(keys[2]).decode()}-----END") == "a\n[secret]-----END"


def test_jobs_read_tables(spark, data_dir):
    for job, table in ((jobs.url_verdicts, "pages"), (jobs.quality_verdicts, "documents"), (jobs.secrets_found, "documents")):
        assert job(spark, f"{data_dir}/odd").count() == spark.read.parquet(f"{data_dir}/odd/{table}.parquet").count()


def test_texts_in_languages_without_a_stop_word_list_are_judged_by_the_other_rules(spark):
    """Ordinary sentences, varied so that they don't repeat; the same texts labelled English have no stop words."""
    words = {
        "pl": "wczoraj rano kupiłem świeży chleb oraz kilka dojrzałych jabłek przy starym rynku gdzie zawsze spotykam sąsiadów",
        "ru": "вчера утром мы купили свежий хлеб потом долго гуляли вдоль реки рядом со старым мостом",
        "fi": "eilen aamulla ostimme tuoretta leipää sitten kävelimme pitkään joen rannalla vanhan sillan luona",
        "tr": "dün sabah taze ekmek aldık sonra eski köprünün yanında nehir boyunca uzun süre yürüdük",
    }
    texts = {k: " ".join(f"{w}{n or ''}" for n in range(8) for w in v.split()) for k, v in words.items()}
    rows = [(i, t, lang) for i, (k, t) in enumerate(texts.items()) for lang in (k, f"{k.upper()}-XX", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.lang for r in quality_rules.keep_good(docs).collect()} == {x for k in words for x in (k, f"{k.upper()}-XX")}
    assert {r.kept for r in quality_rules.judge(docs.drop("lang")).collect()} == {False}
