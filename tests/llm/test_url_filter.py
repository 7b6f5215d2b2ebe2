"""URL verdicts against a plain reading of the rules, and exact cascades."""

import random

from panelatlas.llm.url_filter import build_cascade, is_listed, judge_urls

ALLOW, BLOCK = ["org/", "com/fr/", "é.NET/ü"], ["example.org/es/", "example.org/en/1", "com/de/"]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c < "\x7f" else c for c in host), slash + path
    best = None, "allow"
    for verdict, rules in (("allow", ALLOW), ("block", BLOCK)):
        for rule in rules:
            h, _, p = rule.replace("NET", "net").partition("/")
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p) and len(h + p) + 1 > len(best[0] or ""):
                best = f"{h}/{p}", verdict
    return host, path, *best


def test_verdicts_match_plain_rules(spark):
    rng = random.Random(4)
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(['', 'www.', 'A.b.', '.'])}{rng.choice(['example', 'other', 'x'])}{rng.choice(['.ORG', '.com', '.net', ''])}"
            f"{rng.choice(['', '/', '/es', '/es/', '/en/1', '/en/21', '/fr/', '/de/?a', '/de/#b/c'])}{rng.choice(['', '5', '?q=/es/', '#x', '://y'])}" for _ in range(400)]
    urls += [None, "", "://", "no scheme/es/", "http://org", "http://org?/", "http://org/", "http://É.é.net/üb", "http://corg/", "http://a.org:80/", "http://" + "a." * 50_000 + "org/" + "é" * 50_000]
    rows = [(i, u, "x", []) for i, u in enumerate(urls)] + [(1, urls[1], "x", []), (None, "http://com/de/", "x", [])]
    df = spark.createDataFrame(rows, "page_id long, url string, host string, keys array<int>").repartition(3)
    got = judge_urls(df, ALLOW, BLOCK)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((i, *plain(u)) for i, u, *_ in rows), key=str)
    assert judge_urls(df.limit(0), ALLOW, BLOCK).count() == 0
    assert {r.verdict for r in judge_urls(df, [], []).collect()} == {"allow"}


def test_long_lists_are_exact(spark):
    universe = spark.range(40_000).selectExpr("concat('k', id % 30000) AS key").repartition(4)
    listed = [f"k{i}" for i in range(0, 3000, 3)] + ["elsewhere"]
    filters = build_cascade(listed, universe)
    assert len(filters) > 2
    found = {r.key for r in universe.where(is_listed(filters, "key")).distinct().collect()}
    assert found == set(listed[:-1])


def test_rule_in_both_lists_blocks(spark):
    df = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert judge_urls(df, ["a.b/"], ["a.b/"]).first().verdict == "block"
