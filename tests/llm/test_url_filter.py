"""Rules and the learned URL filter. Hosts and paths are made up."""

import random

from scorebook.llm.url_filter import Rule, judge

RULES = [
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
]


def test_longest_rule_that_fits(spark):
    cases = {
        "http://a.EXAMPLE.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://example.com/fr/http://b.net/es/": ("example.com", "/fr/http://b.net/es/", "com/", "allow"),
        "http://É.net/es/": ("É.net", "/es/", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?b/c": ("a.com", "", None, "allow"),
        "http://x.net/ES/": ("x.net", "/ES/", None, "allow"),
        "a.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(n, url, "x") for n, url in enumerate(cases)], "page_id long, url string, host string")
    untaught = spark.createDataFrame([], "url string, verdict string")
    rows = judge(urls, "page_id", RULES, untaught).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in rows] == [(*case, None) for case in cases.values()]
    assert judge(urls.limit(0), "page_id", RULES).count() == 0


def test_learns_from_the_rules_what_they_do_not_cover(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghik", k=5))
    urls = [f"http://{word()}.{top}/{word()}/{path}" for top in ("com", "net", "org") for path in ("casino", "news") for _ in range(150)]
    rules = [Rule("block" if "casino" in url else "allow", *url[7:].split("/", 1)) for url in urls if ".com/" in url]
    rules = [rule._replace(path="/" + rule.path) for rule in rules]
    found = judge(spark.createDataFrame(enumerate(urls), "page_id long, url string"), "page_id", rules).collect()
    unruled = [row for row in found if row.rule is None]
    assert len(unruled) == 600 and all(0 <= row.score <= 1 for row in found)
    assert sum((row.verdict == "block") == ("casino" in row.path) for row in unruled) > 570
