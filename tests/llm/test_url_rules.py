import itertools
import re

from pyspark.sql import types as T

from roomcast.llm.url_rules import judged_urls

PAGES = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                      T.StructField("rule", T.StringType()), T.StructField("host", T.IntegerType())])
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("allow", "example.net", "/en/"), ("block", "b.org", "/x/y/"),
         ("allow", "a.b.org", "/x"), ("allow", "B.org", "/x/y/"), ("block", None, "/"), ("block", "org", None), ("block", "org", "x")]


def plain_verdict(url):
    scheme, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0].lower() if found else ""
    path = re.split("[?#]", rest[len(host):])[0] if found else ""
    fitting = []
    for verdict, rule_host, rule_path in RULES:
        if rule_host and rule_path and rule_path[0] == "/":
            rule_host, rule_path = rule_host.lower(), rule_path.rstrip("/") + "/"
            if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path):
                fitting.append((len(rule_host + rule_path), verdict == "block", rule_host + rule_path, verdict))
    rule, verdict = max(fitting)[2:] if fitting else (None, "allow")
    return host, path, rule, verdict


def test_verdicts_equal_trying_every_rule(spark):
    hosts = ["net", "a.net", "Example.NET", "www.example.net", "badexample.net", "org", "b.org", "a.b.org", "c.a.b.org", "", ".net"]
    paths = ["", "/", "/en", "/en/", "/EN/a", "/x/y", "/x/y/z", "/x//y/", "?a=/en/", "/en/#top", "/x/y/?q=http://a.net/", "//"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "net/en/", "mailto:a@net", "http://a\n.net/x", "http://a.net/" + "very/long/" * 5000, urls[0]]
    pages = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], PAGES).repartition(3)
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = {r.page_id: tuple(r)[1:] for r in judged_urls(pages, rules).collect()}
    assert found == {i: plain_verdict(u) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(1, "http://a.net/", None, None), (1, "http://a.net/", None, None)], PAGES)
    assert judged_urls(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in judged_urls(pages, rules.limit(0)).collect()] == [(1, "a.net", "/", None, "allow")] * 2
