"""Test indexed URL rule matching against evaluating every rule on every URL."""

import re
from fnmatch import fnmatchcase
from itertools import product

from hazeline.llm.queries import SITE_RULES, SPAM_PATTERNS
from hazeline.llm.url_filter import RULE_SCHEMA, find_candidate_rules, classify_urls
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import make_documents, collect_records

RULES = [
    *SITE_RULES,
    *SPAM_PATTERNS,
    ("allow", "TIE.test", "/"),
    ("block", "tie.test", "/"),
    ("block", "a.test", "/de"),
    ("block", None, "/*.ex"),
    ("allow", "a.test", "/c++/(x)\\E$"),
    ("block", "漢", None),
]
# All URLs are synthetic.
HOSTS = "net planet example.net WWW.Example.NET badexample.net example.net:80 example.com".split()
HOSTS += "x.org m.ads-x.test roads-x.test free-bets.example.net tie.test a.test aXtest".split()
HOSTS += ["É.漢", ""]
PATHS = [
    "",
    "/",
    "/en/",
    "/EN/x",
    "/de/1?a=/en/",
    "/dev",
    "/fr/#/de/",
    "?/en/",
    "/a\n.exe",
]
PATHS += ["/wp-admin/", "/c++/(x)\\E$", "/x.net/", "/" + "long/" * 5000]


def evaluate_url_in_python(url: str | None) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = []
    for verdict, rule_host, rule_path in RULES:
        rule_host = (rule_host or "*").lower()
        rule_path = rule_path or ""
        host_matches = fnmatchcase(host, rule_host) or fnmatchcase(
            host, f"*.{rule_host}"
        )
        if host_matches and fnmatchcase(path, f"{rule_path}*"):
            rule = rule_host + rule_path
            matching_rules.append(("*" not in rule, len(rule), verdict, rule))
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_indexed_classification_matches_brute_force(spark, salted):
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [
        None,
        "",
        "example.net/en/",
        "x?u=http://b.net/",
        *["http://hot.net/"] * 30,
    ]
    pages = make_documents(spark, [*enumerate(urls), (None, urls[1])])
    pages = pages.withColumnsRenamed({"doc_id": "page_id", "text": "url"})
    actual = collect_records(
        classify_urls(pages, make_df(spark, RULE_SCHEMA, RULES + RULES[:2]))
    )
    assert len(actual) == len(urls) + 1
    for row in actual:
        assert (
            row["host"],
            row["path"],
            row["rule"],
            row["verdict"],
        ) == evaluate_url_in_python(row["url"])


def test_candidate_rules_are_looked_up_by_their_rarest_token(spark):
    rules = make_df(
        spark, RULE_SCHEMA, [("block", f"s{n}.example.com", "/en/") for n in range(300)]
    )
    addresses = make_df(
        spark, "address string", [(f"s{n}.example.com/en/",) for n in (7, 8, 900)]
    )
    candidates = collect_sorted_rows(
        find_candidate_rules(addresses, rules), "address", "rule"
    )
    assert candidates == [(f"s{n}.example.com/en/",) * 2 for n in (7, 8)]
