"""Allow or block URLs by pattern rules, at a cost nearly independent of the number of rules.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to this
inverted index on their tokens, and regular expressions are evaluated only for those candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
)

from hazeline.llm.columns import PassthroughColumns
from hazeline.llm.joins import skew_join
from hazeline.llm.text import lower_ascii
from hazeline.storage import checkpoint_rows

RULE_SCHEMA = "verdict string, host string, path string"
# Added to every URL's tokens. It indexes the rules that have no complete literal token.
_MATCH_ALL_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule`` and its ``verdict`` to each page.

    `pages` must have ``page_id`` and ``url`` columns. A rule (`RULE_SCHEMA`) matches its host and
    all subdomains if its path is a prefix of the URL's path. Both host and path accept ``*`` as a
    wildcard, and hosts are ASCII case-insensitive. A null host means ``*`` and a null path is
    empty. Rules without ``*`` take precedence, then longer rules, then ``block`` over ``allow``.
    If no rule matches, ``rule`` is null and the verdict is `default`.

    A null URL, or one without ``://``, has an empty host and path. Duplicate URLs are matched once
    and share a verdict. No rows are dropped, other columns pass through, and empty input produces
    empty output.
    """
    passthrough = PassthroughColumns(pages, ["page_id", "url"])
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    df = passthrough.rows.withColumns({"host": lower_ascii(host), "path": path})
    df = df.withColumn("address", concat("host", "path"))

    addresses = checkpoint_rows(df.groupBy("address").agg(count("*").alias("n_pages")))
    matches = find_candidate_rules(addresses, rules).filter(
        regexp_like("address", col("regex"))
    )
    precedence = struct(~col("rule").contains("*"), length("rule"), "verdict", "rule")
    best_matches = matches.groupBy("address", "n_pages").agg(
        F.max(precedence).alias("winner")
    )
    best_matches = best_matches.select(
        "address", "n_pages", "winner.rule", "winner.verdict"
    )

    salt_source = col("page_id")
    df = skew_join(
        df, best_matches, "address", uses="n_pages", spread=salt_source, how="left"
    )
    df = df.withColumn("verdict", coalesce("verdict", lit(default)))
    return passthrough.restored(df, "host", "path", "rule", "verdict")


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` (host and path) to the rules indexed by any of its tokens."""
    address_tokens = _extract_tokens(col("address"), "[a-z0-9]+")
    tokens = addresses.withColumn("token", explode(address_tokens))
    frequencies = tokens.groupBy("token").agg(count("*").alias("n_addresses"))

    # Skip tokens next to a wildcard or at the end of a rule: they may be part of a longer token.
    literal_tokens = _extract_tokens(
        col("rule"), "(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
    )
    rule_tokens = _compile_rules(rules).withColumn("token", explode(literal_tokens))
    rule_tokens = rule_tokens.join(frequencies, "token", "left").fillna(
        {"n_addresses": 0}
    )
    sort_key = struct("n_addresses", -length("token"), "token")
    index = rule_tokens.groupBy("rule", "verdict", "regex").agg(
        F.min(sort_key).alias("rarest")
    )
    index = index.select(
        "rarest.token", "rarest.n_addresses", "rule", "verdict", "regex"
    )
    index = index.filter(col("n_addresses") > 0)
    return skew_join(tokens, index, "token", uses="n_addresses", spread=col("address"))


def _extract_tokens(text: Column, pattern: str) -> Column:
    tokens = regexp_extract_all(lower_ascii(text), lit(pattern), 0)
    return array_union(tokens, array(lit(_MATCH_ALL_TOKEN)))


def _compile_rules(rules: DataFrame) -> DataFrame:
    def glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(pattern, r"[\\.+?^$|()\[\]{}]", r"\\$0")
        return regexp_replace(escaped, r"\*+", wildcard_regex)

    host = lower_ascii(coalesce("host", lit("*")))
    path = coalesce("path", lit(""))
    regex = format_string(
        r"(?s)\A(?:[^/]*\.)?%s(?![^/])%s",
        glob_to_regex(host, "[^/]*"),
        glob_to_regex(path, ".*"),
    )
    return rules.select(
        concat(host, path).alias("rule"), "verdict", regex.alias("regex")
    )
