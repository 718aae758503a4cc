"""Allow or block pages by URL, using only built-in DataFrame functions.

Each rule is translated to a regular expression and indexed by one token: an alphanumeric run that every matching URL
must contain as a complete token. The token found in the fewest URLs is chosen. Joining on a URL's tokens then yields a
small set of candidate rules, and only their expressions are evaluated, so the cost per URL is nearly independent of
the number of rules.

Rules are rows of ``kind``, ``rule`` and ``verdict`` (``allow`` or ``block``):

- A ``site`` rule, such as ``example.org/es/``, matches its host and all subdomains if the URL's path starts with the
  rule's path.
- A ``pattern`` rule is matched against the host, path and query, ignoring ASCII case. ``*`` matches any text, and ``^``
  matches a non-alphanumeric character or either end of the string. ``|`` anchors the pattern to the start or the end,
  and a leading ``||`` anchors it to the start of the host or of one of its labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.llm.frames import ascii_lower, left_join_lookup
from saldera.operators.joins import broadcast_if_small
from saldera.storage.scratch import materialize

RULE_SCHEMA = "kind string, rule string, verdict string"

# Captures the host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SUBDOMAINS = r"\A(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"
# Fallback token added to every URL, used to index rules that have no complete token.
_MATCH_ALL_TOKEN = ""


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, its best ``site_rule`` and ``pattern_rule``, and the ``verdict``.

    The longest matching rule of each kind is selected, with ties going to block rules. Site rules take precedence over
    pattern rules, and the verdict is ``default`` if no rule matches. The host runs from the first ``://`` to the next
    ``/``, ``?`` or ``#``, so it includes any port. A URL that is null or has no ``://`` gets an empty host and path and
    matches no rule. Rules that are empty, contain a null or have an unknown kind or verdict are ignored.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    address = ascii_lower(F.concat(host, path, query))
    urls = (
        pages.filter(url.contains("://"))
        .select(url, F.concat(host, path), address)
        .toDF("url", "site", "address")
    )
    url_tokens = urls.withColumn(
        "token", _explode_tokens(F.col("address"), "[a-z0-9]+")
    )

    candidates = url_tokens.join(
        broadcast_if_small(build_rule_index(rules, url_tokens)), "token"
    )
    match_target = F.when(_is_site_rule(), F.col("site")).otherwise(F.col("address"))
    matches = candidates.filter(F.regexp_like(match_target, "expression"))
    priority = F.struct(F.length("rule"), "verdict", "rule")
    best_matches = matches.groupBy("url").agg(
        F.max(F.when(_is_site_rule(), priority)).alias("site"),
        F.max(F.when(~_is_site_rule(), priority)).alias("pattern"),
    )
    verdicts = best_matches.select(
        "url",
        "site.rule",
        "pattern.rule",
        F.coalesce("site.verdict", "pattern.verdict"),
    )
    verdicts = materialize(verdicts.toDF("url", "site_rule", "pattern_rule", "verdict"))
    pages_with_verdict = left_join_lookup(
        pages, broadcast_if_small(verdicts), {"url": url}
    )
    return pages_with_verdict.withColumns(
        {"host": host, "path": path, "verdict": F.coalesce("verdict", F.lit(default))}
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its regex ``expression`` and its rarest ``token`` in ``url_tokens`` (longest on ties)."""
    rule = F.col("rule")
    rule_columns = ["kind", "rule", "verdict"]
    is_valid = (
        F.col("kind").isin("site", "pattern")
        & F.col("verdict").isin("allow", "block")
        & (rule != "")
    )
    # A token at an unanchored end or next to a wildcard may match only part of a URL token, so it cannot be indexed.
    # A site rule's host is anchored at both ends.
    delimited_rule = F.when(
        _is_site_rule(), F.concat(F.lit("/"), _rule_host(), F.lit("/"), _rule_path())
    ).otherwise(rule)
    complete_tokens = _explode_tokens(
        ascii_lower(delimited_rule), r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
    )
    rule_tokens = materialize(
        rules.select(*rule_columns)
        .filter(is_valid)
        .withColumn("token", complete_tokens)
    )
    token_counts = (
        url_tokens.join(
            broadcast_if_small(rule_tokens).select("token"), "token", "left_semi"
        )
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rarest_tokens = (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy(*rule_columns)
        .agg(F.min(sort_key)["token"].alias("token"))
    )
    expression = F.when(_is_site_rule(), _site_rule_regex()).otherwise(
        _pattern_rule_regex()
    )
    return materialize(rarest_tokens.withColumn("expression", expression))


def _is_site_rule() -> Column:
    return F.col("kind") == "site"


def _explode_tokens(text: Column, pattern: str) -> Column:
    return F.explode(
        F.array_union(
            F.regexp_extract_all(text, F.lit(pattern), 0), F.lit([_MATCH_ALL_TOKEN])
        )
    )


def _rule_host() -> Column:
    return ascii_lower(F.substring_index("rule", "/", 1))


def _rule_path() -> Column:
    return F.regexp_extract("rule", "(?s)/.*", 0)


def _site_rule_regex() -> Column:
    host, path = (
        F.regexp_replace(part, r"\p{Punct}", r"\\$0")
        for part in (_rule_host(), _rule_path())
    )
    return F.concat(F.lit(_SUBDOMAINS), host, F.lit("(?![^/])"), path)


def _pattern_rule_regex() -> Column:
    rule = ascii_lower(F.col("rule"))
    escaped = F.regexp_replace(
        F.regexp_replace(rule, r"\A\|\|?|\|\z", ""), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    body = F.replace(
        F.replace(escaped, F.lit("^"), F.lit(_SEPARATOR)), F.lit("*"), F.lit(".*")
    )
    start_anchor = F.when(rule.startswith("||"), _SUBDOMAINS).when(
        rule.startswith("|"), r"\A"
    )
    return F.concat_ws(
        "", F.lit("(?s)"), start_anchor, body, F.when(rule.endswith("|"), r"\z")
    )
