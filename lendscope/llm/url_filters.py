"""URL allowlist and blocklist filtering against a rule table of any size, using only built-in Spark functions.

Each rule is indexed by one token that every matching URL must contain: its literal token that is least frequent in
the input URLs. URLs are joined to this index on their tokens, so only the candidate rules' regular expressions are
evaluated. There are two kinds of rules:

* A ``site`` rule such as ``example.org/es/`` matches that host and its subdomains, with its path as a prefix.
* A ``pattern`` rule such as ``^casino^`` matches anywhere in the URL, case-insensitively. ``*`` matches any text,
  and ``^`` matches a non-alphanumeric character or either end of the URL. A pattern without a complete token, such
  as ``casino*``, cannot be indexed and is evaluated against every URL.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from lendscope import storage
from lendscope.llm.frames import attach, clean_text

# URL patterns for gambling, adult, pharmacy, advertising and spam sites, and for non-content pages.
BLOCKED_PATTERNS = (
    "^bets^",
    "^betting^",
    "^casino^",
    "^poker^",
    "^adult^",
    "^escorts^",
    "^porn^",
    "^xxx^",
    "^cheap^*pills^",
    "^viagra^",
    "^ads^",
    "^adserver^",
    "^spam^",
    "/wp-login.php",
    "/cgi-bin/",
    ".exe^",
)
# Benign uses of blocked words. These patterns take precedence because they are longer.
ALLOWED_PATTERNS = ("^adult^education^", "^spam^filter^")


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text after the first ``://``, up to ``/``, ``?``, ``#`` or the end of the URL.
    """
    return _ascii_lower(regexp_extract(clean_text(url), "://([^/?#]*)", 1))


def extract_path(url: str | Column) -> Column:
    """Extract the path: the text after the host, up to ``?``, ``#`` or the end of the URL."""
    return regexp_extract(clean_text(url), "://[^/?#]*+([^?#]*)", 1)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of ``kind``, ``verdict`` and ``rule`` from a short list. Read large rule sets from files."""
    rows = array(*(array(*map(lit, rule)) for rule in rules)).cast(
        "array<array<string>>"
    )
    exploded = spark.range(1, numPartitions=1).select(explode(rows).alias("fields"))
    return exploded.selectExpr(
        "fields[0] AS kind", "fields[1] AS verdict", "fields[2] AS rule"
    )


def default_patterns() -> list[tuple[str, str, str]]:
    """Return the built-in pattern rules as rows for :func:`create_rule_table`."""
    block_rules = [("pattern", "block", pattern) for pattern in BLOCKED_PATTERNS]
    return block_rules + [("pattern", "allow", pattern) for pattern in ALLOWED_PATTERNS]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching site ``rule`` and ``pattern`` (null if none), and the ``verdict``.

    Within each kind the longest rule wins; ties go to 'block', then to the last rule in code-point order. The verdict
    comes from the site rule, falling back to the pattern and then to 'allow'. A null URL is treated as empty, and a
    URL without ``://`` has an empty host and path. Duplicate URLs are evaluated once. Rules that are empty or have a
    null field are ignored.
    """
    distinct_urls = pages.select(clean_text(url).alias("address")).distinct()
    token_array = array_union(
        split(_ascii_lower(col("address")), "[^a-z0-9]+"), array(lit(""))
    )
    url_tokens = storage.materialize(distinct_urls).withColumn(
        "token", explode(token_array)
    )

    candidates = attach(
        url_tokens, index_rules(rules, url_tokens), "inner", token=col("token")
    )
    is_site = col("kind") == "site"
    match_target = when(
        is_site, concat(extract_host("address"), extract_path("address"))
    ).otherwise(_ascii_lower(col("address")))
    priority = struct(length("rule"), "verdict", "rule")
    matches = candidates.filter(rlike(match_target, col("regex"))).groupBy("address")
    matches = matches.agg(
        F.max(when(is_site, priority)).alias("site"),
        F.max(when(~is_site, priority)).alias("other"),
    )
    url_verdicts = matches.selectExpr(
        "address",
        "site.rule AS rule",
        "other.rule AS pattern",
        "coalesce(site.verdict, other.verdict) AS verdict",
    )
    joined = attach(pages, storage.materialize(url_verdicts), address=clean_text(url))
    verdict = coalesce("verdict", lit("allow"))
    return joined.withColumns(
        {"host": extract_host(url), "path": extract_path(url), "verdict": verdict}
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Materialize the rules with their ``regex``, each keyed by its least frequent ``token`` in ``url_tokens``."""
    valid_rules = rules.filter(
        "kind IN ('site', 'pattern') AND verdict IN ('allow', 'block') AND rule != ''"
    )
    compiled = when(col("kind") == "site", _compile_site_rule(col("rule"))).otherwise(
        _compile_pattern_rule(col("rule"))
    )
    rule_tokens = valid_rules.select(
        "kind", "verdict", "rule", compiled.alias("compiled")
    ).select(
        "kind",
        "verdict",
        "rule",
        "compiled.regex",
        explode_outer("compiled.tokens").alias("token"),
    )
    with_counts = attach(
        rule_tokens,
        storage.materialize(url_tokens.groupBy("token").count()),
        token=col("token"),
    )
    rarest_token = min_by(
        "token", struct(zeroifnull("count"), -length("token"), "token")
    )
    index = with_counts.groupBy("kind", "verdict", "rule", "regex").agg(
        coalesce(rarest_token, lit("")).alias("token")
    )
    return storage.materialize(index)


def _compile_site_rule(rule: Column) -> Column:
    host = _ascii_lower(substring_index(rule, "/", 1))
    path = regexp_extract(rule, "(?s)/.*", 0)
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    # The path's last word may be a prefix of a longer one, so only words followed by a delimiter count as tokens.
    tokens = regexp_extract_all(
        _ascii_lower(concat_ws("/", host, path)), lit("[a-z0-9]++(?=[^a-z0-9])"), 0
    )
    return struct(regex.alias("regex"), tokens.alias("tokens"))


def _compile_pattern_rule(rule: Column) -> Column:
    escaped = regexp_replace(_ascii_lower(rule), r"[\p{Punct}&&[^*^]]", r"\\$0")
    regex = replace(
        regexp_replace(escaped, r"\*+", ".*?"), lit("^"), lit(r"(?:[^a-z0-9]|\A|\z)")
    )
    tokens = regexp_extract_all(
        _ascii_lower(rule), lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^a-z0-9*])"), 0
    )
    return struct(concat(lit("(?s)"), regex).alias("regex"), tokens.alias("tokens"))


def _escape_regex(literal: Column) -> Column:
    return regexp_replace(literal, r"\p{Punct}", r"\\$0")


def _ascii_lower(value: Column) -> Column:
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)
