"""URL allowlist and blocklist filtering for pages and their aliases.

URLs linked by redirects or canonical tags serve the same content. They are grouped into connected
components, so a blocked page cannot bypass the filter under another URL.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from txnlake.operators.network.components import connected_components
from txnlake.operators.skew import lookup
from txnlake.sources.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# Canonical and meta refresh tags, and the markup (comments, scripts) in which they have no effect.
_CANONICAL_TAG = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?\s*canonical\b)[^<>]*>"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TAG = r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"

# Subdomains and query parameters that by convention do not affect page content.
_MIRROR_SUBDOMAIN = r"^(?:www|m)\.(?=.*\.)"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def build_rule_table(
    spark: SparkSession, allowlist: Iterable[str], blocklist: Iterable[str]
) -> DataFrame:
    """Build a rules DataFrame from strings such as ``example.com/en/``."""
    rules = [(rule, ALLOW) for rule in allowlist] + [
        (rule, BLOCK) for rule in blocklist
    ]
    rule_array = array(*(struct(lit(rule), lit(verdict)) for rule, verdict in rules))
    return spark.range(0, 1, 1, 1).select(
        inline(rule_array.cast("array<struct<rule: string, verdict: string>>"))
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and redirects from ``html`` as ``source_url`` and ``target_url``."""
    markup = regexp_replace("html", _INERT_MARKUP, "")
    targets = (
        regexp_extract(regexp_extract("markup", tag, 0), target, 1)
        for tag, target in (
            (_CANONICAL_TAG, _CANONICAL_TARGET),
            (_REFRESH_TAG, _REFRESH_TARGET),
        )
    )
    target = replace("target", lit("&amp;"), lit("&"))
    return (
        pages.where(col("html").rlike("(?i)canonical|refresh"))
        .select("url", markup.alias("markup"))
        .select("url", explode(array(*targets)).alias("target"))
        .where(col("target") != "")
        .select("url", _resolve_url(target, col("url")))
        .toDF("source_url", "target_url")
    )


def build_normalised_links(pages: DataFrame) -> DataFrame:
    """Link each URL to its form without ``www.``/``m.``, trailing slash or tracking parameters."""
    query = regexp_replace(_extract_url_part("url", 3), _TRACKING_PARAMETER, "")
    normalised_url = concat(
        lit("https://"),
        regexp_replace(extract_host("url"), _MIRROR_SUBDOMAIN, ""),
        regexp_replace(extract_path("url"), r"(?<=.)/\z", ""),
        regexp_replace(query, r"[?&]\z", ""),
    )
    return pages.select(
        col("url").alias("source_url"), normalised_url.alias("target_url")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Apply ``rules`` (``rule``, ``verdict``) to ``pages`` (``page_id``, ``url``) and aliases.

    A rule such as ``example.com/en/`` matches its host and all subdomains by path prefix. The
    longest matching rule applies, and allow wins ties. A page with no matching rule inherits its
    verdict from its aliases: the URLs connected to it by ``links`` (``source_url``,
    ``target_url``), in either direction and whether or not they were crawled. It is blocked if a
    rule blocks an alias and no rule allows any. URL comparison ignores scheme and fragment.

    Returns ``page_id``, ``host``, ``path``, the directly matched ``rule``, the ``verdict``, the
    inherited ``alias_rule``, if any, and ``alias_group``, the group's first address. A URL that
    is null or lacks ``://`` has an empty host and path and is allowed. Links and rules with a null
    or invalid field are ignored. There is one output row per page row, including duplicates.
    """
    with Scratch(pages.sparkSession) as scratch:
        endpoints = links.select(
            _strip_scheme_and_fragment("source_url").alias("a"),
            _strip_scheme_and_fragment("target_url").alias("b"),
        )
        edges = scratch.store_counted(endpoints.where(col("a") != col("b")))
        aliases = connected_components(edges, scratch).rows.toDF(
            "address", "alias_group"
        )

        parsed_pages = scratch.store(
            pages.select(
                "page_id",
                extract_host("url").alias("host"),
                extract_path("url").alias("path"),
                _strip_scheme_and_fragment("url").alias("address"),
            )
        )
        addresses = (
            parsed_pages.select("address")
            .unionByName(aliases, allowMissingColumns=True)
            .groupBy("address")
            .agg(coalesce(F.min("alias_group"), "address").alias("alias_group"))
        )
        address_rules = scratch.store(_join_best_rule(addresses, rules, scratch))
        # "allow" sorts before "block", so min() picks an allow rule if the group has one.
        group_rules = (
            address_rules.where(col("rule").isNotNull())
            .groupBy("alias_group")
            .agg(F.min(struct("verdict", "rule")).alias("alias"))
        )
        verdicts = lookup(
            address_rules, group_rules, ["alias_group"], spread_by=["address"]
        )
        return materialize(
            lookup(parsed_pages, verdicts, ["address"], spread_by=["page_id"]).select(
                "page_id",
                "host",
                "path",
                "rule",
                coalesce("verdict", "alias.verdict", lit(ALLOW)).alias("verdict"),
                when(col("rule").isNull(), col("alias.rule")).alias("alias_rule"),
                "alias_group",
            )
        )


def _join_best_rule(
    addresses: DataFrame, rules: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each address's ``rule`` and ``verdict`` using an equi-join on its domain suffixes.

    A suffix with more labels than any rule cannot match, so even long hosts explode into few rows.
    """
    rule_url = concat(lit("://"), "rule")
    valid_rules, rule_stats = scratch.store_measured(
        rules.where(
            col("verdict").isin(ALLOW, BLOCK) & (extract_host(rule_url) != "")
        ).select(
            extract_host(rule_url).alias("domain"),
            extract_path(rule_url).alias("prefix"),
            "rule",
            "verdict",
        ),
        count("*").alias("rules"),
        coalesce(F.max(_label_count("domain")), lit(1)).alias("labels"),
    )
    url = concat(lit("://"), "address")
    depths = sequence(lit(1), least(_label_count("host"), lit(rule_stats["labels"])))
    domains = (
        addresses.withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn("depth", explode(depths))
        .withColumn("domain", expr("substring_index(host, '.', -depth)"))
    )
    candidates = lookup(
        domains,
        valid_rules,
        ["domain"],
        table_rows=rule_stats["rules"],
        spread_by=["address"],
    )
    priority = struct(length("rule"), col("verdict") == ALLOW, "rule", "verdict")
    return (
        candidates.groupBy("address", "alias_group")
        .agg(F.max(when(col("path").startswith(col("prefix")), priority)).alias("best"))
        .select("address", "alias_group", "best.rule", "best.verdict")
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group), lit(""))


def _label_count(host: str) -> Column:
    return size(split(host, r"\."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _strip_scheme_and_fragment(url: Column | str) -> Column:
    """Return the URL without its scheme and fragment, or null if it has no host."""
    return when(
        extract_host(url) != "",
        concat(extract_host(url), extract_path(url), _extract_url_part(url, 3)),
    )


def _resolve_url(reference: Column, base_url: Column) -> Column:
    """Resolve ``reference`` against ``base_url`` to an absolute URL."""
    origin = concat(lit("https://"), extract_host(base_url))
    base_dir = regexp_replace(extract_path(base_url), r"/[^/]*\z", "")
    segments = split(regexp_extract(reference, r"^[^?#]*", 0), "/")
    resolved_path = aggregate(
        segments,
        base_dir,
        lambda path, segment: when(segment == ".", path)
        .when(segment == "..", regexp_replace(path, r"/[^/]*\z", ""))
        .otherwise(concat(path, lit("/"), segment)),
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(
            reference.startswith("?"), concat(origin, extract_path(base_url), reference)
        )
        .when(reference.startswith("#"), base_url)
        .otherwise(
            concat(origin, resolved_path, regexp_extract(reference, r"[?#].*", 0))
        )
    )
