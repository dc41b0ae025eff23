"""Point-in-time filtering of captured URLs against blocklists and allowlists, as of fetch time.

Each list is a change log of timestamped entries with these columns:

- `list_name`, such as `gambling`;
- `pattern`: a domain, which also matches its subdomains, optionally with a path, which also
  matches its subpaths;
- `action`: `block`, `allow` or `remove`;
- `effective_at`, and `expires_at`, which is null for an entry that never expires.

Only built-in expressions are used. The as-of join sorts captures and intervals into one evenly
partitioned timeline, so neither a hot host nor a frequently updated pattern causes task skew, and
no capture is joined to a pattern's full history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.llm.rows import let, pack_row, unpack_row
from tickmark.plans.frames import union_all
from tickmark.plans.ordering import add_window_measures, last_non_null, next_row
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize_with_cleanup, materialize

# In ascending order of precedence, used to break ties between entries with the same timestamp.
_ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"(?s)^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^/:?#\s]*+)[^/?#]*+([^?#\s]*+)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
_MAX_DOMAIN_LENGTH = 253
_RULE_KEY = ("list_name", "domain", "path")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped entries into half-open validity intervals [`valid_from`, `valid_to`).

    An entry is valid until it expires or a newer entry for the same list and pattern supersedes
    it; a null `valid_to` is open-ended. Returns `list_name`, `domain`, `path`, `action` and the two
    bounds. Entries without a domain, a timestamp or a known action are dropped, and the rest are
    deduplicated. Timestamp ties are broken by action (`block`, then `allow`, then `remove`) and
    then by latest expiry.
    """
    action = F.lower(F.trim("action"))
    valid_entries = entries.select(
        "list_name",
        F.regexp_replace(extract_host(F.col("pattern")), r"^\*?\.", "").alias("domain"),
        F.regexp_replace(extract_path(F.col("pattern")), "(?<!/)/++$", "").alias(
            "path"
        ),
        action.alias("action"),
        F.col("effective_at").alias("valid_from"),
        F.array_position(F.lit(list(_ACTIONS)), action).alias("precedence"),
        "expires_at",
    ).filter("domain != '' AND valid_from IS NOT NULL AND precedence > 0")
    change_log = materialize(valid_entries.distinct()).withColumn(
        "rule", F.struct(*_RULE_KEY)
    )
    order_by = ["rule", "valid_from", "precedence", F.asc_nulls_last("expires_at")]
    replaced_at = F.when(
        F.col("following.rule") == F.col("rule"), F.col("following.valid_from")
    )
    return (
        add_window_measures(
            change_log, [], order_by, following=next_row("rule", "valid_from")
        )
        .withColumn("valid_to", F.least(replaced_at, "expires_at"))
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")
        .select(*_RULE_KEY, "action", "valid_from", "valid_to")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `host`, `blocked` and the best-matching entry to each capture (`url`, `fetched_at`).

    Entries active at fetch time are ranked by longest domain, then longest path, then `block` over
    `allow`, then greatest list name. The best match is returned as `list_name`, `pattern`,
    `action`, `valid_from` and `valid_to`, all null if nothing matches. A capture with a null
    timestamp, or a URL without a host, matches nothing and is not blocked. URLs are never
    truncated, and duplicate rows each get the same result. Empty `captures` returns no rows, and
    empty `entries` blocks nothing. Input columns named like the added ones are overwritten.
    """
    url_hash = F.unhex(F.sha2(F.col("url").cast("string"), 256))
    rows = pack_row(captures, capture=F.struct(url_hash.alias("url"), "fetched_at"))
    url = F.col("row.url").cast("string")
    parsed_urls = rows.filter(F.isnotnull("capture.fetched_at")).select(
        "capture", extract_host(url).alias("host"), extract_path(url).alias("visited")
    )
    matches = materialize_with_cleanup(
        captures.sparkSession, lambda: _select_best_entries(parsed_urls, entries)
    )
    return unpack_row(
        skew_aware_join(
            rows, matches, ["capture"], spread_by=F.col("row").cast("string")
        ),
        host=F.nullif(extract_host(url), F.lit("")),
        blocked=F.equal_null(F.col("entry.action"), F.lit("block")),
        list_name=F.col("entry.list_name"),
        pattern=F.concat("entry.domain", "entry.path"),
        action=F.col("entry.action"),
        valid_from=F.col("entry.valid_from"),
        valid_to=F.col("entry.valid_to"),
    )


def extract_host(url: Column) -> Column:
    """Return the lowercased host without userinfo, port or trailing dot. The scheme is optional."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\.$", "")


def extract_path(url: Column) -> Column:
    """Return the raw URL path, without the query string or fragment."""
    return F.regexp_extract(url, _URL_PATTERN, 2)


def _select_best_entries(parsed_urls: DataFrame, entries: DataFrame) -> DataFrame:
    intervals = materialize(build_validity_intervals(entries))
    priority = F.struct(
        F.length("entry.domain"), F.length("entry.path"), "entry.action", "entry"
    )
    active_matches = _join_active_intervals(
        _match_candidate_rules(parsed_urls, intervals), intervals
    )
    return active_matches.groupBy("capture").agg(
        F.max_by("entry", priority).alias("entry")
    )


def _match_candidate_rules(parsed_urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to every matching `rule` (list and pattern), ignoring validity times."""
    rules = materialize(intervals.select(*_RULE_KEY).distinct())
    depths = materialize(
        rules.groupBy("domain").agg(
            F.collect_set(F.size(F.split("path", "/"))).alias("depths")
        )
    )
    domains = parsed_urls.withColumn(
        "domain", F.explode(_domain_suffixes(F.col("host")))
    )
    # Generate path prefixes only at the depths used by the domain's patterns.
    prefixes = "array_distinct(transform(depths, depth -> substring_index(visited, '/', depth)))"
    paths = skew_aware_join(
        domains, depths, ["domain"], "inner", spread_by="capture"
    ).select("capture", "domain", F.explode(F.expr(prefixes)).alias("path"))
    candidates = skew_aware_join(
        paths, rules, ["domain", "path"], "inner", spread_by="capture"
    )
    return materialize(
        candidates.select(F.struct(*_RULE_KEY).alias("rule"), "capture").distinct()
    )


def _domain_suffixes(host: Column) -> Column:
    """Return an array of the host and its parent domains. An IP address has no parent domains."""

    def build_suffixes(labels: Column) -> Column:
        return F.transform(
            labels,
            lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."),
        )

    # Truncate from the left, since a longer suffix cannot be a valid domain.
    labels = F.split(F.right(host, F.lit(_MAX_DOMAIN_LENGTH + 1)), r"\.")
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        let(labels, build_suffixes)
    )


def _join_active_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to its rule's interval at fetch time, dropping unmatched rows."""
    interval_starts = intervals.select(
        F.struct(*_RULE_KEY).alias("rule"),
        F.col("valid_from").alias("at"),
        F.struct("*").alias("opened"),
    )
    timeline = union_all(
        [interval_starts, candidates.withColumn("at", F.col("capture.fetched_at"))]
    )
    # Interval starts have a null `capture`, so they sort before captures with the same timestamp.
    forward_filled = add_window_measures(
        timeline, [], ["rule", "at", "capture"], entry=last_non_null("opened")
    )
    return forward_filled.filter(
        """capture IS NOT NULL AND rule = struct(entry.list_name, entry.domain, entry.path)
        AND (entry.valid_to IS NULL OR at < entry.valid_to)"""
    )
