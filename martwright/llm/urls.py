"""URL filtering: allow or block pages by host and path rules, falling back to a block list of any size."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    substring_index,
    translate,
    url_decode,
    when,
)

from martwright.llm.bloom import BITS_PER_KEY, MAX_FILTER_BYTES, BloomFilter
from martwright.llm.texts import unique_column_name, text_of
from martwright.runtime import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking query parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"

# A percent sign that does not start the encoding of an unreserved character (a letter, a digit or one of "-._~").
_REQUIRED_ESCAPE_PATTERN = r"(?i)%(?!3[0-9]|[46][1-9a-f]|[57][0-9a]|2[de]|5f|7e)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The concatenated host and path. If several rules match, the one with the longest name takes precedence."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


# Crawl policy: allow commercial hosts, except for some language-specific sections.
SITE_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def classify_pages(
    pages: DataFrame, block_list: DataFrame, rules: Sequence[UrlRule] = SITE_RULES
) -> DataFrame:
    """Return ``page_id`` with the ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` from ``filter_urls``."""
    classified = filter_urls(pages.select("page_id", "url"), block_list, rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: int = BITS_PER_KEY,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to pages with a ``url``.

    The longest matching rule determines the verdict, with ties going to the first. If no rule matches, a page is
    blocked when it is ``listed``, meaning that its canonical URL equals that of a ``url`` in ``block_list``.

    The block list is summarised in a blocked Bloom filter of at most ``max_filter_bytes``. Pages that miss the filter
    skip the shuffle. Only candidate matches are hash joined with the block list to eliminate false positives.

    A URL that is null or lacks ``://`` has an empty host and path and no canonical form. Such pages are allowed, and
    such block list entries are ignored. Duplicate block list entries have no effect.
    """
    join_key = unique_column_name(pages, "listed_url")
    blocked_urls = materialize(
        block_list.select(canonical_url(text_of("url")).alias(join_key))
        .dropna()
        .distinct()
    )
    url = text_of("url")
    parsed = pages.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "canonical_url": canonical_url(url),
        }
    )
    candidates, unlisted = BloomFilter.of(
        blocked_urls, bits_per_key, max_filter_bytes
    ).split(parsed, col("canonical_url"))
    joined = candidates.join(
        blocked_urls.hint("shuffle_hash"), col("canonical_url") == col(join_key), "left"
    )
    flagged = (
        joined.withColumn("listed", isnotnull(join_key))
        .drop(join_key)
        .union(unlisted.withColumn("listed", lit(False)))
    )

    rule_name = lit(None).cast("string")
    verdict = when(col("listed"), "block").otherwise("allow")
    for rule in reversed(sorted(rules, key=lambda r: -len(r.name))):
        is_match = rule.fits(col("host"), col("path"))
        rule_name = when(is_match, rule.name).otherwise(rule_name)
        verdict = when(is_match, rule.verdict).otherwise(verdict)
    return flagged.withColumns({"rule": rule_name, "verdict": verdict})


def url_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return translate(
        regexp_extract(url, _URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, which runs from the end of the host up to the next ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL so that equivalent URLs compare equal, or return null if it has no host.

    Removes the scheme, user info, default port, leading ``www.`` and fragment, decodes unnecessary percent-encoding,
    and resolves empty and dot path segments. Tracking parameters are dropped and the remaining parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = aggregate(
        split(_decode_unreserved(url_path(url)), "/"), lit(""), _resolve_path_segment
    )
    params = split(_decode_unreserved(regexp_extract(url, _URL_PARTS_PATTERN, 3)), "&")
    query = array_join(
        sort_array(
            F.filter(
                params,
                lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
            )
        ),
        "&",
    )
    return rtrim(concat(nullif(host, lit("")), path, lit("?"), query), lit("?"))


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    parent = left(path, length(path) - length(substring_index(path, "/", -1)) - 1)
    return (
        when(segment == "..", parent)
        .when(segment.isin("", "."), path)
        .otherwise(concat_ws("/", path, segment))
    )


def _decode_unreserved(component: Column) -> Column:
    """Decode only unreserved characters, by escaping all other percent signs and ``+`` before ``url_decode``."""
    return url_decode(
        replace(
            regexp_replace(component, _REQUIRED_ESCAPE_PATTERN, "%25"),
            lit("+"),
            lit("%2B"),
        )
    )
