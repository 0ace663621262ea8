"""Apply URL allow and block rules using Bloom filter cascades, without joins or Python tasks."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from gridspark.llm.bloom_cascade import Cascade
from gridspark.llm.frames import let, with_struct_fields

ALLOW, BLOCK = "allow", "block"
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def parse_host_and_path(url: Column) -> Column:
    """Return a struct of the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL has no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(_ascii_lower(host).alias("host"), path.alias("path"))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    *,
    default: str = ALLOW,
    bits_per_key: int = 12
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and the ``verdict``, replacing existing columns with those names.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer host.
    A rule listed with both verdicts blocks, one without a host or a valid verdict is ignored, and one
    without a path matches every path. If no rule matches, as for a null URL, ``rule`` is null and the
    verdict is ``default``. Duplicate rows get the same verdict, and an empty table gives no rows.

    Each URL yields one candidate key per rule shape (host label count and path length). The keys of all pages
    form the universe of a cascade that tests whether a key is a rule; a second cascade tests whether a rule
    blocks. The URLs are read once for the universe and once for the result, and must not change in between.
    """
    rules = _build_rule_keys(rules)
    shapes, keys_per_url = rules.agg(
        to_json(collect_set("shape")), size(collect_set("shape"))
    ).first()
    shapes = from_json(lit(shapes), "array<struct<labels: int, path_length: int>>")
    parsed_url = parse_host_and_path(col(url))

    universe = pages.select(
        inline(let(parsed_url, lambda url_parts: _candidate_rules(url_parts, shapes)))
    )
    rule_filter = Cascade.build(
        rules, universe, bits_per_key, universe_rows=pages.count() * keys_per_url
    )
    block_filter = Cascade.build(
        rules.filter(col("verdict") == BLOCK), rules, bits_per_key
    )

    def build_result(url_parts: Column, rule: Column) -> Column:
        verdict = (
            when(rule.isNull(), default)
            .when(block_filter.contains(rule), BLOCK)
            .otherwise(ALLOW)
        )
        fields = {
            "host": url_parts.host,
            "path": url_parts.path,
            "rule": rule,
            "verdict": verdict,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def evaluate_rules(url_parts: Column) -> Column:
        matching_rules = F.filter(
            _candidate_rules(url_parts, shapes),
            lambda candidate: rule_filter.contains(candidate.key),
        )
        return let(
            array_max(matching_rules).key, lambda rule: build_result(url_parts, rule)
        )

    return with_struct_fields(pages, let(parsed_url, evaluate_rules))


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    shape = struct(
        size(split(host, r"\.")).alias("labels"), length(path).alias("path_length")
    )
    valid_rules = rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select(
        concat(host, path).alias("key"), shape.alias("shape"), "verdict"
    )


def _candidate_rules(url_parts: Column, shapes: Column) -> Column:
    """Return the rule keys that could match a URL, one per shape, as structs that sort by precedence."""

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", url_parts.host, lit("."), -shape.labels)
        key = concat(host, substring(url_parts.path, 1, shape.path_length))
        return struct(
            length(key).alias("length"),
            length(host).alias("host_length"),
            key.alias("key"),
        )

    return transform(shapes, build_candidate)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
